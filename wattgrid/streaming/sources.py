"""Streaming reads of table folders with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid.schemas import TABLE_SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the files of table ``name`` as they land in folder ``root``.

    ``<name>.parquet`` and ``<name>-*.parquet`` are picked up, each a single file
    or a folder of part files; new files are read once each, in arrival order.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def run_to_end(query) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
