"""The production, price and capacity API as one table of responses, read whole or as a stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.schemas import DATASETS, TABLE_FILES
from wattgrid.sources.fetch import LANDED_SCHEMA
from wattgrid.storage import read_table
from wattgrid.streaming.sources import stream_table


def _one_table(read: Callable[[str], DataFrame]) -> DataFrame:
    fields = sorted(LANDED_SCHEMA.fields[1:], key=lambda f: f.name != "request_id")
    parts = []
    for dataset in DATASETS:
        rows = read(TABLE_FILES[("responses", dataset)])
        columns = [F.lit(dataset).alias("dataset")]
        for field in fields:
            value = F.col(field.name) if field.name in rows.columns else F.lit(None)
            columns.append(value.cast(field.dataType).alias(field.name))
        parts.append(rows.select(*columns))
    return reduce(DataFrame.unionAll, parts)


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every response in folder ``root``, failed and damaged ones included, with the parameters of its request.

    Parameters that a dataset doesn't have are NULL. Filters and column choices reach the scans; a filter
    on ``dataset`` leaves out the others' files.
    """
    return _one_table(lambda name: read_table(spark, root, name))


def stream_responses(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a stream of responses as they arrive; the query's checkpoint keeps its progress."""
    return _one_table(lambda name: stream_table(spark, root, name, max_files_per_trigger))
