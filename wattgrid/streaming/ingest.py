"""Continuous staging of landed responses.

Each micro-batch of responses is checked and unnested like the batch ingest;
its staged rows and rejects are written under ``batch_id=<id>`` partitions of
the staged and quarantine tables. A replayed micro-batch (after a failure
between the write and the checkpoint commit) overwrites its own partition, so
every response is staged exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.plans import ingest
from wattgrid.schemas import TABLE_COLUMNS
from wattgrid.storage import spread_small


def _apply(dataset: str, staged_path: str, quarantine_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = spread_small(batch)
        checked = ingest.checked(batch, dataset).persist()
        try:
            quarantine = ingest.quarantine_rows(checked, dataset)
            quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            rows = ingest.staged_rows(checked.where(F.col("reason").isNull()), dataset, lineage=True)
            rows.write.mode("overwrite").parquet(f"{staged_path}/batch_id={batch_id}")
        finally:
            checked.unpersist()

    return apply


def start(responses: DataFrame, dataset: str, out_dir: str, checkpoint: str, available_now: bool = True):
    """Starts staging a stream of ``responses``; returns the streaming query."""
    writer = (
        responses.writeStream.foreachBatch(_apply(dataset, f"{out_dir}/staged", f"{out_dir}/quarantine"))
        .option("checkpointLocation", checkpoint)
        .queryName(f"stage-{dataset}-{abs(hash(out_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_staged(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """The staged table a stream has appended to, as its output columns."""
    columns = [*TABLE_COLUMNS[dataset], "request_id"]
    return spark.read.parquet(f"{out_dir}/staged").select(*columns)
