"""Alerts for feeds that stay silent, from the stream of landed responses.

A feed is a dataset and its country or bidding zone. What is known of it are its active stretches:
times in which no two valid responses lie further apart than the feed may be silent. Each micro-batch
joins its responses to the stretches known before and writes the result under its batch id, so a late
response closes the gap it falls into, and a repeated batch gives what it gave before.

The clock is the latest response of any feed: a feed is reported once the others have gone on for
longer than its limit, without waiting for its own next response.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.operators import payloads
from wattgrid.schemas import CAPACITY, DATASETS, PRICE
from wattgrid.storage import is_written, materialize, path_exists, spread_small

HOUR = 3_600_000_000  # microseconds
#: How long feeds may be silent, in hours; capacity is published rarely.
LIMITS = {CAPACITY: 62 * 24}
LIMIT = 48

#: Times are in microseconds. The row without a dataset holds the clock in ``last``.
STRETCHES = "dataset string, scope string, first long, last long"


def _limit(limits: dict[str, int], default: int) -> Column:
    hours = reduce(lambda c, d: c.when(F.col("dataset") == d, limits[d]), limits, F.when(F.lit(False), 0))
    return hours.otherwise(default) * F.lit(HOUR)


def all_responses(responses: dict[str, DataFrame]) -> DataFrame:
    """The responses of several datasets, batch or stream, as one table that names their feed."""
    parts = [
        rows.select(
            F.lit(name).alias("dataset"), F.col("bzn" if name == PRICE else "country").alias("scope"), "fetched_at", "status", "body"
        )
        for name, rows in responses.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def stretches(responses: DataFrame, known: DataFrame | None, limit: Column) -> DataFrame:
    """Active stretches of every feed after ``responses``, with the clock; ``known`` holds those before."""
    rows = payloads.with_variant(responses.where("fetched_at is not null"))
    alive = F.lit(False)
    for name in DATASETS:
        alive = F.when(F.col("dataset") == name, payloads.presence_reason(name, F.col("_v")).isNull()).otherwise(alive)
    seen = rows.select("dataset", "scope", F.unix_micros("fetched_at").alias("at"), alive.alias("alive"))
    # Responses in one span as long as the limit leave no silence between them: its first and last are enough.
    spans = seen.groupBy("dataset", "scope", "alive", F.col("at") - F.pmod("at", limit)).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    parts = spans.where("alive").select("dataset", "scope", "first", "last")
    clock = spans.select(F.lit(None).cast("string").alias("dataset"), F.lit(None).cast("string").alias("scope"), "last")
    if known is not None:
        parts = parts.unionByName(known.where("dataset is not null"))
        clock = clock.unionByName(known.where("dataset is null").select("dataset", "scope", "last"))
    clock = clock.groupBy("dataset", "scope").agg(F.lit(None).cast("long").alias("first"), F.max("last").alias("last"))

    feed = Window.partitionBy("dataset", "scope").orderBy("first", "last")
    before = F.max("last").over(feed.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") - before > limit, F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("n", F.sum("opens").over(feed))
    joined = numbered.groupBy("dataset", "scope", "n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("n")
    return joined.unionByName(clock)


def silences(known: DataFrame, limit: Column) -> DataFrame:
    """Silences longer than the limit between and after the stretches; ``silent_until`` is NULL while one lasts."""
    clock = known.where("dataset is null").agg(F.max("last")).first()[0]
    until = F.lead("first").over(Window.partitionBy("dataset", "scope").orderBy("first"))
    gaps = known.where("dataset is not null").withColumn("until", until)
    gaps = gaps.where(F.coalesce("until", F.lit(clock).cast("long")) - F.col("last") > limit)
    since, end = F.timestamp_micros("last"), F.timestamp_micros("until")
    return gaps.select("dataset", "scope", since.alias("silent_since"), end.alias("silent_until"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell subscribers: silences ``raised``, ``ended`` or, after a late response, ``withdrawn``."""
    a, b = after.alias("a"), before.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("dataset", "scope", "silent_since")]
    change = (
        F.when(F.col("b.dataset").isNull(), "raised")
        .when(F.col("a.dataset").isNull(), "withdrawn")
        .when(~F.col("a.silent_until").eqNullSafe(F.col("b.silent_until")), "ended")
    )
    row = F.when(F.col("a.dataset").isNull(), F.struct("b.*")).otherwise(F.struct("a.*"))
    told = a.join(b, reduce(Column.__and__, same), "full").select(change.alias("change"), row.alias("row"))
    return told.where("change is not null").select("change", "row.*")


def start(responses: DataFrame, out_dir: str, checkpoint: str, limits: dict[str, int] | None = None, default: int = LIMIT,
          available_now: bool = True):
    """Starts watching a stream of ``all_responses``; returns the streaming query.

    ``limits`` and ``default`` are hours. Each batch writes the stretches known after it to ``known`` and
    its news to ``alerts``, both in ``out_dir``: a few rows per feed.
    """
    limit = _limit(LIMITS if limits is None else limits, default)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _known(spark, out_dir, batch_id - 1)
        now = stretches(spread_small(batch), before, limit)
        now = materialize(spark, now.coalesce(1), f"{out_dir}/known/batch_id={batch_id}")
        told = silences(now, limit)
        old = told.limit(0) if before is None else silences(before, limit)
        changes(old, told).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")

    writer = responses.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _known(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    path = f"{out_dir}/known/batch_id={batch_id}"
    return spark.read.schema(STRETCHES).parquet(path) if is_written(spark, path) else None


def read_silences(spark: SparkSession, out_dir: str, limits: dict[str, int] | None = None, default: int = LIMIT) -> DataFrame:
    """All silences known after the latest batch, as ``dataset``, ``scope``, ``silent_since`` and ``silent_until``."""
    known = spark.createDataFrame([], STRETCHES)
    if path_exists(spark, f"{out_dir}/known"):
        batches = spark.read.schema(f"{STRETCHES}, batch_id long").parquet(f"{out_dir}/known")
        known = batches.where(F.col("batch_id") == batches.agg(F.max("batch_id")).first()[0])
    return silences(known, _limit(LIMITS if limits is None else limits, default))
