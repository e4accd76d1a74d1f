"""Table I/O: declared-schema reads, written tables and partition write-back.

Jobs write into a shared folder. It is taken from the session setting
``wattgrid.warehouse.dir`` or, failing that, from ``spark.checkpoint.dir``,
which on a cluster must name shared storage. Only a local session without
either setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import utc_date
from wattgrid.schemas import TABLE_SCHEMAS

WAREHOUSE_CONF = "wattgrid.warehouse.dir"
RUN_CONF = "wattgrid.run.id"

# Rows of a large table that one task gets after a shuffle; sorting them takes about 250 MB.
ROWS_PER_TASK = 1_000_000

# Bytes of long texts, such as response bodies, that one task gets after a shuffle.
TEXT_BYTES_PER_TASK = 100_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    path = tempfile.mkdtemp(prefix="wattgrid-checkpoint-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/wattgrid-warehouse"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{warehouse_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def resumable_dir(spark: SparkSession, job: str) -> str:
    """The folder of a job that can go on where it stopped.

    The session setting ``wattgrid.run.id`` names the run to go on with; without it, every
    run starts anew in a folder of its own.
    """
    run = spark.conf.get(RUN_CONF, None)
    return f"{warehouse_dir(spark)}/{job}/run-{run}" if run else run_dir(spark, job)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Reads table ``name`` from a table folder with its declared schema.

    With ``spread``, a table that scans as fewer splits than the session's
    parallelism (a small file with one row group) is spread over that many
    partitions. That pays off before CPU-heavy row work such as JSON parsing;
    before an aggregation, the map-side partial step shrinks the rows in one
    pass and spreading would only add a shuffle. A large table already scans
    as many splits and is left alone.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin repartition to the default parallelism when the plan has fewer partitions."""
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(parallelism) if partitions < parallelism else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the first write of the table at ``path`` came to its end, which Spark marks last.

    Later writes of single partitions keep the mark.
    """
    return path_exists(spark, f"{path}/_SUCCESS")


def tasks_for(*tables: DataFrame) -> int | None:
    """The number of tasks over which to shuffle the rows of ``tables``, so that no task grows with them.

    None for tables so small that Spark's own choice does: it gives each task at most its share of the
    session's parallelism. Above that it goes by compressed bytes, which say little about the memory
    that rows take. The tables are counted; for tables read from Parquet files, their footers answer that.
    """
    return _tasks(tables[0].sparkSession, sum(t.count() for t in tables) / ROWS_PER_TASK)


def tasks_for_texts(df: DataFrame, size: Column) -> int | None:
    """``tasks_for`` a table whose rows hold long texts: it goes by their ``size`` in bytes, not by rows."""
    return _tasks(df.sparkSession, (df.agg(F.sum(size)).first()[0] or 0) / TEXT_BYTES_PER_TASK)


def _tasks(spark: SparkSession, shares: float) -> int | None:
    tasks = math.ceil(shares)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def by_keys(df: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    """Shuffles rows by ``keys`` into ``tasks`` partitions, or as many as Spark chooses."""
    return df.repartition(*([tasks] if tasks else []), *[F.col(k) for k in keys])


def with_groups(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Adds ``_day`` and names the columns to shuffle rows with these ``keys`` by.

    Measurements of one region and UTC day stay together. Neighbours then differ in little but time and
    value, so that shuffled and written rows compress far better than those dealt out by their whole key.
    Rows with other keys are shuffled by all of them and get no column. ``_day`` follows from the key:
    windows and joins take it as one more key to use the shuffle.
    """
    region = [k for k in keys if k in ("country", "bzn")]
    if "timestamp" not in keys or not region:
        return df, list(keys)
    return df.withColumn("_day", utc_date("timestamp")), [*region, "_day"]


def clustered(
    df: DataFrame, partition_by: list[str], spread_by: list[str] | None = None, tasks: int | None = None
) -> DataFrame:
    """Range-partitions rows by their table partition, then by ``spread_by``.

    Each write task then holds a contiguous run of table partitions, so a
    partition gets one file per task that covers it instead of one per task
    overall; a partition too large for one task is split along ``spread_by``.
    The task count is ``tasks`` or else ``spark.sql.shuffle.partitions``, fixed so
    that adaptive execution does not fold a small write into one task that
    creates every partition's file in turn.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in [*partition_by, *(spread_by or [])]])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    spread_by: list[str] | None = None,
    tasks: int | None = None,
) -> None:
    """Creates or replaces the table at ``path``; a partitioned one in ``tasks`` tasks, if given."""
    if partition_by:
        clustered(df, partition_by, spread_by, tasks).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and returns the written table, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


PENDING_SCHEMA = "saved string, columns array<string>, partition_by array<string>, spread_by array<string>"


def _note_pending(spark: SparkSession, path: str, write: list[tuple]) -> None:
    """Replaces the note beside a table on the write-back that is under way, if any."""
    spark.createDataFrame(write, PENDING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}-pending")


def _write_partitions(df: DataFrame, path: str, partition_by: list[str], spread_by: list[str]) -> None:
    (
        clustered(df, partition_by, spread_by, tasks_for(df))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_partitions(
    df: DataFrame, saved: str, path: str, partition_by: list[str], spread_by: list[str] | None = None
) -> None:
    """Replaces only the partitions of ``path`` that hold rows of ``df``.

    Other partitions stay as they are (dynamic partition overwrite). ``df`` carries every row
    of each partition it touches and was read from the table written at ``saved``, which may
    hold more whole partitions. A note beside the table names ``saved`` until all is in place,
    so that ``finish_overwrite`` can repeat a write that was cut short.
    """
    spark = df.sparkSession
    spread_by = spread_by or []
    _note_pending(spark, path, [(saved, df.columns, partition_by, spread_by)])
    _write_partitions(df, path, partition_by, spread_by)
    _note_pending(spark, path, [])


def finish_overwrite(spark: SparkSession, path: str) -> None:
    """Repeats the last partition write-back of ``path`` if it was cut short.

    Only the table's one writer may call this, before it reads the table.
    """
    if not path_exists(spark, f"{path}-pending"):
        return
    for write in spark.read.schema(PENDING_SCHEMA).parquet(f"{path}-pending").collect():  # one row at most
        _write_partitions(spark.read.parquet(write.saved).select(write.columns), path, write.partition_by, write.spread_by)
        _note_pending(spark, path, [])


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Above the bound the frame is returned unmarked and joins shuffle as usual.
    The count runs on ``df`` alone, which callers keep small and cheap (a
    distinct list of days, zones or similar).
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def distinct_values(df: DataFrame, column: str) -> list:
    """The values of a partition column, NULL included; days and years are bounded by the calendar."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_partitions(column: str, values: list) -> Column:
    """Whether ``column`` has one of ``values``, as literals, which Spark prunes partitions by."""
    inside = F.col(column).isNotNull() & F.col(column).isin([v for v in values if v is not None])
    return F.col(column).isNull() | inside if None in values else inside


def any_null(columns: list[str]) -> Column:
    """True when any of ``columns`` is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
