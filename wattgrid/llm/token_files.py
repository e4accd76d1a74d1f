"""Token counts of documents in flat token files that have no index.

A token file is a plain run of 16-bit little-endian token ids in which a separator ends every
document. Files are searched in blocks on all executors. A block knows its separators but not
how much of its first document lies in earlier blocks; a prefix scan over the blocks adds that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.storage import materialize, run_dir

WIDTH = 2
BLOCK = 1 << 22  # tokens


def _search(separator: int, block: int):
    """Positions of the separator in each block of a file."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    tokens = np.frombuffer(f.read_at(block * WIDTH, at * block * WIDTH), "<u2")
                    last = (at + 1) * block * WIDTH >= f.size()
                ends = np.flatnonzero(tokens == separator) + at * block
                if last and tokens[-1] != separator:
                    ends = np.append(ends, at * block + len(tokens))  # an unfinished last document
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([at], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "ends"],
                )

    return search


def count_tokens(spark: SparkSession, paths: list[str], separator: int, block: int = BLOCK) -> DataFrame:
    """Documents of the token files: ``file``, ``position`` (from 0), ``start`` and ``n_tokens``.

    ``paths`` are files or folders in storage that pyarrow can read by their URI. ``start`` counts
    tokens from the start of the file; ``n_tokens`` leaves out the separator. Two separators in a
    row enclose an empty document, tokens after the last one are a document of their own, and an
    empty file has none.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    n_blocks = F.ceil(F.col("length") / (block * WIDTH))
    blocks = files.filter("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"))
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = blocks.repartition(tasks, "path", "block").mapInArrow(
        _search(separator, block), "file string, block long, ends array<long>"
    )
    found = materialize(spark, found, f"{run_dir(spark, 'token-blocks')}/found")
    # The scan: what each block must know of those before it are the documents they ended and the last end.
    # It takes one short row per block; the separators themselves stay spread over all tasks.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("end")).select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("position"),
        F.coalesce(F.max("end").over(before), F.lit(-1).cast("long")).alias("last"),
    )
    ends = found.join(totals.hint("merge"), ["file", "block"]).select("file", "position", "last", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return ends.select(
        "file", (F.col("position") + F.col("k")).alias("position"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )
