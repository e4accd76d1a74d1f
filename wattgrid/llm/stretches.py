"""Passages that recur word for word in other documents, wherever they stand in a text.

Every text has an anchor where the hash of three words is the lowest around. A copied passage has its
anchors at the same words in any document, whatever comes before or after it and however its lines
break. The words around an anchor are compared by a hash; equal neighbours join into one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.storage import materialize, run_dir

#: Words of a stretch, half of them before its anchor, and how far an anchor's hash must be the lowest.
#: 99.7 % of all runs of 51 words then hold a whole stretch, and nearly all longer ones.
STRETCH, REACH = 24, 6
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """Hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code

    def of(self, text: str | None) -> np.ndarray:
        """The hash of every word of ``text``; ASCII capitals count as small letters."""
        found = (text or "").encode().lower().split()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def _hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each row of word codes."""
    powers = np.cumprod(np.full(words.shape[1], FACTOR))
    hashes = np.einsum("ij,j->i", words, powers)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def stretches(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of a text start, and a hash of each."""
    if len(codes) < STRETCH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    heads = _hashes(sliding_window_view(codes, 3))
    low = np.ones(len(heads), bool)
    for k in range(1, REACH + 1):
        low[k:] &= heads[k:] < heads[:-k]
        low[:-k] &= heads[:-k] <= heads[k:]
    starts = np.flatnonzero(low) - STRETCH // 2
    starts = starts[(starts >= 0) & (starts <= len(codes) - STRETCH)]
    return starts, _hashes(sliding_window_view(codes, STRETCH)[starts])


def _stretched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part, codes = batch.slice(at, 512), WordCodes()
            found = [stretches(codes.of(text.as_py())) for text in part.column("text")]
            of = pa.array(np.repeat(np.arange(len(found)), [len(s) for s, _ in found]))
            starts, keys = (np.concatenate([x[k] for x in found]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(of), part.column("row").take(of), pa.array(starts, pa.int64()), pa.array(keys.view(np.int64))],
                names=["id", "row", "start", "key"],
            )


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``STRETCH`` words that stand in other documents too, word for word.

    Returns ``id``, ``start_word`` (from 0), ``n_words``, ``cluster``, ``copies`` (the most documents' places that any part of it
    has), ``kept_id``, whose copy stays, and ``removed``. The copy in the first document in order of ids stays. Line breaks
    and ASCII capitals make no difference. What only one document repeats isn't listed.

    NULL, empty and short texts have no passages. Rows with a NULL id take part and come last in the order; repeated
    rows are copies of each other. Text that repeats itself within a few words has no anchors of its own.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "stretches")
    texts = docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"), docs[text_col].alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = materialize(spark, texts.mapInArrow(_stretched, f"id {kind}, row long, start long, key long"), f"{folder}/found")

    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row", "start")).alias("kept")
    shared = found.groupBy("key").agg(F.count("*").alias("copies"), first, (F.min("row") < F.max("row")).alias("apart"))
    shared = materialize(spark, shared.filter("apart").drop("apart"), f"{folder}/shared")

    # Stretches that follow each other alike here and in the kept copy are one passage.
    alike = ["row", "kept_row", "shift"]
    rows = found.join(shared, "key").select(
        "id", "row", "start", "key", "copies", F.col("kept.id").alias("kept_id"), F.col("kept.row").alias("kept_row"),
        (F.col("start") - F.col("kept.start")).alias("shift"),
    )
    order = Window.partitionBy(*alike).orderBy("start")
    begins = F.coalesce(F.col("start") - F.lag("start").over(order) > STRETCH, F.lit(True))
    rows = rows.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(order))
    return rows.groupBy(*alike, "passage").agg(
        F.first("id").alias("id"),
        F.min("start").alias("start_word"),
        (F.max("start") - F.min("start") + STRETCH).alias("n_words"),
        F.min_by("key", "start").alias("cluster"),
        F.max("copies").alias("copies"),
        F.first("kept_id").alias("kept_id"),
        (F.first("row") != F.first("kept_row")).alias("removed"),
    ).drop(*alike, "passage")
