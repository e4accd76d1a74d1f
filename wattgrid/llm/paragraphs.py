"""Repeated paragraphs across documents: MinHash banding, exact Jaccard, clustered removal."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.components import connected_components
from wattgrid.storage import materialize, run_dir

SHINGLE = 5
#: Paragraphs of one bucket that a task compares at a time.
TILE = 2048


def tune_bands(threshold: float, recall: float = 0.99, unrelated: float = 0.2, chance: float = 0.07) -> tuple[int, int]:
    """(bands, hashes per band): the fewest hashes that join pairs at ``threshold`` with ``recall``
    and pairs of similarity ``unrelated`` with at most ``chance``."""

    def meets(s: float, b: int, r: int) -> float:
        return 1 - (1 - s**r) ** b

    fits = [
        (b * r, b, r)
        for r in range(1, 11)
        for b in range(1, 65)
        if meets(threshold, b, r) >= recall and meets(unrelated, b, r) <= chance
    ]
    return min(fits)[1:]


def shingles(paragraphs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of the paragraphs in a row, and where each paragraph starts.

    Every paragraph has at least ``SHINGLE`` words.
    """
    known: dict[bytes, int] = {}
    codes = np.array(
        [known.get(w) or known.setdefault(w, xxhash.xxh64_intdigest(w)) for p in paragraphs for w in p], np.uint64
    )
    sizes = np.array([len(p) for p in paragraphs])
    hashes = np.zeros(max(0, len(codes) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):  # a polynomial over the word hashes, mixed below
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(hashes)]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    ends = np.cumsum(sizes)
    inside = np.ones(len(hashes), bool)
    for k in range(1, SHINGLE):  # windows that reach into the next paragraph
        inside[ends[:-1] - k] = False
    return hashes[inside], np.concatenate([[0], np.cumsum(sizes - SHINGLE + 1)[:-1]]).astype(np.int64)


def _signed(bands: int, rows: int, min_words: int):
    """Paragraphs of documents with a key for equal ones and their MinHash bands."""
    random = np.random.default_rng(42)
    factors = random.integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 1 << 63, bands * rows, np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = enumerate(batch.column(1))
            found = (
                (k, at, words)
                for k, text in texts
                for at, line in enumerate((text.as_py() or "").encode().lower().split(b"\n"))
                if len(words := line.split()) >= min_words
            )
            while part := list(islice(found, 4096)):
                hashes, starts = shingles([words for _, _, words in part])
                keys = np.zeros((bands, len(part)), np.uint64)
                for i, (a, b) in enumerate(zip(factors, offsets)):
                    mixed = hashes * a + b
                    least = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(31)), starts)
                    keys[i // rows] = (keys[i // rows] ^ least) * np.uint64(0x9E3779B97F4A7C15)
                keys += np.arange(bands, dtype=np.uint64)[:, None]
                flat = pa.array(keys.T.reshape(-1).view(np.int64))
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * bands)
                same = [xxhash.xxh64_intdigest(b" ".join(words)) for _, _, words in part]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array([k for k, _, _ in part], pa.int64())) for c in (0, 2)),
                        pa.array([at for _, at, _ in part], pa.int32()),
                        pa.array([len(words) for _, _, words in part], pa.int32()),
                        pa.array(np.array(same, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(ends, flat),
                    ],
                    names=["id", "source", "paragraph", "n_words", "key", "bands"],
                )

    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a paragraph's text by its distinct shingle hashes."""
    for batch in batches:
        sets = [np.unique(shingles([t.as_py().encode().lower().split()])[0]).view(np.int64) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["key", "shingles"]
        )


def _similar(sets: list[set[int]], i: int, cluster: list[int], threshold: float) -> int | None:
    """A member of ``cluster`` similar to ``i``, which has at least as many shingles as any."""
    own = sets[i]
    for j in reversed(cluster):  # the closest in size, and so the likeliest to match, come first
        if len(sets[j]) < threshold * len(own):
            return None
        both = len(own & sets[j])
        if both >= threshold * (len(own) + len(sets[j]) - both):
            return j
    return None


def _verified(threshold: float):
    """Links between the similar paragraphs of a bucket that keep together all that are connected."""

    def verify(table: pa.Table) -> pa.Table:
        keys = table["key"].to_pylist()
        sets = [set(x) for x in table["shingles"].to_pylist()]
        order = sorted(range(len(keys)), key=lambda i: (len(sets[i]), keys[i]))
        rank = {i: at for at, i in enumerate(order)}
        clusters: list[list[int]] = []  # connected so far, each in order of size
        links = []
        for i in order:
            joined, apart = [i], []
            for cluster in clusters:
                if (j := _similar(sets, i, cluster, threshold)) is None:
                    apart.append(cluster)
                else:
                    links.append((keys[i], keys[j]))
                    joined = cluster + joined if len(joined) == 1 else sorted(cluster + joined, key=rank.__getitem__)
            clusters = [*apart, joined]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return verify


def repeated_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    min_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Paragraphs (lines) of at least ``min_words`` words that occur again, equal or nearly so.

    Returns ``id``, ``paragraph`` (line number from 0), ``n_words``, ``cluster``, ``copies`` (paragraphs
    in the cluster), ``kept_id`` and ``removed``. Each cluster keeps the paragraph first in order of
    id and line. Paragraphs without a copy aren't listed.

    Two paragraphs are linked if the Jaccard similarity of their sets of five-word shingles is at
    least ``threshold``; a cluster holds all that links connect. Bands of MinHashes, tuned to miss at
    most one such pair in a hundred, pick the pairs to verify. ASCII capitals count as small letters
    and runs of blanks as one.

    NULL and empty texts have no paragraphs. Rows with a NULL id take part, and come last in the
    order. Repeated rows are copies of each other. Equal paragraphs are compared as one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "paragraphs")
    bands, rows = tune_bands(threshold)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("source"))
    kind = texts.schema["id"].dataType.simpleString()
    shape = f"id {kind}, source long, paragraph int, n_words int, key long, bands array<long>"
    found = materialize(spark, texts.mapInArrow(_signed(bands, rows, max(min_words, SHINGLE)), shape), f"{folder}/found")

    distinct = found.groupBy("key").agg(F.first("bands").alias("bands"))
    banded = distinct.select("key", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.bit_xor("key").alias("mix"), F.min("key").alias("low"))
        .filter("n > 1")
        .groupBy("n", "mix", "low")  # bands that meet in the same paragraphs need one look
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = materialize(spark, buckets.select("bucket", F.ceil(F.col("n") / TILE).alias("parts")), f"{folder}/buckets")
    members = materialize(spark, banded.join(buckets, "bucket"), f"{folder}/members")

    # Texts of the colliding paragraphs only: one occurrence of each, looked up where it stands.
    # An id alone doesn't tell where: rows may share one or have none.
    wanted = members.select("key").distinct()
    where = found.join(wanted, "key", "left_semi").groupBy("key").agg(F.min(F.struct("source", "id", "paragraph")).alias("at"))
    where = materialize(spark, where.select("key", "at.*"), f"{folder}/where")
    picked = where.groupBy("source", "id").agg(F.collect_list(F.struct("paragraph", "key")).alias("places"))
    lines = texts.join(picked, (texts["source"] == picked["source"]) & texts["id"].eqNullSafe(picked["id"])).select(
        F.explode("places").alias("place"), F.split("text", "\n").alias("lines")
    )
    sets = lines.select("place.key", F.get("lines", F.col("place.paragraph")).alias("text"))
    sets = sets.filter("text is not null").mapInArrow(_shingle_sets, "key long, shingles array<long>")
    sets = materialize(spark, sets.dropDuplicates(["key"]), f"{folder}/sets")

    # A large bucket is dealt out: each pair of its parts meets in one group.
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    tiled = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiled = tiled.select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "key"
    ).join(sets, "key")
    links = tiled.groupBy("bucket", "low", "high").applyInArrow(_verified(threshold), "a long, b long")
    linked = materialize(spark, connected_components(links, folder), f"{folder}/components")

    occurrences = found.select("id", "paragraph", "n_words", "key")
    counted = occurrences.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull().alias("last"), "id", "paragraph")).alias("first")
    )
    joined = counted.join(linked.withColumnRenamed("node", "key"), "key", "left").filter("n > 1 or component is not null")
    joined = materialize(spark, joined.withColumn("cluster", F.coalesce("component", "key")), f"{folder}/joined")
    clusters = joined.groupBy("cluster").agg(F.sum("n").alias("copies"), F.min("first").alias("kept"))
    places = materialize(spark, joined.select("key", "cluster").join(clusters, "cluster"), f"{folder}/places")
    at_kept = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("paragraph") == F.col("kept.paragraph"))
    return occurrences.join(places, "key").select(
        "id", "paragraph", "n_words", "cluster", "copies", F.col("kept.id").alias("kept_id"), (~at_kept).alias("removed")
    )
