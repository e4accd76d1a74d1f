"""Near-duplicate documents by exact comparison of SimHash fingerprints.

Two fingerprints within the radius also differ by at most the radius in the population
counts of their segments. Distinct fingerprints are therefore tiled by these counts, and
only tiles whose counts lie close enough are compared, by exclusive-or and bit count. No
pair within the radius is missed, and no more than a sliver of all pairs is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.components import connected_components
from wattgrid.storage import materialize, run_dir

TILE = 4096
BLOCK = 1 << 20  # comparisons made at once
#: Segments by the number of distinct fingerprints: finer tiles pay off once there are many.
SEGMENTS = ((100_000_000, 4), (None, 8))


def fingerprint(text: str | None, shingle: int) -> int:
    """64 majority bits over the XXH64 (seed 42) of the word shingles, repeats included."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    grams = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) > shingle else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed long with the same bits."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x.as_py(), shingle) for x in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return of_batch(text)


def _cell(value: Column, segments: int, radius: int) -> tuple[Column, list[int]]:
    """The packed population counts of a fingerprint's segments, and what to add for each near cell.

    Each count gets enough bits that a count moved out of its range meets no real cell. Of
    two cells that differ, only one looks for the other.
    """
    width = 64 // segments
    field = (width + 2 * radius).bit_length()
    mask = F.lit((1 << width) - 1).cast("long")
    counts = [F.bit_count(F.shiftrightunsigned(value, width * i).bitwiseAND(mask)) for i in range(segments)]
    cell = sum((F.shiftleft(c.cast("long"), field * i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    steps = {(0,) * segments}
    for _ in range(radius):
        steps |= {(*s[:i], s[i] + d, *s[i + 1 :]) for s in steps for i in range(segments) for d in (-1, 1)}
    near = {sum(d << (field * i) for i, d in enumerate(s)) for s in steps}
    return cell, sorted(d for d in near if d >= 0)


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Index pairs of fingerprints that differ in at most ``radius`` bits."""
    rows = max(1, BLOCK // max(1, len(b)))
    for i in range(0, len(a), rows):
        x, y = np.nonzero(np.bitwise_count(a[i : i + rows, None] ^ b[None, :]) <= radius)
        yield from zip((x + i).tolist(), y.tolist())


def _links(radius: int):
    """For each pair of tiles, links that keep together all that its close pairs connect."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int]] = []
            for left, right in zip(batch.column(0), batch.column(1)):
                a, b = (x.values.to_numpy(zero_copy_only=False) for x in (left, right))
                parent: dict[int, int] = {}

                def root(x: int) -> int:
                    while (up := parent.setdefault(x, x)) != x:
                        parent[x] = x = parent[up]
                    return x

                for i, j in close_pairs(a.view(np.uint64), b.view(np.uint64), radius):
                    u, v = int(a[i]), int(b[j])
                    if u != v and (p := root(u)) != (q := root(v)):
                        parent[p] = q
                        out.append((u, v))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], names=["a", "b"]
            )

    return compare


def close_fingerprints(values: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs of ``values`` within ``radius`` bits.

    They connect exactly what all close pairs connect, without listing every pair.
    """
    n = values.count()
    segments = next(s for most, s in SEGMENTS if most is None or n <= most)
    cell, near = _cell(F.col("value"), segments, radius)
    cells = values.select(F.col(values.columns[0]).alias("value")).select("value", cell.alias("cell"))
    crowded = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("value"), F.coalesce("parts", F.lit(1)))
    tiles = (
        cells.join(crowded, "cell", "left")
        .groupBy("cell", part.alias("part"))
        .agg(F.collect_list("value").alias("tile"))
    )
    moved = tiles.select(
        F.explode(F.array(*[F.lit(d).cast("long") for d in near])).alias("step"), "cell", "part", F.col("tile").alias("left")
    ).select((F.col("cell") + F.col("step")).alias("cell"), "step", F.col("part").alias("left_part"), "left")
    # Each pair of tiles has a key of its own, so that the pairs of a crowded cell are dealt out.
    facing = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    pairs = (
        moved.join(crowded, "cell", "left")
        .select("cell", "step", "left_part", "left", facing.alias("part"))
        .filter("step != 0 or left_part <= part")
        .repartition("cell", "part")
        .join(tiles, ["cell", "part"])
        .select("left", F.col("tile").alias("right"))
    )
    return pairs.mapInArrow(_links(radius), "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns ``id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that
    can be reached over fingerprints at most ``radius`` bits apart, the document's own included.

    ASCII capitals count as small letters; texts with fewer words than a shingle are one
    shingle. NULL and wordless texts have fingerprint zero and are linked like any other.
    A NULL id belongs to its group but never names it; a group of NULL ids has component NULL.
    Repeated rows stay. Copies, however many, are reduced to one fingerprint before anything
    is compared. Only the id and text columns are read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")
    rows = docs.select(docs[id_col].alias("id"), fingerprints(docs[text_col], shingle).alias("fp"))
    rows = materialize(spark, rows, f"{folder}/rows")
    distinct = rows.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    distinct = materialize(spark, distinct, f"{folder}/distinct")
    links = close_fingerprints(distinct.select("fp"), radius)
    found = materialize(spark, connected_components(links, folder), f"{folder}/components")

    member = distinct.join(found.withColumnRenamed("node", "fp"), "fp", "left").filter("n > 1 or component is not null")
    member = materialize(
        spark, member.select("fp", "first", F.coalesce("component", "fp").alias("component")), f"{folder}/members"
    )
    smallest = member.groupBy("component").agg(F.min("first").alias("smallest"))
    group = materialize(spark, member.join(smallest, "component").select("fp", "smallest"), f"{folder}/groups")
    # A document alone with its fingerprint isn't in any group; a group's smallest id is NULL only if all its ids are.
    return rows.join(group, "fp", "left").select(
        "id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.coalesce("smallest", "id").alias("component_id")
    )
