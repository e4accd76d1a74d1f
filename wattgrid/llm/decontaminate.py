"""Benchmark passages in training documents, edited and paraphrased copies included.

Word n-grams of the test items are the seeds. Where a document contains one, Smith-Waterman
alignment scores how much of the item the passage repeats. Only passages that share too few
words with the item to reach the score in any order are left out before.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from wattgrid.llm.passages import MATCH, grams, local_alignment, plain_words, regions
from wattgrid.storage import materialize, run_dir

#: Bytes of test items that tasks hold at a time; larger benchmarks are searched for in blocks.
BLOCK_BYTES = 8_000_000
#: How much more an edit costs in a part of an item than in the whole: two matched words.
STRICT = 4


def _passages(items: list[tuple[object, str]], n: int, min_score: float, min_part: int, schema: pa.Schema):
    """Finds the regions of documents around seeds of ``items`` that can reach ``min_score`` or ``min_part``."""
    found = [(key, plain_words(text)) for key, text in items]
    counts = [Counter(words) for _, words in found]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(found):
            for at, gram in enumerate(grams(words, n)):
                seeds[gram].append((k, at))
        seeds.default_factory = None
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                words = plain_words(text.as_py())
                places = defaultdict(list)
                for at, gram in enumerate(grams(words, n)):
                    if gram in seeds:
                        for k, ref in seeds[gram]:
                            places[k].append((at, ref))
                for k, hits in places.items():
                    key, item = found[k]
                    for start, end, _ in regions(hits, len(item)):
                        shared = (Counter(words[start:end]) & counts[k]).total()
                        if shared >= min(min_score * len(item), min_part):
                            rows.append((doc.as_py(), key, start, " ".join(words[start:end]), " ".join(item)))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema
            )

    return search


def _aligned(min_score: float, min_part: int):
    """Every copy of an item in a passage: its score and place. None if the passage copies too little of it."""

    def align(item: list[str], passage: list[str]) -> tuple[float, int, int]:
        score, start, end = local_alignment(item, passage)
        if score < min_score * len(item) * MATCH:
            score, start, end = local_alignment(item, passage, STRICT) if score >= min_part * MATCH else (0.0, 0, 0)
            if score < min_part * MATCH:
                return 0.0, 0, 0
        return score / (len(item) * MATCH), start, end

    def copies(item: list[str], passage: list[str]) -> list[tuple[float, int, int]]:
        found, parts, words = [], [(0, len(passage))], Counter(item)
        while parts:  # what lies on either side of a copy may hold another
            first, last = parts.pop()
            # An alignment matches no more words than both sides have in common.
            if (words & Counter(passage[first:last])).total() < min(min_score * len(item), min_part):
                continue
            score, start, end = align(item, passage[first:last])
            if score:
                found.append((score, first + start, first + end))
                parts += [(first, first + start), (first + end, last)]
        return sorted(found, key=lambda copy: copy[1])

    place = StructType().add("score", "double").add("start", "long").add("end", "long")

    @F.arrow_udf(ArrayType(place))
    def of_batch(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = [(a.as_py(), b.as_py()) for a, b in zip(items, passages)]
        once = {pair: copies(pair[0].split(), pair[1].split()) for pair in set(pairs)}
        rows = [[dict(zip(("score", "start", "end"), copy)) for copy in once[pair]] for pair in pairs]
        return pa.array(rows, pa.list_(pa.struct([("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])))

    return of_batch


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 4,
    min_score: float = 0.5,
    min_part: int = 30,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Passages of ``docs`` that copy an item of ``benchmark`` (columns ``item_col``, ``text``).

    Returns ``id``, ``item``, ``score`` (1: the whole item, unchanged), ``start_word``, ``end_word``
    (positions among the document's words) and ``passage``; only rows of at least ``min_score``, or
    that copy a part of at least ``min_part`` words, less two for each edit, of a longer item.

    Every copy is reported, also several of one item in a document. One intact seed is enough, however many documents have it: a passage's result depends on
    nothing but the passage and the item.

    Words are compared without punctuation and capitals. NULL or empty documents and items have
    no passages; items of fewer than ``n`` words can't be told from ordinary text and are never
    found. Repeated items or documents give repeated results; NULL ids are reported as NULL.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "decontaminate")
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark["text"].alias("t")).filter("t is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    pairs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("t"))
    ddl = f"id {pairs.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
    ddl += "first long, passage string, reference string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    hits = []
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "t"), F.lit(blocks)) == k).collect()
        found = pairs.mapInArrow(_passages([tuple(r) for r in block], n, min_score, min_part, schema), ddl)
        hits.append(materialize(spark, found, f"{folder}/hits-{k}"))
    hits = reduce(DataFrame.union, hits)

    return (
        hits.withColumn("a", F.explode(_aligned(min_score, min_part)("reference", "passage")))
        .select(
            "id",
            "item",
            "a.score",
            (F.col("first") + F.col("a.start")).alias("start_word"),
            (F.col("first") + F.col("a.end")).alias("end_word"),
            F.concat_ws(
                " ", F.slice(F.split("passage", " "), (F.col("a.start") + 1).cast("int"), (F.col("a.end") - F.col("a.start")).cast("int"))
            ).alias("passage"),
        )
    )
