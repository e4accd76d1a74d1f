"""Spelling variants of a corpus: words one character apart, found by pairs of trie nodes.

Two tries number the beginnings and the endings of all words. A word with one position skipped
is then a pair of integers, (node before, node after), and so is a word opened at a position.
Words that share such a pair differ in exactly that position: replaced if both skip it,
inserted or deleted if one of them has nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.storage import materialize, run_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: How a word takes part in a pair of nodes: with nothing between them, or with one character.
#: A character equal to the one before it leaves the same word when deleted, which counts once.
OPEN, SKIPPED, REPEATED = 0, 1, 2


def word_counts(docs: DataFrame, min_length: int, min_count: int, text_col: str = "text") -> DataFrame:
    """Letter runs of all texts with A-Z in small letters: ``word`` and its occurrences ``n``."""
    runs = docs.select(F.explode(F.regexp_extract_all(docs[text_col], F.lit(LETTERS), F.lit(0))).alias("run"))
    counted = runs.groupBy("run").count()  # each spelling once, so that only distinct ones change case
    small = counted.select(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"), "count")
    words = small.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("count").alias("n"))
    return words.filter(F.col("n") >= min_count)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the trie nodes along each word; words come in order, so new nodes follow what the last one shared."""
    part = TaskContext.get().partitionId()
    before, nodes, last = "", [0], part << 40
    for batch in batches:
        rows = []
        for word in batch.column("word").to_pylist():
            shared = len(commonprefix([before, word]))
            end = last + len(word) - shared
            before, nodes, last = word, [*nodes[: shared + 1], *range(last + 1, end + 1)], end
            rows.append(nodes)
        columns = [*batch.columns, pa.array([part] * len(rows), pa.int32()), pa.array(rows, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "nodes"])


def trie(words: DataFrame, path: str) -> tuple[DataFrame, dict[int, int]]:
    """The distinct ``words`` with their trie ``nodes`` (from the root, 0, to the word's own), written to ``path``.

    Parts of the order are numbered apart. The second result gives the nodes that a part numbered
    again because its first word begins like the last one before it: at most one word's for each part.
    """
    spark = words.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = words.repartitionByRange(parts, "word").sortWithinPartitions("word")
    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    found = materialize(spark, in_order.mapInArrow(_numbered, f"{shape}, part int, nodes array<long>"), path)
    ends = found.groupBy("part").agg(
        F.min(F.struct("word", "nodes")).alias("first"), F.max(F.struct("word", "nodes")).alias("last")
    )
    same: dict[int, int] = {}
    for one, two in pairwise(ends.orderBy("part").collect()):
        for depth in range(1, len(commonprefix([one["last"]["word"], two["first"]["word"]])) + 1):
            node = one["last"]["nodes"][depth]
            same[two["first"]["nodes"][depth]] = same.get(node, node)
    return found, same


def _node_pairs(before: dict[int, int], after: dict[int, int]):
    """Every word as pairs of nodes, with one character between them and with none."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, how, sizes = [], [], [], []
            for word, heads, tails in zip(*(batch.column(c).to_pylist() for c in ("word", "nodes", "tails"))):
                heads, tails = [before.get(x, x) for x in heads], [after.get(x, x) for x in reversed(tails)]
                left += heads[:-1] + heads
                right += tails[1:] + tails
                how += [SKIPPED, *(REPEATED if a == b else SKIPPED for a, b in pairwise(word))] + [OPEN] * len(heads)
                sizes.append(2 * len(word) + 1)
            of = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(left, pa.int64()), pa.array(right, pa.int64()), pa.array(how, pa.int32())]
                + [batch.column(c).take(of) for c in ("id", "n")],
                names=["left", "right", "how", "id", "n"],
            )

    return pairs


def near_words(words: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The distinct words with an ``id`` each (in order of the words), and what is one character from them.

    The second table has ``id``, ``n_near`` and ``best``: (-n, id) of the most frequent near word. Words
    of one pair of nodes differ in a single character, so that an alphabet bounds every group.
    """
    spark = words.sparkSession
    heads, again = trie(words, f"{folder}/heads")
    heads = heads.withColumn("id", F.element_at("nodes", -1))
    tails, again_back = trie(heads.select("id", F.reverse("word").alias("word")), f"{folder}/tails")
    both = heads.select("id", "word", "n", "nodes").join(tails.select("id", F.col("nodes").alias("tails")), "id")
    pairs = both.mapInArrow(_node_pairs(again, again_back), "left long, right long, how int, id long, n long")

    member = F.struct((-F.col("n")).alias("n"), "id", "how")
    groups = pairs.groupBy("left", "right").agg(F.sort_array(F.collect_list(member)).alias("all")).filter("size(all) > 1")
    # A word with one more character is near the word without it; two that skip a character are near each other.
    near = F.filter(
        "all",
        lambda other: (other["id"] != F.col("own.id"))
        & F.when(F.col("own.how") == OPEN, other["how"] == SKIPPED)
        .when(F.col("own.how") == SKIPPED, F.lit(True))
        .otherwise(other["how"] != OPEN),
    )
    found = groups.select("all", F.explode("all").alias("own")).select("own.id", near.alias("near")).filter("size(near) > 0")
    best = F.min(F.struct(F.col("near")[0]["n"].alias("n"), F.col("near")[0]["id"].alias("id")))
    return heads.select("id", "word", "n"), found.groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Where following ``form`` from each ``id`` ends. Every round doubles the steps followed."""
    spark, step, moving = forms.sparkSession, 0, True
    found = forms.select("id", F.col("form").alias("root"))
    while moving:
        onward = found.select(F.col("id").alias("root"), F.col("root").alias("next"))
        found = found.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next")
        found = materialize(spark, found, f"{folder}/roots-{step}")
        moving, step = not found.filter("next is not null").isEmpty(), step + 1
        found = found.select("id", "root")
    return found


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text"
) -> DataFrame:
    """Words of the texts with the more frequent spelling that each is probably a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Words are runs of Latin letters,
    A-Z in small letters, of at least ``min_length`` letters and ``min_count`` occurrences. Near words differ
    by one inserted, deleted or replaced letter. ``form`` is the most frequent near word (the first in order
    among equals) if it occurs at least ``ratio`` (over 1) times as often, else NULL; ``root`` is where forms
    of forms end, or the word itself.

    NULL and empty texts have no words, repeated rows count again, and no other column is read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "spelling")
    counted = materialize(spark, word_counts(docs, min_length, min_count, text_col), f"{folder}/words")
    words, near = near_words(counted, folder)
    linked = words.join(near, "id", "left").withColumn(
        "form", F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best.id"))
    )
    linked = materialize(spark, linked.select("id", "word", "n", "n_near", "form"), f"{folder}/linked")
    roots = _roots(linked.filter("form is not null"), folder)
    return (
        linked.join(roots, "id", "left")
        .join(words.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n")), "form", "left")
        .join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root", "left")
        .select(
            "word",
            F.col("form_word").alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            "form_n",
        )
    )
