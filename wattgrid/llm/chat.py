"""Training conversations from reply trees: the best-scored branches as marked-up text with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.storage import materialize, run_dir

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)
_MARK, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    r"""Puts a backslash into every ``<|``, and one more where there are some, so that no mark is left."""
    return _MARK.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The turns (role, text) as one string, and the spans of the texts whose role is ``learned``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n"
        text = escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, f"{END}\n"]
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a rendered conversation, as they were."""
    return [
        (re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
        for role, text in _TURN.findall(formatted)
    ]


def _rendered(learned: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [render([(t["role"], t["text"]) for t in x.as_py()], learned) for x in part.column("turns")]
                spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in made]
                kept = [c for c in part.schema.names if c != "turns"]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in kept),
                        pa.array([text for text, _ in made], pa.string()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ],
                    names=[*kept, "formatted", "loss_spans"],
                )

    return write


def _climbed(links: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Joins ``links`` (node, up, score) with themselves until every node has reached its root.

    Round k joins stretches of 2**k answers, so that rounds grow with the logarithm of the depth, and only
    nodes still on their way take part. Returns the links (node, up) of each round and, for every node below
    a root, its ``depth`` (1: the root) and total ``score``.
    """
    spark = links.sparkSession
    now = materialize(spark, links.withColumn("depth", F.lit(1).cast("long")), f"{folder}/up-0")
    there, rounds, before = now.filter("up is null"), [], None
    while (n := (on_way := now.filter("up is not null")).count()) and n != before:  # what never ends is a circle
        before = n
        rounds.append(on_way.select("node", "up"))
        top = there.union(on_way).toDF("up", "next", "more", "further")
        now = on_way.join(top, "up").select(
            "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("further")).alias("depth")
        )
        now = materialize(spark, now, f"{folder}/up-{len(rounds)}")
        there = there.union(now.filter("up is null"))
    return rounds, there.select("node", "score", "depth")


def format_reply_trees(
    messages: DataFrame,
    best: int = 1,
    learned: str = "assistant",
    tree_col: str = "tree",
    id_col: str = "id",
    parent_col: str = "parent",
    score_col: str = "score",
) -> DataFrame:
    """The ``best`` branches of every reply tree, each as one conversation from the first message to the last.

    ``messages`` also has the columns ``role`` and ``text``. Branches of a tree rank by the mean score of their
    messages, then by length, then by the id of their last message. Returns ``tree``, ``rank`` (from 1), ``last_id``,
    ``score``, ``n_turns``, ``formatted`` and ``loss_spans``: where in it, in characters, the texts of the role
    ``learned`` stand. ``parse`` gives back the turns, whatever marks their texts contain.

    A message whose parent isn't in its tree begins a branch. NULL roles and texts are empty, a NULL score is 0,
    and a NULL tree is a tree. Messages with a NULL id can't be answered. An id that a tree repeats counts once, with
    its least row in order of parent, role, text and score. Messages that answer each other in a circle have no
    beginning and are left out.
    """
    spark = messages.sparkSession
    folder = run_dir(spark, "chat")
    m = messages
    rows = m.select(
        m[tree_col].alias("tree"),
        m[id_col].alias("id"),
        m[parent_col].alias("parent"),
        F.coalesce(m["role"], F.lit("")).alias("role"),
        F.coalesce(m["text"], F.lit("")).alias("text"),
        F.coalesce(m[score_col].cast("double"), F.lit(0.0)).alias("score"),
    )
    apart = F.when(F.col("id").isNull(), F.xxhash64("parent", "role", "text", "score"))
    once = rows.groupBy("tree", "id", apart.alias("apart")).agg(F.min(F.struct("parent", "role", "text", "score")).alias("m"))
    once = once.select("tree", "id", "m.*", F.monotonically_increasing_id().alias("node"))
    once = materialize(spark, once, f"{folder}/messages")

    own = once.select("tree", "parent", "node", "score").alias("own")
    up = once.filter("id is not null").select("tree", F.col("id").alias("parent"), F.col("node").alias("up")).alias("up")
    same = F.col("own.tree").eqNullSafe(F.col("up.tree")) & (F.col("own.parent") == F.col("up.parent"))
    rounds, ends = _climbed(own.join(up, same, "left").select("own.node", "up.up", "own.score"), folder)

    leaves = ends.join(rounds[0].select(F.col("up").alias("node")).distinct(), "node", "left_anti") if rounds else ends
    leaves = leaves.join(once.select("node", "tree", "id"), "node").withColumn("score", F.col("score") / F.col("depth"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("depth"), "id", "node")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    chosen = materialize(spark, chosen, f"{folder}/chosen")

    # Steps of 2**k answers, the longest first, reach every message above a leaf once.
    path = chosen.select(F.col("node").alias("leaf"), "node")
    for k, links in reversed(list(enumerate(rounds))):
        path = path.union(path.join(links, "node").select("leaf", F.col("up").alias("node")))
        path = materialize(spark, path, f"{folder}/path-{k}")
    turns = path.join(ends.select("node", "depth"), "node").join(once.select("node", "role", "text"), "node")
    turns = turns.groupBy(F.col("leaf").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")
    )
    found = chosen.join(turns, "node").select("tree", "rank", F.col("id").alias("last_id"), "score", F.col("depth").alias("n_turns"), "turns")
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name != "turns"]
    shape = ", ".join([*kinds, "formatted string, loss_spans array<struct<start: long, end: long>>"])
    return found.mapInArrow(_rendered(learned), shape)
