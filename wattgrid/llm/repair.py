"""Cheapest repair of conversations: turns dropped, given another role or inserted until roles alternate.

A turn's role and fault are one letter, a conversation's turns its signature. Signatures in order of
their ends follow each other like the paths of an automaton that shares every common ending. The
cheapest edits from a node on depend only on what follows and on which role may come next, so they are
worked out once for each node and state of the grammar, whatever number of conversations pass there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.storage import materialize, run_dir

#: Which role may follow in each state and the state after it: the start, a system turn, a user turn, an answer.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
START, ASKED, DONE = 0, 2, 3
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
DROP, OTHER = "d", "x"
SPACE = " \t\n\x0b\x0c\r"

#: Cost, first edit and the plan for the rest.
Plan = tuple[float, str, "Plan | None"]


def _inserted(plans: list[Plan]) -> list[Plan]:
    """The plans of each state where a missing turn may also be put in first."""
    for state in (ASKED, DONE, START, 1):
        after = plans[next(to for role, to in STEPS[state].items() if role in ROLES)]
        plans[state] = min(plans[state], (after[0] + INSERT, "I", after), key=lambda p: p[:2])
    return plans


#: Nothing follows: a conversation may end before it starts or after an answer.
LAST = _inserted([(0, "", None) if state in (START, DONE) else (float("inf"), "", None) for state in range(4)])


def plans_from(turn: str, after: list[Plan]) -> list[Plan]:
    """The cheapest plan of each state from ``turn`` on. Plans of equal cost differ in their first edit."""
    plans = []
    for state, steps in enumerate(STEPS):
        options = [(after[state][0] + DELETE, "D", after[state])]
        if turn != DROP:
            fault = TRUNCATED if turn.isupper() else 0
            for role, to in steps.items():
                if role == turn.lower():
                    options.append((after[to][0] + fault, "K", after[to]))
                if role in ROLES:
                    options.append((after[to][0] + fault + REROLE, "R", after[to]))
        plans.append(min(options, key=lambda p: p[:2]))
    return _inserted(plans)


def edits(plan: Plan | None) -> Iterator[str]:
    while plan:
        yield plan[1]
        plan = plan[2]


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``cost`` and ``audit`` to conversations in order of their reversed signatures, ``backward``."""
    before, nodes, audit = "", [LAST], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("backward").to_pylist():
            if signature != before:
                shared = sum(1 for _ in takewhile(lambda p: p[0] == p[1], zip(before, signature)))
                del nodes[shared + 1 :]
                for turn in signature[shared:]:
                    nodes.append(plans_from(turn, nodes[-1]))
                before, audit = signature, "".join(edits(nodes[-1][START]))
            costs.append(int(nodes[-1][START][0]))
            audits.append(audit)
        kept = [c for c in batch.schema.names if c != "backward"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
            names=[*kept, "cost", "audit"],
        )


def _in_order(turns: DataFrame, conv_col: str) -> DataFrame:
    """``conv``, ``turn``, ``role`` and ``text``, with a ``digest`` that orders and compares texts."""
    return turns.select(
        turns[conv_col].alias("conv"), *(turns[c].alias(c) for c in ("turn", "role", "text")), F.md5(turns["text"].cast("binary")).alias("digest")
    )


def _signatures(turns: DataFrame) -> DataFrame:
    """Each conversation's counts of faults and its signature, ``backward``."""
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    blank, cut = F.coalesce(end, F.lit("")) == "", ~end.isin(".", "!", "?")
    again = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    fault = F.when(blank, "blank").when(F.col("again"), "duplicate").when(cut, "truncated")
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNotNull(), DROP).otherwise(role)
    rows = turns.withColumn("again", again).withColumn("fault", fault)
    rows = rows.select("conv", "turn", "role", "digest", "again", "fault", letter.alias("letter"), initial.alias("initial"))
    whole = rows.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "again", "letter", "initial"))).alias("turns"),
    )
    follows = F.zip_with(
        F.slice("turns", 1, F.size("turns") - 1), F.slice("turns", 2, F.size("turns")), lambda a, b: F.concat(a["initial"], b["initial"])
    )
    illegal = F.size(F.filter(follows, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")
    backward = F.array_join(F.reverse(F.col("turns.letter")), "")
    return whole.select("conv", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), backward.alias("backward"))


def repair_plans(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    ``turns`` has ``conv_col``, ``turn``, ``role`` and ``text``. A mended conversation is empty, or has an
    optional system turn and then user and assistant in turn. Turns stand in order of ``turn`` (NULL first),
    then of role and digest.

    Returns ``conv``; ``gaps``, the missing turn numbers; the turns that are ``blank``, else ``duplicate`` (role and
    text came before), else ``truncated`` (no final ``.!?``); ``illegal``, the neighbours whose roles can't follow each
    other; ``cost``; and ``audit``, a letter for each edit in order: Keep a turn (0), give it another Role (1), Delete
    it (2; a must for blank and duplicate turns) or Insert an empty one (5). A truncated turn that stays costs 5 more.
    Among equally cheap audits the first in alphabetical order counts.

    A NULL role fits nowhere, a NULL text is blank. Repeated rows are duplicates. Rows with a NULL ``conv_col`` are one
    conversation. Only digests and letters of its turns are brought together, not their texts.
    """
    spark = turns.sparkSession
    found = materialize(spark, _signatures(_in_order(turns, conv_col)), f"{run_dir(spark, 'repair')}/signatures")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A signature that many conversations share is spread by their ids.
    in_order = found.repartitionByRange(parts, "backward", "conv").sortWithinPartitions("backward")
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in found.schema if f.name != "backward"]
    return in_order.mapInArrow(_planned, ", ".join([*kinds, "cost long, audit string"]))


def _mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's audit, which comes before its turns."""
    conv, audit, state, position = None, iter(""), START, 0
    edit = None

    def added(turn_role: str | None, text: str) -> tuple:
        nonlocal state, position
        letter = turn_role[0] if turn_role else next(r for r in STEPS[state] if r in ROLES)
        state, position = STEPS[state][letter], position + 1
        return conv, position - 1, turn_role or ROLES[letter], text

    for batch in batches:
        rows = []
        for new_conv, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "is_turn", "role", "text"))):
            while edit == "I":
                rows.append(added(None, ""))
                edit = next(audit, None)
            if not is_turn:
                conv, audit, state, position = new_conv, iter(text), START, 0
            elif edit != "D":
                rows.append(added(role if edit == "K" else None, text))
            edit = next(audit, None)
        yield _rows(batch, rows)
    rows = []
    while edit == "I":
        rows.append(added(None, ""))
        edit = next(audit, None)
    if rows:
        yield _rows(batch, rows)


def _rows(like: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    kinds = (like.schema.field("conv").type, pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names=["conv", "position", "role", "text"]
    )


def repaired_turns(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The turns after the edits of ``plans``: ``conv``, ``position`` (from 0), ``role`` and ``text``.

    Each conversation's turns stand together and in order in one partition. Texts stream through it one
    batch at a time. Conversations that lose all their turns have no row.
    """
    rows = _in_order(turns, conv_col).withColumn("is_turn", F.lit(True))
    audits = plans.select("conv", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    both = rows.unionByName(audits, allowMissingColumns=True)
    in_order = both.repartition("conv").sortWithinPartitions("conv", "is_turn", "turn", "role", "digest")
    kind = rows.schema["conv"].dataType.simpleString()
    return in_order.select("conv", "is_turn", "role", "text").mapInArrow(
        _mended, f"conv {kind}, position long, role string, text string"
    )
