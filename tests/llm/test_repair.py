"""Conversation repair against a search over whole audits. All turns are made up."""

import random
import re
from functools import lru_cache

from wattgrid.llm.repair import repair_plans, repaired_turns

ROLES = {"u": "user", "a": "assistant"}


def faults(rows):
    """The turns in order with their first fault."""
    seen, out = set(), []
    for turn, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(((role or "")[:1], fault))
    return out


def cheapest(turns):
    """The least (cost, audit) over all edits with at most one turn put in before each turn and two at the end."""

    @lru_cache(None)
    def search(at, roles, added):
        ends = [(0, "")] if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(roles)) else []
        role, fault = turns[at] if at < len(turns) else ("", "")
        later = []
        if at < len(turns):
            later.append((2, "D", roles, 0))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                later.append((more, "K", roles + (role,), 0))
                later += [(more + 1, "R", roles + (r,), 0) for r in "ua"]
        if added < (1 if at < len(turns) else 2):
            later += [(5, "I", roles + (r,), added + 1) for r in "ua"]
        for cost, edit, now, n in later:
            if re.fullmatch("s?(ua)*u?", "".join(now)) and "" not in now:
                found = search(at + (edit != "I"), now, n)
                if found:
                    ends.append((cost + found[0], edit + found[1]))
        return min(ends, default=None)

    return search(0, (), 0)


def applied(rows, audit):
    out, left = [], iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(left)
        if edit == "K":
            out.append(row[1:])
        elif edit != "D":
            before = out[-1][0][:1] if out else "s"
            out.append((ROLES["a" if before == "u" else "u"], "" if edit == "I" else row[2]))
    return out


def test_repairs_against_a_full_search(spark):
    made = random.Random(8)
    texts = ["Yes.", "No!", "Why?\n", "cut off", " \t", None, "Good. "]
    convs = {
        c: sorted((k, made.choice(["user", "assistant", "system", "tool", "user", "assistant"]), made.choice(texts)) for k in sorted(made.sample(range(9), made.randrange(1, 6))))
        for c in range(150)
    }
    convs[200] = [(None, "user", "No turn."), (4, None, "No role."), (5, "", "Empty role.")]
    rows = [(c, *r, "x", 0) for c, turns in convs.items() for r in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string, fault int")
    plans = repair_plans(frame)
    mended = {}
    for r in repaired_turns(frame, plans).collect():
        mended.setdefault(r["conv"], []).append((r["position"], r["role"], r["text"]))
    got = {r["conv"]: r for r in plans.collect()}
    assert set(got) == set(convs)
    for c, turns in convs.items():
        r, marked = got[c], faults(turns)
        assert (r["cost"], r["audit"]) == cheapest(tuple(marked))
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [
            sum(x[1] == f for x in marked) for f in ("blank", "duplicate", "truncated")
        ]
        assert r["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        numbers = [t[0] for t in turns if t[0] is not None]
        assert r["gaps"] == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert mended.get(c, []) == [(k, *t) for k, t in enumerate(applied(turns, r["audit"]))]


def test_copies_and_long_conversations(spark):
    long = [(7, k, "assistant" if k % 2 else "user", f"Turn {k}.") for k in range(3000)]
    frame = spark.createDataFrame([*long, *long[:2], (8, 1, "user", "Hello?")], "conv_id long, turn long, role string, text string")
    got = {r["conv"]: (r["duplicate"], r["cost"], r["audit"]) for r in repair_plans(frame).collect()}
    assert got == {7: (2, 4, "KDKD" + "K" * 2998), 8: (0, 2, "D")}
    assert repair_plans(frame.limit(0)).count() == 0
    assert repaired_turns(frame.limit(0), repair_plans(frame.limit(0))).count() == 0
