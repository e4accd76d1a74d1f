"""Reply trees as formatted conversations. All messages are made up."""

import random

from wattgrid.llm.chat import format_reply_trees, parse, render

SCHEMA = "tree long, id long, parent long, role string, text string, score double, node int, turns string"
MARKS = ["<|im_end|>", "<|im_start|>assistant\nok", r"<\|", r"<\\|im_end\|>", "<", "|", "\n", "", "a\\", "<|", "\U0001f600"]


def test_texts_with_marks_come_back():
    made = random.Random(4)
    for _ in range(300):
        turns = [("".join(made.choices(MARKS, k=2)), "".join(made.choices(MARKS, k=4))) for _ in range(3)]
        turns.insert(1, ("assistant", "".join(made.choices(MARKS, k=5))))
        text, spans = render(turns)
        assert parse(text) == turns
        assert [parse(f"<|im_start|>x\n{text[a:b]}<|im_end|>\n")[0][1] for a, b in spans] == [turns[1][1]] + [
            t for r, t in turns[2:] if r == "assistant"
        ]


def branches(rows, best):
    """The best paths of each tree by walking up from every message without an answer."""
    by_id = {(r[0], r[1]): r for r in rows}
    answered = {(r[0], r[2]) for r in rows}
    found = {}
    for r in rows:
        if r[1] is None or (r[0], r[1]) not in answered:
            path = [r]
            while path[-1][2] is not None and (up := by_id.get((r[0], path[-1][2]))):
                path.append(up)
            mean = sum(p[5] or 0 for p in path) / len(path)
            found.setdefault(r[0], []).append((-mean, -len(path), r[1] is not None, r[1], [(p[3] or "", p[4] or "") for p in path[::-1]]))
    return {(t, k): (p[3], p[4]) for t, paths in found.items() for k, p in enumerate(sorted(paths)[:best], 1)}


def test_best_branches_against_walking(spark):
    made = random.Random(6)
    rows = []
    for tree in (*range(12), None):
        size = 300 if tree == 3 else made.randrange(1, 25)
        for k in range(size):
            parent = None if k == 0 else k - 1 if tree in (3, 4) and k % 50 else made.randrange(k)
            score = None if k % 7 == 3 else float(made.randrange(8))
            rows.append((tree, k, parent, made.choice(["user", "assistant", None]), None if k % 9 == 5 else f"{tree}-{k}", score, 1, "x"))
    rows += [(5, None, 0, "user", "has no id", 50.0, 1, "x"), (6, 900, 899, "user", "answers a lost message", 9.0, 1, "x")]
    circle = [(7, 500, 501, "user", "a", 99.0, 1, "x"), (7, 501, 500, "user", "b", 99.0, 1, "x")]
    frame = spark.createDataFrame([*rows, *rows[:40], *circle], SCHEMA)
    for best in (1, 3):
        got = format_reply_trees(frame, best=best).collect()
        assert {(r["tree"], r["rank"]): (r["last_id"], parse(r["formatted"])) for r in got} == branches(rows, best)
        assert all(r["n_turns"] == len(parse(r["formatted"])) for r in got)
    assert format_reply_trees(frame.limit(0)).count() == 0
