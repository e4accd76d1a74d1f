"""Spelling variants against brute force. All words are made up."""

import random
from collections import Counter
from itertools import islice

import pytest

from wattgrid.llm.spelling import spelling_variants


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=5):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def made_words(seed):
    made = random.Random(seed)
    words = {"".join(made.choices("aabcé", k=made.randrange(6, 9))) for _ in range(150)}
    words |= {w[:k] + made.choice("abcz") + w[k + made.randrange(2) :] for w in list(words) for k in (0, 3, 6)}
    return {w: made.choice((5, 6, 24, 25, 130, 700)) for w in sorted(words) if len(w) >= 6}


@pytest.mark.parametrize("parts", ["1", "8"])
def test_forms_against_brute_force(spark, parts):
    counts = made_words(1)
    spellings = [w for w, n in counts.items() for _ in range(n)]
    random.Random(2).shuffle(spellings)
    left = iter(spellings)
    texts = iter(lambda: "\n".join(islice(left, 5000)), "")
    rows = [*((k, t.upper().replace("É", "é") if k % 2 else t, 0, "x") for k, t in enumerate(texts)), (None, None, 1, "y"), (1, "", 1, "z")]
    docs = spark.createDataFrame(rows, "id long, text string, n int, word string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = sorted(tuple(r) for r in spelling_variants(docs).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == expected(counts)
    assert any(r[1] and r[2] != r[1] for r in got)  # chains of forms


def test_a_few_texts(spark):
    docs = spark.createDataFrame([("colour-Colour colour2colour " * 2 + "short coloür",)] * 5 + [("colur " * 8,), ("x" * 50_000 + " ",)], "text string")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs, min_length=5).collect()}
    want = Counter({"colour": 40, "colur": 8, "short": 5, "coloür": 5})
    assert got == {r[0]: r[1:] for r in expected(want)}
    assert spelling_variants(docs.limit(0)).count() == 0
    assert [r["word"] for r in spelling_variants(docs, min_length=7, min_count=1).collect()] == ["x" * 50_000]
