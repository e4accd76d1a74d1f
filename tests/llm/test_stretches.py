"""Repeated passages anywhere in texts, against a search of all word runs. All texts are made up."""

import random

from wattgrid.llm.stretches import STRETCH, repeated_stretches


def runs(text, length):
    words = (text or "").lower().split()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def test_embedded_passages_are_found(spark):
    made = random.Random(11)

    def own(k, n):
        return [f"d{k}w{made.randrange(400)}" for _ in range(n)]

    passages = [own(f"p{k}", 51 + 5 * k) for k in range(20)]
    data = []
    for k in range(120):
        words = [*own(k, made.randrange(3, 90)), *(w.upper() if k % 2 else w for w in made.choice(passages)), *own(k, made.randrange(60))]
        data.append((k, "".join(w + made.choice("  \n\t") for w in words)))
    alone = [(k, " ".join(own(k, 200))) for k in range(200, 230)]
    twice = own(300, 70)
    data += [*alone, (300, " ".join([*twice, *own(300, 40), *twice])), (None, data[0][1]), (500, None), (501, ""), (502, "short"), data[1]]
    made.shuffle(data)
    rows = repeated_stretches(spark.createDataFrame([(*d, 1, 2) for d in data], "doc_id long, text string, row int, key int")).collect()
    found = {r["id"] for r in rows}
    sharing = {i for i, t in data if any(i != j and runs(t, 51) & runs(u, 51) for j, u in data)}
    assert len(found & sharing) >= 0.98 * len(sharing) and not found - sharing
    texts = {i: t.lower().split() for i, t in data if t}
    for r in rows:
        passage = texts[r["id"]][r["start_word"] : r["start_word"] + r["n_words"]]
        assert len(passage) == r["n_words"] >= STRETCH
        assert " ".join(passage) in " ".join(texts[r["kept_id"]])
        assert r["removed"] or r["kept_id"] == r["id"]
        assert r["copies"] >= 2
    assert sum(r["n_words"] for r in rows if r["id"] in sharing) > 40 * len(sharing)


def test_no_rows_no_passages(spark):
    assert repeated_stretches(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    same = [(1, "same words " * 30_000), (2, "same words " * 30_000)]
    assert repeated_stretches(spark.createDataFrame(same, "doc_id long, text string")).count() <= 2
