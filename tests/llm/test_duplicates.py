"""Near-duplicate search against brute force. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import xxhash

from wattgrid.llm.components import connected_components
from wattgrid.llm.paragraphs import repeated_paragraphs, tune_bands
from wattgrid.llm.simhash import close_fingerprints, fingerprint, simhash_groups
from wattgrid.storage import run_dir


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 30)] + [(7, 7), (None, 3), (500, 400)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), run_dir(spark, "test"))
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r[0]: r[1] for r in got.collect()} == components({n for p in real for n in p}, real)


def test_fingerprint_by_its_definition():
    text = "A b C d e Éa a b c"
    words = "a b c d e Éa a b c".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) == bits
    assert fingerprint("One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_no_close_pair_is_missed(spark, monkeypatch):
    made = random.Random(3)
    values = {made.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1, 1, 3}
    for v in list(values)[:150]:
        values.add(v ^ 1 << made.randrange(64) ^ 1 << made.randrange(64))
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    frame = spark.createDataFrame([(v,) for v in signed], "value long")
    for segments, tile in ((4, 4096), (8, 4096), (4, 1)):
        monkeypatch.setattr("wattgrid.llm.simhash.SEGMENTS", ((None, segments),))
        monkeypatch.setattr("wattgrid.llm.simhash.TILE", tile)
        links = [tuple(r) for r in close_fingerprints(frame, 2).collect()]
        assert components(signed, links) == components(signed, close)


def test_a_crowded_cell_is_compared_in_several_tasks(spark, monkeypatch):
    """All values have the same bit counts in every segment, so that they meet in one cell."""
    values = sorted({(1 << a | 1 << 16 + b | 1 << 32 + c | 1 << 48) for a in range(16) for b in range(16) for c in range(12)})
    monkeypatch.setattr("wattgrid.llm.simhash.TILE", 256)
    monkeypatch.setattr("wattgrid.llm.simhash._links", lambda radius: count_pairs)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = [r["a"] for r in close_fingerprints(spark.createDataFrame([(v,) for v in values], "value long"), 2).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = -(-len(values) // 256)
    assert sum(counts) == parts * (parts + 1) // 2 and max(counts) < sum(counts) / 2


def count_pairs(batches):
    n = sum(batch.num_rows for batch in batches)
    yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([0])], names=["a", "b"])


def test_simhash_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    data = [(5, base), (3, base.upper()), (9, base + " more"), (7, None), (8, ""), (8, ""), (None, base), (1, "alone here")]
    docs = spark.createDataFrame([(*d, 0) for d in data], "doc_id long, text string, fp int")
    got = [(r["id"], r["component_id"]) for r in simhash_groups(docs).collect()]
    prints = {d: fingerprint(d[1], 3) for d in data}
    near = {d[0] for d in data if (prints[d] ^ fingerprint(base, 3)).bit_count() <= 2} - {None}
    assert sorted(got, key=str) == sorted(
        [(i, min(near) if i in near or i is None else 7 if i in (7, 8) else i) for i, _ in data], key=str
    )
    assert simhash_groups(docs.limit(0)).count() == 0


def jaccard(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a.lower().split(), b.lower().split()))
    return len(a & b) / len(a | b)


def test_repeated_paragraphs_against_brute_force(spark):
    made = random.Random(5)
    passages = [[f"p{k}w{made.randrange(90)}" for _ in range(60)] for k in range(8)]
    texts = []
    for k in range(60):
        passage = list(made.choice(passages))
        if k % 2:
            passage[made.randrange(60)] = f"edit{k}"
        texts.append("\n".join([" ".join(f"own{k}x{i}" for i in range(25)), "short line", " ".join(passage)]))
    data = [*enumerate(texts), (99, None), (98, ""), (3, texts[3])]
    docs = spark.createDataFrame([(*d, "x") for d in data], "doc_id long, text string, key string")
    paragraphs = [(i, at, line) for i, t in data for at, line in enumerate((t or "").split("\n")) if len(line.split()) >= 20]
    nodes = range(len(paragraphs))
    same = [(a, b) for a in nodes for b in nodes if a < b and jaccard(paragraphs[a][2], paragraphs[b][2]) >= 0.8]
    groups = {}
    for n, r in components(nodes, same).items():
        groups.setdefault(r, []).append(paragraphs[n][:2])
    want = sorted((*p, len(g), min(g)[0], p != min(g)) for g in groups.values() if len(g) > 1 for p in g)
    got = repeated_paragraphs(docs).select("id", "paragraph", "copies", "kept_id", "removed").collect()
    assert sorted(map(tuple, got)) == want
    assert repeated_paragraphs(docs.limit(0)).count() == 0


def test_bands_reach_their_recall():
    bands, rows = tune_bands(0.8)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99


def test_paragraphs_of_rows_without_an_id_of_their_own(spark):
    plain = [[f"p{k}w{i}" for i in range(100)] for k in range(12)]
    data = [(None if k < 6 else 7, " ".join(words)) for k, words in enumerate(plain)]
    data += [(100 + k, " ".join([*words[:50], "edited", *words[51:]])) for k, words in enumerate(plain)]
    got = repeated_paragraphs(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert len(got) == len(data) and all(r["copies"] == 2 for r in got)
    assert len({r["cluster"] for r in got}) == len(plain)
