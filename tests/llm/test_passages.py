"""Benchmark passages, licenses, packing, token files and languages. All texts are made up."""

import os
import random

import numpy as np

from wattgrid.llm.decontaminate import benchmark_passages
from wattgrid.llm.language import identify_languages
from wattgrid.llm.licenses import find_licenses, license_texts
from wattgrid.llm.packing import OpenBins, best_fit, encoding, token_pieces
from wattgrid.llm.passages import banded_matches, local_alignment
from wattgrid.llm.token_files import count_tokens

DOCS = "doc_id long, text string, item string, seeds int"


def test_local_alignment_against_the_textbook_table():
    made = random.Random(1)
    for _ in range(60):
        a, b = ([made.choice("abcd") for _ in range(made.randrange(1, 14))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                diagonal = table[i - 1, j - 1] + (1 if x == y else -0.5)
                table[i, j] = max(0, diagonal, table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        assert local_alignment(a, b)[0] == table.max()


def test_banded_matches_are_a_longest_common_subsequence():
    made = random.Random(2)
    for _ in range(60):
        a, b = ([made.choice("abcde") for _ in range(made.randrange(1, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(table[i - 1, j], table[i, j - 1], table[i - 1, j - 1] + (x == y))
        pairs = banded_matches(a, b, 0, 12)
        assert len(pairs) == table.max() and all(a[i] == b[j] for i, j in pairs)
        assert (np.diff(pairs, axis=0) > 0).all()


def test_edited_benchmark_passages_are_found(spark):
    made = random.Random(4)
    text = lambda tag, n: [f"{tag}{made.randrange(10_000)}" for _ in range(n)]
    items = [text(f"i{k}x", 40) for k in range(5)]
    edited = [w if i % 9 else "changed" for i, w in enumerate(items[1])]
    data = [
        (0, " ".join(text("a", 300) + items[0] + text("b", 9000))),
        (1, "!! ".join(text("c", 30) + edited).upper()),
        (2, " ".join(text("d", 200))),
        (3, " ".join(text("e", 50) + items[2][:6] + text("f", 50))),  # a phrase is no copy
        (4, None),
        (5, ""),
        (None, " ".join(items[3])),
    ]
    docs = spark.createDataFrame([(*d, "x", 1) for d in data], DOCS)
    bench = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (8, None), (9, "two words")], "item_id long, text string")
    got = {(r["id"], r["item"]): r for r in benchmark_passages(docs, bench).collect()}
    assert set(got) == {(0, 0), (1, 1), (None, 3)}
    assert got[0, 0]["score"] == 1 and (got[0, 0]["start_word"], got[0, 0]["end_word"]) == (300, 340)
    assert got[0, 0]["passage"] == " ".join(items[0])
    assert benchmark_passages(docs.limit(0), bench).count() == benchmark_passages(docs, bench.limit(0)).count() == 0


def test_every_copy_is_reported(spark):
    made = random.Random(7)
    text = lambda tag, n: [f"{tag}{made.randrange(10_000)}" for _ in range(n)]
    items = [text(f"i{k}x", made.randrange(12, 50)) for k in range(8)]
    data, want = [], []
    for doc in range(40):
        words = text("d", made.randrange(20))
        for _ in range(made.randrange(5)):
            k = made.randrange(8)
            copy = [w if made.random() > 0.08 or i < 4 else "edited" for i, w in enumerate(items[k])]
            kept = sum(a == b for a, b in zip(copy, items[k]))
            if kept - 0.5 * (len(copy) - kept) >= 0.5 * len(copy):
                want.append((doc, k, len(words)))
            words += copy + text("d", made.choice((0, 5, 200)))
        data.append((doc, " ".join(words), "", 0))
    bench = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    got = [(r["id"], r["item"], r["start_word"]) for r in benchmark_passages(spark.createDataFrame(data, DOCS), bench).collect()]
    assert sorted(got) == sorted(want)


def test_an_item_leaked_everywhere_is_still_found(spark):
    item = " ".join(f"leak{i}" for i in range(30))
    docs = spark.createDataFrame([(i, f"text {i} {item}", "", 0) for i in range(50)], DOCS)
    assert benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).count() == 50


def test_one_intact_seed_is_enough_however_common(spark):
    item = [f"w{i}" for i in range(20)]
    edited = " ".join("new" if i in (3, 7, 11, 16) else w for i, w in enumerate(item))
    data = [*((i, f"copy {i} {edited}") for i in range(30)), (30, "just w12 w13 w14 w15 here"), (31, "so what is this then")]
    docs = spark.createDataFrame([(*d, "", 0) for d in data], DOCS)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "What is this then?")], "item_id int, text string")
    got = {(r["id"], r["item"]): r["score"] for r in benchmark_passages(docs, bench).collect()}
    assert got == {**{(i, 1): 0.7 for i in range(30)}, (31, 2): 1.0}


def test_a_long_part_of_a_long_item_is_found(spark):
    item, rest = [f"w{i}" for i in range(300)], " ".join(f"x{i}" for i in range(200))
    data = [(1, f"{rest} {' '.join(item[90:230])} {rest}"), (2, f"{rest} {' '.join(item[90:115])} {rest}")]
    docs = spark.createDataFrame([(*d, "", 0) for d in data], DOCS)
    got = benchmark_passages(docs, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")).collect()
    assert [(r["id"], r["score"], r["start_word"], r["end_word"]) for r in got] == [(1, 140 / 300, 200, 340)]


def test_license_notices(spark):
    data = [
        (1, "Words before.\nReleased under the MIT License.\nWords after."),
        (2, "this work is LICENSED under the gnu general public license (version 3)"),
        (3, "the license of this car is under review"),
        (4, None),
        (5, ""),
    ]
    got = find_licenses(spark.createDataFrame([(*d, "", 0) for d in data], DOCS)).collect()
    assert [(r["id"], r["license"], r["coverage"], r["start_word"], r["end_word"]) for r in got] == [
        (1, "MIT", 1.0, 2, 7),
        (2, "GPL-3.0", 1.0, 0, 12),
    ]


def test_related_licenses_are_told_apart(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    notices = {
        "GPL-2.0": gnu.format("General Public License", "2"),
        "GPL-3.0": gnu.format("General Public License", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"),
        "LGPL-3.0": gnu.format("Lesser General Public License", "3").replace("program", "library"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"),
        "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
        "CC-BY-4.0": "This text is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-NC-SA-4.0": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    }
    whole = {name: texts[-1] for name, texts in license_texts().items() if name in ("MIT", "ISC", "0BSD", "Zlib", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")}
    data = [(name, f"Words before 1999.\n{text}\n and after") for name, text in [*notices.items(), *whole.items()]]
    got = {}
    for r in find_licenses(spark.createDataFrame(data, "doc_id string, text string")).collect():
        got.setdefault(r["id"], []).append((r["license"], r["coverage"] > 0.9, r["start_word"] in range(3, 17)))
    assert got == {name: [(name, True, True)] for name, _ in data}


def test_an_unknown_relative_is_no_match(spark):
    data = [(1, "Licensed under CC BY-ND 3.0."), (2, "Licensed under the Apache License, Version 1.1")]
    assert find_licenses(spark.createDataFrame(data, "doc_id long, text string")).count() == 0


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_open_bins_give_the_tightest_fit():
    made, bins, plain = random.Random(6), OpenBins(50), []
    for name in range(3000):
        length = made.randrange(1, 51)
        fits = [room for room, _ in plain if room >= length]
        got = bins.take(length)
        assert (got[0] if got else None) == (min(fits) if fits else None)
        if got:
            plain.remove(got)
        room = made.randrange(1, 51)
        bins.add(room, name)
        plain.append((room, name))


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Some words, it's 12 of them… é中\U0001f600\n\n  x", None, "", "word " * 5000, " " * 3000, "a" * 4000, "same", "same", "one <|endoftext|>\n<|endoftext|><|endoftext| > two"]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS)
    got = best_fit(token_pieces(docs, ranks())).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in got if r["id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] == 1024 for r in pieces[1:]) and [r["piece"] for r in pieces] == list(range(len(pieces)))
    for name in {r["sequence_id"] for r in got}:
        at = 0
        for r in sorted((r for r in got if r["sequence_id"] == name), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024
    assert len({r["sequence_id"] for r in got}) == -(-sum(r["length"] for r in got) // 1024)
    assert best_fit(token_pieces(docs.limit(0), ranks())).count() == 0
    assert encoding(ranks()).encode_ordinary("<|endoftext|>") != [50256]


def test_token_counts_across_blocks(spark, tmp_path):
    made = random.Random(8)
    files = {"a": [0, 3, 40, 0, 1, 17], "b": [0], "c": [], "d": [5, 100]}
    for name, lengths in files.items():
        tokens = [t for n in lengths for t in [*(made.randrange(9) for _ in range(n)), 99]]
        tokens = tokens[:-1] if name == "d" else tokens  # the last document isn't ended
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    for block in (1, 7, 8, 1000):
        got = count_tokens(spark, [f"file://{tmp_path}"], 99, block).orderBy("file", "position").collect()
        counted = {n: [r["n_tokens"] for r in got if r["file"].endswith(f"/{n}")] for n in files}
        assert counted == files


def test_languages_on_unseen_texts(spark):
    made = random.Random(9)
    parts = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["é", "eau", "oi", "qu"]}
    text = lambda p, n: " ".join("".join(made.choice(p) for _ in range(3)) for _ in range(n))
    seen = [(text(p, 40), name) for name, p in parts.items() for _ in range(80)]
    data = [(i, text(p, made.randrange(5, 300)), name) for name, p in parts.items() for i in range(30)]
    odd = [(1, None, "und"), (2, "", "und"), (3, "12 %% 3", "und"), (None, text(parts["aa"], 50), "aa")]
    docs = spark.createDataFrame(data + odd, "doc_id long, text string, lang string")
    examples = spark.createDataFrame([*seen, (None, "aa"), ("x", None)], "text string, lang string")
    got = {(r["id"], t): r for r, t in zip(identify_languages(docs, examples).collect(), [d[2] for d in data + odd])}
    assert sum(r["lang_pred"] == t for (_, t), r in got.items()) >= 0.97 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert all(r["lang_pred"] == "und" for (_, t), r in got.items() if t == "und")
    assert {r["lang_pred"] for r in identify_languages(docs, examples.limit(0)).collect()} == {"und"}
