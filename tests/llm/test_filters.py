"""Quality rules, line removal and shards against plain Python versions. All texts are made up."""

import re
import zlib
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from wattgrid.llm.boilerplate import drop_boilerplate
from wattgrid.llm.quality import binomial_cdf, quality_verdicts
from wattgrid.llm.shards import balanced_shards

SCHEMA = "doc_id long, text string, lang string, source string, size int, id string, carried int, kept string"
LABELS = "doc_id long, quality int, toxic int"


def rows(texts, **extra):
    """Documents with clashing extra columns, one NULL id and one repeated row."""
    made = [(i, t, extra.get("lang", "en"), "s", 1, "x", 2, "y") for i, t in enumerate(texts)]
    return [*made, made[0], (None, "no id, ten words or more are in this made text here", None, None, 0, None, 0, None)]


TEXTS = [
    "one two three four five six seven eight nine ten eleven",
    "a b c d e a b c d e a b c d e",
    "same line here\nsame line here\n\n \nother words follow so that there are ten of them",
    "x y café \U0001f600 # * $ % & | < >\t\x0bend \x1cz",
    "",
    None,
    " \n\t ",
    "long " * 30_000,
    "tail a b c d e f tail a b c d e f g",
]


def expected(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(found) < 10 or 100 * len(covered) > 20 * len(found)
    return (len(found), sum(map(len, found)), symbols, dup, len(covered), failed)


def test_measures_match_python(spark):
    data = rows(TEXTS)
    docs, labels = spark.createDataFrame(data, SCHEMA), spark.createDataFrame([], LABELS)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = quality_verdicts(docs, labels).select("carried.doc_id", *names, "kept").collect()
    assert Counter((r[0], *r[1:7]) for r in got) == Counter((d[0], *expected(d[1])) for d in data)
    assert all(r["kept"] == (not r["base_failed"]) for r in got)  # no label, no further rule


def test_cutoffs_reject_junk_and_spare_good_texts(spark):
    good = [(i, f"plain words number {i} go on and on until ten are there", "en", "s") for i in range(400)]
    junk = [(1000 + i, f"w{i}%%% a### b$$$ c&&& d*** e||| f%%% g### h$$$ i&&&", "en", "s") for i in range(40)]
    rare = [(2000, junk[0][1], "xx", "s")]
    docs = spark.createDataFrame(good + junk + rare, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(d[0], int(d[0] < 1000), 0) for d in good + junk], LABELS)
    kept = {r[0] for r in quality_verdicts(docs, labels).filter("kept").select("carried.doc_id").collect()}
    assert kept == {d[0] for d in good} | {2000}


@pytest.mark.parametrize("copies", [True, False])
def test_copies_of_good_texts_are_no_further_evidence(spark, copies):
    good = [(i, f"plain words number {i % 5 if copies else i} go on and on until ten are there") for i in range(400)]
    docs = spark.createDataFrame([*good, (1000, "a## b## c## d## e## f## g## h## i## j##")], "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in good], LABELS)
    assert quality_verdicts(docs, labels).filter("kept").count() == 400 + copies


@pytest.mark.parametrize(("k", "n", "p"), [(0, 10, 0.2), (3, 100, 0.05), (2, 700, 0.03), (0, 0, 0.1)])
def test_binomial_bound_is_exact(spark, k, n, p):
    got = spark.range(1).select(binomial_cdf(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert got == pytest.approx(1.0 if k >= n * p else sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_quality_of_nothing(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).count() == 0


def test_lines_of_one_site_go(spark):
    menu, data = "Home | About", []
    for i in range(100):
        data.append((i, f"{menu} \nbody {i}\n\nend {i}", "big", 1))
    data += [(200, f"{menu}\nonly here", "small", 1), (201, None, "big", 1), (202, menu, "big", 1), (203, menu, None, 1)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, n_lines_dropped int")
    got = {r["doc_id"]: r for r in drop_boilerplate(docs).collect()}
    assert drop_boilerplate(docs).columns == docs.columns
    assert got[5]["text"] == "body 5\n\nend 5" and got[5]["n_lines_dropped"] == 1
    assert got[200]["text"] == f"{menu}\nonly here" and got[203]["text"] == menu
    assert got[201]["text"] is None and got[202]["text"] == ""
    assert len(got) == len(data) and drop_boilerplate(docs.limit(0)).count() == 0


def test_copies_do_not_turn_a_text_into_boilerplate(spark):
    copied = "a story told once\nand copied often"
    data = [(i, f"Menu\nbody {i}" + "\na saying" * (i < 6), "s") for i in range(200)]
    data += [(1000 + i, copied + "\n" * (i % 3), "s") for i in range(60)]
    got = {r["doc_id"]: r for r in drop_boilerplate(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()}
    assert all(got[d[0]]["text"] == d[1] for d in data[200:])
    assert got[3]["text"] == "body 3\na saying" and got[9]["text"] == "body 9"


def test_shards_are_contiguous_and_balanced(spark):
    data = rows([*TEXTS, *("w" * (i * 37 % 500) for i in range(400))])
    got = balanced_shards(spark.createDataFrame(data, SCHEMA), 4).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert Counter((r["id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (d[0], size(d[1]), zlib.crc32((d[1] or "").encode())) for d in data
    )
    ordered = sorted(got, key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["id"] is None else r["id"] for r in ordered]
    assert ids == sorted(ids)
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    for k in range(4):
        own = [r for r in ordered if r["shard"] == k]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest
    assert balanced_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
