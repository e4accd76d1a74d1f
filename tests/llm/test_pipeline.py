"""The stages of the corpus pipeline, on made-up documents with and without ids."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(tag, n):
    made = random.Random(tag)
    return " ".join(f"{tag}{made.randrange(10_000)}" for _ in range(n))


def texts(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_one_document_of_each_group_stays(spark, tmp_path):
    a, b, c = words("a", 300), words("b", 300), words("c", 300)
    data = [(5, a), (3, a.upper()), (None, a), (None, b), (None, b), (7, c), (7, words("d", 300)), (8, None), (9, "")]
    docs = spark.createDataFrame([(*d, "en", "s", 0) for d in data], SCHEMA)
    got = pipeline.near_duplicate_stage(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert texts(got) == sorted([(3, a.upper()), (None, b), (7, c), (7, words("d", 300)), (8, None)], key=str)
    assert pipeline.near_duplicate_stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_leaked_documents_go(spark, tmp_path):
    item = words("i", 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    data = [(1, words("a", 50)), (None, f"{words('b', 50)} {item}"), (2, f"{item} {words('c', 9)}"), (2, words("e", 40)), (None, None), (3, "")]
    docs = spark.createDataFrame([(*d, "en", "s", 0) for d in data], SCHEMA)
    got = pipeline.decontamination_stage(spark, docs, str(tmp_path))
    assert texts(got) == sorted([data[0], data[3], data[4], data[5]], key=str)


def test_rules_lines_and_packing(spark, odd):
    docs = pipeline.table(spark, odd, "documents")
    good = pipeline.quality_stage(spark, docs, odd)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    clean = pipeline.line_stage(spark, good, odd)
    assert clean.columns == docs.columns and clean.count() == good.count()
    assert clean.filter("n_chars != length(text)").isEmpty()
    packed = pipeline.packing_stage(spark, clean, odd)
    assert packed.filter("piece = 0").count() == clean.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").isEmpty()


def test_the_whole_pipeline_leaves_no_copy_or_leak(spark, sf0001):
    packed = pipeline.run(spark, sf0001)
    left = {r[0] for r in packed.select("doc_id").distinct().collect()}
    docs = {r["doc_id"]: r["text"] for r in pipeline.table(spark, sf0001, "documents").collect()}
    assert left < set(docs) and len({docs[i] for i in left}) == len(left)
    items = [r["text"].lower() for r in pipeline.table(spark, sf0001, "benchmark").collect() if r["text"]]
    assert not any(item in (docs[i] or "").lower() for i in left for item in items)
