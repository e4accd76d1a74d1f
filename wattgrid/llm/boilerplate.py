"""Removal of lines that many pages of one site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.text import let, lines
from wattgrid.storage import materialize, run_dir


def _keys(text: Column) -> Column:
    """64-bit hashes of a text's lines with blanks trimmed."""
    return F.transform(lines(text), lambda x: F.xxhash64(F.trim(x)))


def boilerplate_lines(docs: DataFrame, host: Column, text: Column, max_share: float, min_pages: int) -> DataFrame:
    """Per host the hashes of its boilerplate lines: ``host``, ``boilerplate`` (array of long).

    A line is boilerplate if it stands on at least ``min_pages`` different pages of the host and
    on more than ``max_share`` of them. A host of pages with n lines on average thus has at most
    n / ``max_share`` such lines, however many pages it has.

    Pages of the same lines are one page: copies show that a text was repeated, not that its
    lines belong to the site.
    """
    keys = F.array_sort(F.array_distinct(F.array_remove(_keys(text), F.xxhash64(F.lit("")))))
    pages = docs.select(host.alias("host"), keys.alias("keys")).distinct()
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    found = (
        pages.select("host", F.explode("keys").alias("key"))
        .groupBy("host", "key")
        .agg(F.count("*").alias("with_line"))
        .filter(F.col("with_line") >= min_pages)
    )
    return (
        found.join(totals, "host")
        .filter(F.col("with_line") > max_share * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("key").alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_share: float = 0.05,
    min_pages: int = 5,
) -> DataFrame:
    """Every document without its site's boilerplate lines.

    Returns all input columns, ``text_col`` cleaned, and ``n_lines_dropped``, which replaces
    an input column of that name.

    Lines are compared with outer blanks trimmed; blank lines are never dropped. Documents
    without a host form one site. A NULL text stays NULL, a text of boilerplate only becomes
    empty. Copies of a page count as one page, and all stay.
    """
    spark = docs.sparkSession
    host, text = F.coalesce(docs[host_col].cast("string"), F.lit("")), docs[text_col]
    bad = boilerplate_lines(docs, host, text, max_share, min_pages)
    # Written first, so that Spark knows its size and ships it to the texts, not the texts to it.
    bad = materialize(spark, bad, run_dir(spark, "boilerplate"))
    # An intermediate name no input column has, for any input.
    taken = {c.lower() for c in docs.columns}
    tag = next(n for n in (f"_lines{i}" for i in range(len(taken) + 1)) if n not in taken)
    bad = bad.select(F.col("host").alias(f"{tag}_host"), F.col("boilerplate").alias(tag))
    joined = docs.join(bad, host == F.col(f"{tag}_host"), "left")
    found = let(
        F.filter(lines(text), lambda x: (F.trim(x) == "") | ~F.array_contains(F.col(tag), F.xxhash64(F.trim(x)))),
        lambda kept: F.struct(F.array_join(kept, "\n").alias("text"), (F.size(lines(text)) - F.size(kept)).alias("n")),
    )
    as_is = F.struct(text.alias("text"), F.lit(0).alias("n"))
    cleaned = joined.withColumn(tag, F.when(text.isNull() | F.col(tag).isNull(), as_is).otherwise(found))
    return cleaned.select(
        *[F.col(tag)["text"].alias(c) if c == text_col else docs[c] for c in docs.columns if c != "n_lines_dropped"],
        F.col(tag)["n"].alias("n_lines_dropped"),
    )
