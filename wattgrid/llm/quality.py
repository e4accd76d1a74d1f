"""Quality rules whose cutoffs come with a guarantee on false rejections.

Every document gets a severity: the number of steps of a fixed ladder that its
worst measure exceeds. How strict each stratum (language) may be is decided on
labelled documents: a level is allowed only if an exact binomial test shows, at a
confidence corrected for all tests made, that it rejects at most the permitted
share of the good documents. The strictest allowed level becomes the cutoff.
Strata without enough labels reject nothing beyond the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.llm.text import let, lines, words
from wattgrid.storage import materialize, run_dir

#: Cutoffs from lax to strict; the ladder is fixed beforehand, so no label shapes it.
LADDERS = {
    "symbols_per_word": (3.2, 2.4, 1.6, 1.0, 0.7, 0.5, 0.4, 0.3),
    "upper_share": (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4),
    "dup_line_share": (0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6),
}
LEVELS = 8
WINDOW = 5


def repeated_words(found: Column) -> Column:
    """Words that lie in a five-word window occurring at least twice among ``found``.

    Windows are compared by 64-bit hash. Texts without a repeat, nearly all, end
    after one hash-set pass; the others sort their windows once.
    """

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            ranked,
            lambda s: F.transform(
                F.filter(
                    F.transform(
                        s,
                        lambda x, j: F.struct(
                            x["i"].alias("i"),
                            (
                                F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                                | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))
                            ).alias("again"),
                        ),
                    ),
                    lambda x: x["again"],
                ),
                lambda x: x["i"],
            ),
        )
        return F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    # One window starts at every word. The last four are cut short, and so match no other.
    windows = F.arrays_zip(
        found, *[F.slice(found, k + 1, F.greatest(F.size(found), F.lit(1))) for k in range(1, WINDOW)]
    )
    hashes = F.transform(windows, lambda x: F.xxhash64(x))
    counted = let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h))
    )
    return F.when(F.size(found) <= WINDOW, F.lit(0).cast("long")).otherwise(counted)


def measured(docs: DataFrame, id_col: str, text_col: str, stratum_col: str, carry: list[str]) -> DataFrame:
    """One row per document: ``carried`` (the columns of ``carry``), id, stratum and measures."""
    text = F.coalesce(F.col("t"), F.lit(""))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    rows = docs.select(
        F.struct(*[docs[c] for c in carry]).alias("carried"),
        docs[id_col].alias("id"),
        F.coalesce(docs[stratum_col].cast("string"), F.lit("")).alias("stratum"),
        docs[text_col].alias("t"),
    ).withColumn("w", words(F.col("t")))
    rows = rows.select(
        "carried",
        "id",
        "stratum",
        F.xxhash64("t").alias("text_key"),
        F.size("w").cast("long").alias("n_words"),
        F.aggregate("w", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(
            F.filter(lines(F.col("t")), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")),
        ).alias("l"),
        repeated_words(F.col("w")).alias("n_repeat_words"),
        capitals.cast("long").alias("n_capitals"),
    )
    return rows.select(
        *[c for c in rows.columns if c not in ("l", "n_capitals")],
        F.when(F.col("word_chars") > 0, F.col("n_capitals") / F.col("word_chars")).otherwise(0.0).alias("upper_share"),
        F.col("l")["dup"].cast("long").alias("n_dup_lines"),
        F.when(F.col("l")["all"] > 0, F.col("l")["dup"] / F.col("l")["all"]).otherwise(0.0).alias("dup_line_share"),
        F.when(F.col("n_words") > 0, F.col("n_symbols") / F.col("n_words")).otherwise(0.0).alias("symbols_per_word"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
    )


def severity() -> Column:
    """How many ladder steps the worst measure exceeds, 0 to ``LEVELS``."""
    return F.greatest(
        *[
            sum((F.when(F.col(name) > step, 1).otherwise(0) for step in ladder), F.lit(0))
            for name, ladder in LADDERS.items()
        ]
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space; 1 above the mean."""
    step = F.log(F.lit(p / (1 - p)))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct((n * F.log(F.lit(1 - p))).alias("log"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            (a["log"] + F.log((n - i) / (i + 1)) + step).alias("log"), (a["sum"] + F.exp(a["log"])).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, 1.0).otherwise(total)


def cutoffs(rows: DataFrame, labels: DataFrame, max_false: float, error: float) -> DataFrame:
    """The strictest safe level per stratum: ``stratum``, ``level`` (NULL: none is safe), ``n_good``.

    ``rows`` holds measured documents, ``labels`` their ``doc_id`` and ``quality`` (1: good).
    The chance that any cutoff of any stratum breaks its promise is at most ``error``. That holds for
    independent trials only, so copies of a text count once.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("id")).distinct()
    passed = rows.filter(~F.col("base_failed"))
    held_out = passed.select("id", "stratum", "text_key", severity().alias("severity")).join(good, "id")
    held_out = held_out.drop("id").distinct()
    per = held_out.groupBy("stratum").agg(
        F.count("*").alias("n_good"),
        F.array(*[F.count_if(F.col("severity") >= level) for level in range(1, LEVELS + 1)]).alias("rejected"),
    )
    tests = F.count("*").over(Window.partitionBy()) * LEVELS
    per = per.withColumn("tests", tests)
    safe = F.filter(
        F.transform(
            "rejected",
            lambda k, i: F.when(binomial_cdf(k, F.col("n_good"), max_false) <= error / F.col("tests"), i + 1),
        ),
        lambda level: level.isNotNull(),
    )
    return per.select("stratum", F.array_min(safe).alias("level"), "n_good")


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    carry: list[str] | None = None,
    max_false: float = 0.03,
    error: float = 0.05,
) -> DataFrame:
    """Measures and verdict of every document.

    Returns the ``carry`` columns (the id by default) in the struct ``carried``, then
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``severity``, ``level`` and ``kept``. A document stays if it passes the
    base rules (ten words, at most a fifth of them in repeated windows) and its severity is
    below the level of its stratum.

    A NULL or empty text has no words and fails the base rules. NULL strata form one
    stratum. Repeated rows are judged alike, each on its own; other input columns, whatever
    their names, play no part. Without labels only the base rules reject.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality")
    rows = materialize(spark, measured(docs, id_col, text_col, stratum_col, carry or [id_col]), f"{folder}/measured")
    levels = materialize(spark, cutoffs(rows, labels, max_false, error), f"{folder}/levels")
    judged = rows.withColumn("severity", severity()).join(levels, "stratum", "left")
    kept = ~F.col("base_failed") & (F.col("severity") < F.coalesce("level", F.lit(LEVELS + 1)))
    return judged.withColumn("kept", kept).drop("id", "text_key")
