"""Quality rules over text statistics: fixed limits, then robust outliers.

Each text's statistics become a short vector.  For every language and source
the minimum-covariance-determinant estimate describes the usual texts: mean and
covariance of the three quarters of texts that lie closest to them, found by
repeated concentration.  A text far from its own group in Mahalanobis distance
is rejected.  Groups too small for an estimate are compared with all texts of
their language.  All steps are built-in column functions and partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import documents, store

WINDOW = 8         # words of a window that counts as repeated
COVERAGE = 0.75    # share of a group that its estimate describes
# The covariance of the closest 75% of normal 4-vectors, times this, is that of all.
CONSISTENCY = 1.49
STEPS = 4          # concentration steps
GROUP_ROWS = 50    # smaller groups are judged by the estimate of their whole language
CUTOFF = 60.0      # squared distance beyond which a text is rejected
# Vector entries, each with the smallest spread that tells texts apart; most
# texts have no symbols or repeats at all, which alone would give no spread.
ENTRIES = {
    # Mean word length, drawn to 6 in short texts, and shares, drawn to 0.
    "(word_chars + 6 * 40) / (n_words + 40)": 0.15,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.04,
    "sqrt(n_dup_lines / (n_lines + 3))": 0.1,
    "sqrt(n_repeat_words / (n_words + 40))": 0.08,
}
SPREADS = list(ENTRIES.values())
SIZE = len(ENTRIES)
# What names a group; own is false for that of a whole language, which has no source.
GROUP = ("in_lang", "in_source", "own")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    cut = docs.select("doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
                      F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    counted = cut.select(
        "doc_id", "lang", "source", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols", F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    windows = F.when(F.size("codes") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("codes") - (WINDOW - 1)),
                                                           lambda i: F.xxhash64(F.slice("codes", i, WINDOW))))
    hashed = counted.withColumn("windows", windows).drop("codes")
    # Only texts with a repeated window are looked at more closely: equal
    # windows become neighbours when sorted.
    order = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                   F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("at")))))
    found = hashed.withColumn("order", order).drop("windows")
    repeated = F.filter("order", lambda e, i: (e.w == F.get("order", i - 1).w) | F.coalesce(e.w == F.get("order", i + 1).w, F.lit(False)))
    starts = found.withColumn("starts", F.sort_array(F.transform(repeated, lambda e: e.at))).drop("order")
    covered = F.aggregate(F.transform("starts", lambda at, i: F.least(at - F.coalesce(F.get("starts", i - 1), at - WINDOW), F.lit(WINDOW))),
                          F.lit(0), lambda total, words: total + words)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    return starts.select("doc_id", "lang", "source", *(F.col(c).cast("bigint").alias(c) for c in counts), "n_lines",
                         F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def distance(entries: list[Column]) -> Column:
    """Squared Mahalanobis distance by a group's mean and whitening matrix (w, row by row)."""
    away = [e - F.col("mean")[i] for i, e in enumerate(entries)]
    rows = [sum((F.col("w")[i * SIZE + j] * away[j] for j in range(i + 1)), F.lit(0.0)) for i in range(SIZE)]
    return sum((r * r for r in rows), F.lit(0.0))


def estimate(vectors: DataFrame, scale: float) -> DataFrame:
    """Mean and whitening matrix of each group: the inverse Cholesky factor of its covariance."""
    x = [F.col(f"x{i}") for i in range(SIZE)]
    sums = vectors.groupBy(*GROUP).agg(
        *(F.avg(x[i]).alias(f"m{i}") for i in range(SIZE)),
        *(F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(SIZE) for j in range(i + 1)))
    for i in range(SIZE):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * scale + (SPREADS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            # The added spread keeps the pivots above zero but for rounding.
            sums = sums.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(SIZE):
        sums = sums.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
        for j in range(i - 1, -1, -1):
            rest = sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            sums = sums.withColumn(f"w{i}{j}", -rest / F.col(f"l{i}{i}"))
    return sums.select(*GROUP, F.array(*(f"m{i}" for i in range(SIZE))).alias("mean"),
                       F.array(*(F.col(f"w{i}{j}") if j <= i else F.lit(0.0) for i in range(SIZE) for j in range(SIZE))).alias("w"))


def joined(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the columns of their group; a missing language or source is a group of its own."""
    return rows.join(groups, [rows[c].eqNullSafe(groups[c]) for c in GROUP], how).drop(*(groups[c] for c in GROUP))


def text_outliers(docs: DataFrame) -> DataFrame:
    """Per document: its counts, base_failed, kept and the squared distance.

    base_failed: under 20 words, or over 30% of them in repeated windows.  kept
    is false for those and for outliers of their language and source; sources with
    few usable texts are judged by all usable texts of the language.
    A null or empty text has no words and fails; repeated rows are judged each;
    other columns than doc_id, text, lang and source are not read.
    """
    entries = [F.expr(e).cast("double").alias(f"x{i}") for i, e in enumerate(ENTRIES)]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = store(text_statistics(docs).select("*", *entries, failed.alias("base_failed")), "text-statistics")
    sizes = rows.where("NOT base_failed").groupBy("lang", "source").count()
    large = sizes.where(F.col("count") >= GROUP_ROWS).select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), F.lit(True).alias("large"))
    grouped = rows.join(large, rows.lang.eqNullSafe(large.in_lang) & rows.source.eqNullSafe(large.in_source), "left").select(
        rows["*"], F.col("lang").alias("in_lang"), F.when(F.col("large"), F.col("source")).alias("in_source"),
        F.coalesce("large", F.lit(False)).alias("own"))
    grouped = store(grouped, "text-vectors")
    x = [F.col(f"x{i}") for i in range(SIZE)]
    vectors = grouped.where("NOT base_failed").select(*GROUP, *x)
    # Every text counts for its language, those of large groups for their group too.
    whole = vectors.withColumns({"in_source": F.lit(None).cast("string"), "own": F.lit(False)})
    usable = vectors.where("own").union(whole)
    # Begin at the medians, with the smallest spreads as units.
    start = usable.groupBy(*GROUP).agg(F.array(*(F.percentile_approx(c, 0.5, 1000) for c in x)).alias("mean"))
    units = F.array(*(F.lit(1 / SPREADS[i] if i == j else 0.0) for i in range(SIZE) for j in range(SIZE)))
    groups = store(start.withColumn("w", units), "text-groups")
    for _ in range(STEPS):
        near = joined(usable, groups).withColumn("d", distance(x))
        limits = near.groupBy(*GROUP).agg(F.percentile_approx("d", COVERAGE, 1000).alias("most"))
        groups = store(estimate(joined(near, limits).where("d <= most"), CONSISTENCY), "text-groups")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return joined(grouped, groups, "left").withColumn("distance", distance(x)).select(
        "doc_id", *counts, "base_failed", (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"), "distance")


def document_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules over every document under ``root``."""
    return text_outliers(documents(spark, root))
