"""Quality rules whose thresholds follow each language and source.

Each document is described by a few measures, such as the share of symbols in
its words. For every language and source, counts of the rounded measures form a
quantile sketch: sketches merge by adding counts, in any order, and always give
the same quantiles. A document is rejected where a measure lies far beyond the
typical range of its group, so a forum and an encyclopedia are each held to
their own normal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import read_table, staged
from starmart.llm.stats import text_counts

#: Measure: (numerator, denominator, width of a sketch bin, least distance from the median to reject).
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars", 0.002, 0.05),
    "upper_share": ("n_upper", "word_chars", 0.002, 0.25),
    "repeat_share": ("n_repeat_words", "n_words", 0.002, 0.35),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.002, 0.35),
    "word_length": ("word_chars", "n_words", 0.02, 4.0),
}
#: Limits lie this many times the distance between the 10 % quantile and the median above the median.
SPREADS = 6
#: A language's limits count as much as those of so many documents of a source; those of all documents, in a language.
PRIOR_DOCUMENTS = 200


def measure(name: str):
    """A measure as a column over the counts of a text; zero where there is nothing to divide by."""
    part, whole = MEASURES[name][:2]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def fences(counts: DataFrame) -> DataFrame:
    """For each ``lang`` and ``source``, the largest value allowed of every measure.

    The quantiles of few documents are unsteady, so a limit is the mean of the
    source's own and its language's, and that one of the language's own and the one
    over all documents. The own limit weighs more with every document.
    """
    bins = F.explode(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.floor(measure(name) / width).alias("bin"))
        for name, (_, _, width, _) in MEASURES.items())))
    sketch = counts.select("lang", "source", bins.alias("at"))
    sketch = sketch.groupBy("lang", "source", "at.measure", "at.bin").agg(F.count(F.lit(1)).alias("n"))
    sketch = staged(sketch, "sketch")

    levels = F.explode(F.array(
        F.struct(F.lit(0).alias("level"), F.col("lang"), F.col("source")),
        F.struct(F.lit(1).alias("level"), F.col("lang"), F.lit(None).cast("string").alias("source")),
        F.struct(F.lit(2).alias("level"), F.lit(None).cast("string").alias("lang"),
                 F.lit(None).cast("string").alias("source"))))
    merged = sketch.select(levels.alias("of"), "measure", "bin", "n")
    merged = merged.groupBy("of", "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("of", "measure")
    merged = merged.withColumn("upto", F.sum("n").over(group.orderBy("bin"))).withColumn("all", F.sum("n").over(group))

    def quantile(share: float):
        return F.min(F.when(F.col("upto") >= share * F.col("all"), F.col("bin")))

    ranges = merged.groupBy("of", "measure").agg(
        quantile(0.1).alias("low"), quantile(0.5).alias("middle"), F.first("all").alias("all"))
    width, slack = (reduce(
        lambda rest, name: F.when(F.col("measure") == name, MEASURES[name][k]).otherwise(rest),
        MEASURES, F.lit(None).cast("double")) for k in (2, 3))
    limit = (F.col("middle") + 1 + SPREADS * (F.col("middle") - F.col("low"))) * width + slack
    limits = ranges.groupBy("of").agg(F.first("all").alias("all"), *(
        F.max(F.when(F.col("measure") == name, limit)).alias(f"max_{name}") for name in MEASURES))
    limits = limits.select(
        "of.*", "all", F.struct(*(f"max_{name}" for name in MEASURES)).alias("limits"))

    def level(k: int) -> DataFrame:
        return limits.where(F.col("level") == k).select(
            F.col("lang").alias(f"lang{k}"), F.col("source").alias(f"source{k}"),
            F.col("all").alias(f"all{k}"), F.col("limits").alias(f"limits{k}"))

    own, by_lang, over_all = level(0), level(1), level(2)
    found = own.join(by_lang, own.lang0.eqNullSafe(by_lang.lang1)).join(
        over_all, over_all.lang2.eqNullSafe(F.lit(None).cast("string")))

    def mean(own, documents: str, wider):
        return (own * F.col(documents) + wider * PRIOR_DOCUMENTS) / (F.col(documents) + PRIOR_DOCUMENTS)

    allowed = []
    for name in MEASURES:
        of_source, of_lang, of_all = (F.col(f"limits{k}")[f"max_{name}"] for k in (0, 1, 2))
        allowed.append(mean(of_source, "all0", mean(of_lang, "all1", of_all)).alias(f"max_{name}"))
    return found.select(F.col("lang0").alias("of_lang"), F.col("source0").alias("of_source"), F.struct(*allowed).alias("limits"))


def verdicts(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed`` and ``kept``.

    The base rule rejects texts under 50 words (null and empty ones too) and
    texts of which over half the words lie in repeated runs of three words.
    """
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = reduce(lambda a, b: a & b, (
        measure(name) <= F.coalesce(F.col(f"limits.max_{name}"), F.lit(float("inf"))) for name in MEASURES))
    return counts.join(limits, same, "left").withColumn("base_failed", base).withColumn("kept", ~base & usual)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns.

    The first pass over the texts learns the limits, the second applies them to
    each row where it stands: texts are not shuffled and ids need not be unique.
    """
    limits = staged(fences(text_counts(docs, "lang", "source")), "fences")
    rows = docs.select(F.struct("*").alias("row"), "lang", "source", "text")
    judged = verdicts(text_counts(rows, "row", "lang", "source"), limits)
    return judged.where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the counts behind the base rule and the verdict of all rules."""
    docs = read_table(spark, folder, "documents")
    counts = staged(text_counts(docs, "doc_id", "lang", "source"), "counts")
    return verdicts(counts, fences(counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
