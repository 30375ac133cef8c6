"""Quality rules judged per document and per host.

Documents fail the base rules when they are very short or mostly repeat themselves.  Hosts (sources)
whose pages fail often are rejected as a whole: their failure rates are shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, so a small host isn't judged on a few pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tables import SPACE, read_table, written

WINDOW = 5
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A host goes when this share of its documents would fail, after shrinking.
MAX_HOST_FAILURES = 0.5


def measures(docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """The ``keep`` columns with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    base = docs.select(
        *keep,
        text.alias("__text"),
        F.array_remove(F.split(text, SPACE), "").alias("__words"),
        lines.alias("__lines"),
    )
    word = F.col("__words")
    starts = F.when(F.size(word) >= WINDOW, F.sequence(F.lit(0), F.size(word) - WINDOW)).otherwise(F.array().cast("array<int>"))
    hashed = base.withColumn("__windows", F.transform(starts, lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)])))
    # Most texts repeat no window; only the others pay for sorting theirs.
    sorted_ = F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    blanks, symbols = (F.length("__text") - F.length(F.translate("__text", drop, "")) for drop in (BLANKS, SYMBOLS))
    return hashed.withColumn("__sorted", sorted_).select(
        *keep,
        F.size("__words").cast("long").alias("n_words"),
        (F.length("__text") - blanks).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("__sorted")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows (h, i) sorted by hash."""
    twice = F.filter(
        windows,
        lambda w, k: F.get(windows, k - 1)["h"].eqNullSafe(w["h"]) | F.get(windows, k + 1)["h"].eqNullSafe(w["h"]),
    )
    starts = F.array_sort(F.transform(twice, lambda w: w["i"]))
    # Each window adds the words that the next one doesn't cover.
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n"), (i + WINDOW).alias("end")),
        lambda acc: acc["n"],
    )


def fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_verdicts(judged: DataFrame, host_col: str) -> DataFrame:
    """(host, host_failure_rate) from documents with ``base_failed``; the rate is the posterior mean.

    The beta prior has the mean and spread of the hosts' own rates.  NULL is a host like any other.
    """
    hosts = judged.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed"))
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(F.col("failed") / F.col("n")), F.lit(0.0)).alias("spread"))
    # Documents' worth of prior belief: large when hosts are alike, and between one and a thousand.
    weight = F.least(F.lit(1000.0), F.greatest(F.lit(1.0), F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("spread")) - 1))
    believed = prior.select("mean", F.coalesce(weight, F.lit(1000.0)).alias("weight"))
    mean, weight = believed.select("mean").scalar(), believed.select("weight").scalar()
    return hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("host_failure_rate"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row: the id, the measures, ``base_failed``, ``host_failure_rate`` and ``kept``.

    A document is kept if it passes the base rules and its host isn't rejected.  NULL and empty texts have
    no words and fail.  Repeated rows are judged one by one.
    """
    key = docs.select(F.col(id_col).alias("__id"), F.col(host_col).alias("__host"), F.col(text_col).alias("__source_text"))
    judged = written(measures(key, "__source_text", "__id", "__host").withColumn("base_failed", fails_base_rules()), "quality")
    # A few hosts hold most documents; the join brings them the verdicts, and adaptive execution splits large hosts.
    joined = judged.join(host_verdicts(judged, "__host"), F.col("__host").eqNullSafe(F.col("host")), "left")
    kept = ~F.col("base_failed") & (F.col("host_failure_rate") <= MAX_HOST_FAILURES)
    return joined.withColumn("kept", kept).withColumnRenamed("__id", id_col).drop("__host", "host")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base verdict and final verdict of every document."""
    return judge(read_table(spark, data_dir, "documents", "doc_id", "text", "source"))
