"""Cleans a table of documents and turns it into tokens, stage by stage.

Each stage reads what the one before it has written.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, host_rules, line_dedup, mixing, simhash
from shelfscope.llm.tables import read_table, written


def _with_row_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumn("__key", F.xxhash64("doc_id", "text"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules or their host's record reject."""
    keyed = _with_row_keys(docs)
    judged = host_rules.judge(keyed.select("__key", "text", "source"), "__key")
    return _only(keyed, judged.where("kept").select("__key"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that repeat earlier ones, and updates the character counts."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates.

    Different texts under one id are documents of their own.  Those without an id stay only where their group has no other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("__row", row)
    first = simhash.near_duplicates(keyed.select("__row", "text"), "__row").where("__row = component_id").select("__row")
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that domains reach their target shares."""
    rated = mixing.mixture(docs, read_table(spark, sf_dir, "labels")).where("copies > 0")
    copies = rated.groupBy(F.col("key").alias("__key")).agg(F.max("copies").alias("__copies"))
    joined = _with_row_keys(docs).join(copies, "__key")
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; TOKENIZER_DIR names the folder of the vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = bpe.Codec(spark, bpe.load_vocabulary(path)).encode(F.col("text"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids").cast("long"))


def _only(docs: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    return docs.join(keys.distinct(), "__key", "left_semi").select(*columns)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("domain mixture", mix_domains),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
