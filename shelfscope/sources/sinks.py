"""Result sinks.

Summaries are one or a few rows, so they are written as a single part file
(``coalesce(1)``) that a person or a checker can open directly.  Row-level
tables are never coalesced; they are written with the partitioning they have.
Writers refuse an existing path unless the caller passes ``mode='overwrite'``,
so the library never deletes output it did not make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscope.session import fresh_path


def write_single_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame (e.g. a JSON document) as one text file."""
    df.coalesce(1).write.mode(mode).text(path)


def write_summary_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small result as one JSON-lines file, NULL fields written out.

    ``mode='overwrite'`` replaces an earlier result of the same task at ``path``.
    """
    df.coalesce(1).write.mode(mode).option("ignoreNullFields", False).json(path)


def read_summary_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read results written by :func:`write_summary_json` with their schema."""
    return spark.read.schema(schema).json(path)


def stored_table(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, for results that several steps use."""
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
