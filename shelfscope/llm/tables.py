"""Reading documents and writing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import fresh_path
from shelfscope.sources.tables import table_path

# White space between words: the blank and the five control characters from tab to carriage return.
SPACE = r"[ \t-\r]+"
# Names of the columns that tell rows apart.
ROW = ["__id", "__key"]


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table, or all of them."""
    table = spark.read.parquet(table_path(data_dir, name))
    return table.select(*columns) if columns else table


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` stored in the shared folder and read back, so that later jobs don't repeat its work."""
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows with the same id apart by their texts.  Few rows share an id, so 32 bits do."""
    return F.hash(text_col).cast("long")


def same_row(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins two tables on ROW; NULL ids meet."""
    right = right.withColumnsRenamed({"__id": "__id2", "__key": "__key2"})
    return left.join(right, left["__id"].eqNullSafe(right["__id2"]) & (left["__key"] == right["__key2"]), how).drop("__id2", "__key2")
