"""CSV readers and writers for the review dump and the catalog.

The dialect: a header line, every field in double quotes, a double quote
inside a field doubled, and line breaks allowed inside quoted fields.
Blanks at the edges of a field are data, so neither side trims them.
Reading multi-line records means a file cannot be split between tasks;
write many files (one per partition) to keep reads parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIALECT = {"header": True, "quote": '"', "escape": '"'}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .options(**_DIALECT)
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Texts that dump tools commonly write for a missing value; pass them as
# ``null_tokens`` when a dump was written that way.
COMMON_NULL_TOKENS = ("NA", "N/A", "NaN", "nan", "null", "NULL", "None", "<NA>")


def null_tokens_to_null(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Turn the listed texts into NULL in every string column."""
    wanted = list(tokens)
    return df.select(*[
        F.when(~F.col(f.name).isin(wanted), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
                   null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read with a declared schema (bound by position, header skipped).

    ``null_tokens`` lists texts that mean a missing value in this dump.
    """
    df = (
        spark.read.schema(schema)
        .options(**_DIALECT)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return null_tokens_to_null(df, null_tokens) if null_tokens else df


def infer_csv_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0,
                     multi_line: bool = True) -> T.StructType:
    """Infer column types from the data (one pass over ``sampling_ratio`` of it)."""
    return (
        spark.read.options(**_DIALECT)
        .option("multiLine", multi_line)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(path)
        .schema
    )


def pin_columns(schema: T.StructType, text_columns: Sequence[str]) -> T.StructType:
    """The inferred schema with the named columns forced to text."""
    pinned = set(text_columns)
    return T.StructType(
        [T.StructField(f.name, T.StringType(), True) if f.name in pinned else f for f in schema.fields]
    )


def read_csv_with_overrides(spark: SparkSession, path: str, text_columns: Sequence[str],
                            sampling_ratio: float = 1.0, multi_line: bool = True,
                            null_tokens: Sequence[str] = ()) -> DataFrame:
    """Infer types, then re-read with ``text_columns`` pinned to text.

    Casting after an inferred read is too late: an all-digit id would already
    have lost its leading zeros.
    """
    schema = pin_columns(infer_csv_schema(spark, path, sampling_ratio, multi_line), text_columns)
    return read_csv_typed(spark, path, schema, multi_line, null_tokens)
