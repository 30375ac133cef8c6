"""Imports the CSV dumps of reviews, ratings and catalogs once, as typed tables for all later jobs.

CSV with line breaks inside fields can't be split between tasks, has no types, and keeps the catalog's nested values
as Python-literal text.  The import pays for all of that once.  The folder it writes has the layout of every
job's input folder, so any job can be given it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import LITERAL_COLUMNS, UNDECODED, decoded, is_typed, undecodable
from shelfscope.functions.missing import is_missing
from shelfscope.sources.csv import read_csv_typed
from shelfscope.sources.schemas import TABLE_SCHEMAS
from shelfscope.sources.tables import load_table, table_path


def typed_catalog(products: DataFrame) -> DataFrame:
    """The catalog with its literal columns decoded; texts that don't decode are kept in a map by column name."""
    if is_typed(products, LITERAL_COLUMNS[0]):
        return products
    lost = F.array_compact(F.array(*[F.when(undecodable(products, c), F.struct(F.lit(c).alias("name"), F.col(c).alias("text"))) for c in LITERAL_COLUMNS]))
    return products.select(
        *[decoded(products, c).alias(c) if c in LITERAL_COLUMNS else c for c in products.columns],
        F.when(F.size(lost) > 0, F.map_from_entries(lost)).alias(UNDECODED))


def completeness(name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, row_count, filled): per column, the rows whose value is neither NULL, NaN nor an empty text."""
    fields = [f for f in table.schema.fields if f.name != UNDECODED]
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"c{i}").alias("filled")) for i, f in enumerate(fields)]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))


def import_dumps(spark: SparkSession, dumps: Mapping[str, str], target_dir: str, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Writes a typed table below ``target_dir`` for each dump (table name to CSV path) and reports how complete its columns are.

    ``null_tokens`` lists texts that mean a missing value in these dumps.
    """
    for name, path in dumps.items():
        table = read_csv_typed(spark, path, TABLE_SCHEMAS[name], null_tokens=null_tokens)
        table = typed_catalog(table) if name == "product_meta" else table
        table.write.parquet(table_path(target_dir, name))
    # Counted from the written tables, so no text is parsed twice.
    return reduce(DataFrame.union, [completeness(name, load_table(spark, target_dir, name)) for name in dumps])
