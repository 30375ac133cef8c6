"""Load the named input tables.

Tables are stored one per Parquet path, ``<data_dir>/<name>.parquet``.  The
loader selects the declared columns and casts them to the declared types, so
a table written with a narrower or wider physical type (a float rating, an
int rank) always reaches the jobs with one schema.  The projection is a plain
``select`` on the scan, so Catalyst still prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import LITERAL_COLUMNS, UNDECODED, is_typed
from shelfscope.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Literal columns that an import has decoded keep their types, and the column with undecoded texts comes along.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    typed = [c for c in LITERAL_COLUMNS if c in df.columns and is_typed(df, c)]
    columns = [F.col(f.name) if f.name in typed else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*columns, *[c for c in df.columns if typed and c == UNDECODED])


def load_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Lazy frames for several tables; nothing is read until an action runs."""
    return {name: load_table(spark, data_dir, name) for name in names}
