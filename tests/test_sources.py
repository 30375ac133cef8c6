"""Loaders and the shared scratch folder."""

from __future__ import annotations

from shelfscope.session import fresh_path, scratch_root
from shelfscope.sources.schemas import TABLE_SCHEMAS
from shelfscope.sources.tables import load_table, load_tables


def test_scratch_folder_follows_the_session_setting(spark):
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(scratch_root(spark))


def test_loaders_use_the_declared_schemas(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.001", list(TABLE_SCHEMAS))
    for name, df in tables.items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == \
            [(f.name, f.dataType) for f in TABLE_SCHEMAS[name].fields]
    assert load_table(spark, f"{data_root}/sf0.001/", "product_meta").count() > 0


def test_feature_inputs_carry_decoded_catalog_columns(spark, data_root):
    from shelfscope.plans.features import load_feature_inputs
    from shelfscope.sources.schemas import CATEGORIES_TYPE, RELATED_TYPE, SALES_RANK_TYPE

    products = load_feature_inputs(spark, f"{data_root}/sf0.001")["product_meta"]
    types = {f.name: f.dataType for f in products.schema.fields}
    assert (types["salesRank"], types["categories"], types["related"]) == (SALES_RANK_TYPE, CATEGORIES_TYPE, RELATED_TYPE)
    assert products.where("related IS NOT NULL").count() > 0
