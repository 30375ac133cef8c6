"""Imported tables hold what the dumps held, and later jobs give the same results from them."""

import pytest

from shelfscope.plans import audit, catalog, importing, validation
from shelfscope.session import fresh_path
from shelfscope.sources.csv import write_csv
from shelfscope.sources.tables import load_table
from tests.compare import assert_same_rows

NAMES = ("user_reviews", "review_ratings", "product_meta", "product_processed")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def imported(request, spark, data_root):
    source, dumps, target = f"{data_root}/{request.param}", fresh_path(spark, "dumps"), fresh_path(spark, "typed")
    for name in NAMES:
        write_csv(load_table(spark, source, name), f"{dumps}/{name}")
    report = importing.import_dumps(spark, {name: f"{dumps}/{name}" for name in NAMES}, target)
    return source, target, report


def test_report_counts_every_row_and_filled_value(spark, imported):
    source, _, report = imported
    failed = {r.column_name: r.failed for r in catalog.decode_failure_counts(catalog.decode_catalog(load_table(spark, source, "product_meta"))).collect()}
    expected = []
    for name in NAMES:
        table = load_table(spark, source, name).toArrow().to_pylist()
        for column in table[0]:
            filled = sum(row[column] is not None and row[column] == row[column] and row[column] != "" for row in table)
            blank = sum(row[column] == "" for row in table)
            expected.append((name, column, len(table), filled - failed.get(column, 0) + (blank if column in failed else 0)))
    assert [tuple(r) for r in report.collect()] == expected


def test_texts_and_ids_come_back_unchanged(spark, imported):
    source, target, _ = imported
    for name in ("user_reviews", "product_processed"):
        before, after = (load_table(spark, folder, name).na.fill("") for folder in (source, target))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


@pytest.mark.parametrize("job", [
    catalog.flatten_catalog_summary_job, catalog.also_viewed_summary_job, catalog.decode_catalog_job, audit.data_audit_report_job,
    audit.unknown_related_ids_job, validation.catalog_validation_job], ids=lambda job: job.__name__)
def test_jobs_give_the_same_from_imported_tables(spark, imported, job):
    source, target, _ = imported
    result = job(spark, target).collect()
    assert_same_rows(result, [tuple(r) for r in job(spark, source).collect()])
