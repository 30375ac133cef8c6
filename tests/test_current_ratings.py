"""The table of current ratings under any order, any batches, repeated batches and restarts; the rows are made up for the test."""

import random

from shelfscope.session import fresh_path
from shelfscope.sources.schemas import REVIEW_ARRIVALS
from shelfscope.streaming import current


def test_order_batches_and_restarts_do_not_matter(spark):
    draw = random.Random(4)
    rows = [(i, i, draw.choice("ab"), draw.choice("XYZ"), float(draw.randrange(1, 6)), draw.randrange(8)) for i in range(120)]
    expected = {}
    for row in sorted(rows, key=lambda r: (r[5], r[0])):
        expected[row[2], row[3]] = (row[4], row[5], row[0])
    for seed in range(2):
        folder = fresh_path(spark, "test-arrivals")
        source, checkpoint, table = f"{folder}/in", f"{folder}/checkpoint", f"{folder}/table"
        mixed = random.Random(seed).sample(rows, len(rows))
        for part in range(0, 120, 40):  # each run takes up where the last one stopped
            spark.createDataFrame(mixed[part:part + 40], REVIEW_ARRIVALS).repartition(3).write.mode("append").parquet(source)
            current.update_ratings(spark, source, checkpoint, table, max_files_per_trigger=1 + seed)
        current.update_ratings(spark, source, f"{folder}/again", table)  # every row a second time
        merged = current.merge_changes(spark, [table], f"{folder}/merged")
        for result in (current.current_ratings(spark, table), merged, current.current_ratings(spark, f"{folder}/merged", table)):
            assert {(r.reviewerID, r.asin): (r.overall, r.unixReviewTime, r.arrivalID) for r in result.collect()} == expected


def test_no_arrivals_yet(spark):
    assert current.current_ratings(spark, fresh_path(spark, "nothing")).collect() == []
