"""Small tables with odd rows; all texts are made up for the tests."""

ODD = [
    (1, None, None), (2, "", "a"), (3, " \t\n", "a"), (4, "one", None), (None, "a text without an id", "b"),
    (5, "same words again and again " * 3, "b"), (5, "same words again and again " * 3, "b"), (6, "x" * 50_000, "b"),
]


def documents(spark, texts=(), odd=True):
    """Documents with clashing extra columns, numbered from 100 on."""
    rows = (ODD if odd else []) + [(100 + i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*r, 7, "k") for r in rows], "doc_id long, text string, source string, id int, key string")
    return table.withColumnsRenamed({"id": "pos", "key": "spans"})
