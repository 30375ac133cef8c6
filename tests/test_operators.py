"""Quantiles, hot-key joins and nearest neighbours against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators.joins import hot_keys, lookup_join
from shelfscope.operators.neighbors import cosine_top_k
from shelfscope.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def test_exact_quantiles_match_numpy_global_and_grouped(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(3, 1, 5000), 2)
    groups = rng.choice(["a", "b", None], 5000)
    rows = [(g, float(v)) for g, v in zip(groups, values)]
    rows += [("nan-only", float("nan")), ("one", 5.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    clean = [v for _, v in rows if v is not None and not math.isnan(v)]
    whole = exact_quantiles(df, "x", PROBS, buckets=16).collect()
    assert len(whole) == len(PROBS)
    for r in whole:
        assert r["value"] == pytest.approx(np.quantile(clean, r["p"]), rel=1e-12)
        assert r["n"] == len(clean)
    got = exact_quantiles(df, "x", PROBS, ["g"], buckets=16).collect()
    assert {r["g"] for r in got} == {"a", "b", None, "one"}
    for r in got:
        sub = [v for g, v in rows if g == r["g"] and v is not None and not math.isnan(v)]
        assert r["value"] == pytest.approx(np.quantile(sub, r["p"]), rel=1e-12)


def test_exact_quantiles_of_no_values(spark):
    empty = spark.createDataFrame([("a", None), ("b", float("nan"))], "g string, x double")
    assert exact_quantiles(empty, "x", PROBS).collect() == exact_quantiles(empty, "x", PROBS, ["g"]).collect() == []


def test_exact_quantiles_with_heavy_ties(spark):
    rows = [(1.0,)] * 500 + [(2.0,)] * 3 + [(3.0,)] * 500
    df = spark.createDataFrame(rows, "x double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75], buckets=8).collect()}
    assert got == {0.25: 1.0, 0.5: 2.0, 0.75: 3.0}


def test_approx_quantiles_are_observed_and_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    ordered = np.sort(values)
    n = len(values)
    for r in approx_quantiles(df, "x", [0.25, 0.5, 0.75], accuracy=10000).collect():
        assert r["value"] in set(values)
        rank = int(np.searchsorted(ordered, r["value"]) + 1)
        assert abs(rank - math.ceil(n * r["p"])) <= math.ceil(n / 10000)


def test_lookup_join_equals_plain_join_with_hot_and_null_keys(spark):
    fact_rows = [("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(200)] + [(None, 1), ("zz", 2)]
    fact = spark.createDataFrame(fact_rows, "key string, v int")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(40)], "key string, label string")
    assert [r["key"] for r in hot_keys(fact, "key", max_hot_keys=10).collect()] == ["hot"]
    for how in ("left", "inner"):
        got = sorted(map(tuple, lookup_join(fact, dim, "key", how, max_hot_keys=10).collect()), key=str)
        want = sorted(map(tuple, fact.join(dim, "key", how).select("key", "v", "label").collect()), key=str)
        assert got == want


def test_cosine_top_k_matches_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(11)
    vecs = {i: [float(x) for x in rng.normal(size=8)] for i in range(60)}
    vecs[60] = list(vecs[5])          # an exact duplicate gives tied similarities
    vecs[61] = [0.0] * 8              # zero norm: neither query nor candidate
    vecs[62] = [1.0, None] + [0.0] * 6  # a missing element
    vecs[63] = [float("nan")] * 8
    vecs[64] = [1.0, 2.0, 3.0]        # another length: no candidates of its length
    vecs[65] = []
    rows = [(i, v) for i, v in vecs.items()] + [(66, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["vec_id"], r["rank"]): (r["neighbor_id"], r["similarity"])
           for r in cosine_top_k(df, "vec_id", "embedding", k=10, block_rows=16).collect()}
    usable = {i: np.array(v) for i, v in vecs.items() if len(v) == 8 and i not in (61, 62, 63)}
    for i, q in usable.items():
        sims = sorted(((-(q @ c) / (np.linalg.norm(q) * np.linalg.norm(c)), j)
                       for j, c in usable.items() if j != i))[:10]
        for rank, (neg, j) in enumerate(sims, start=1):
            nid, sim = got[(i, rank)]
            assert sim == pytest.approx(-neg, abs=1e-12)
            if nid != j:
                assert sim == pytest.approx(-neg, abs=1e-12)
    assert not any(k[0] in (61, 62, 63, 64, 65, 66) for k in got)
    assert len(got) == len(usable) * 10


def test_top_k_per_group_matches_sorting(spark):
    from shelfscope.operators.topk import top_k_per_group

    rng = np.random.default_rng(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", int(rng.integers(0, 50)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 5, spread=8).collect()
    want = {}
    for g, score, i in sorted(rows, key=lambda r: (-r[1], r[2])):
        want.setdefault(g, []).append(i)
    assert {(r["g"], r["rank"], r["id"]) for r in got} == {
        (g, rank, i) for g, ids in want.items() for rank, i in enumerate(ids[:5], start=1)}


def test_bucketed_quantiles_with_a_hot_value_and_default_buckets(spark):
    import pandas as pd

    rng = np.random.default_rng(9)
    n = 60000
    vals = rng.standard_t(3, n) * 100
    vals[: n // 3] = 42.0  # a third of the rows hold one value
    groups = rng.choice(["g1", "g2", "g3"], n, p=[0.6, 0.3, 0.1])
    pdf = pd.DataFrame({"g": groups, "x": vals})
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0]
    for r in exact_quantiles(df, "x", probs, ["g"]).collect():
        assert r["value"] == pytest.approx(np.quantile(pdf.x[pdf.g == r["g"]].to_numpy(), r["p"]), rel=1e-9)


def test_hash_split_and_seeded_sample(spark):
    import hashlib

    from shelfscope.operators.sampling import hash_split_label, sample_rows

    df = spark.range(2000).select(F.concat(F.lit("P"), F.col("id").cast("string")).alias("asin"))
    labels = {r["asin"]: r["split"] for r in hash_split_label(df, F.col("asin"), 0.25, 42).collect()}
    for asin, split in labels.items():
        u = int(hashlib.md5(f"42:{asin}".encode()).hexdigest()[:8], 16) / 4294967296
        assert split == ("validation" if u < 0.25 else "train")
    first = {r["asin"] for r in sample_rows(df, 0.1, seed=7).collect()}
    again = {r["asin"] for r in sample_rows(df, 0.1, seed=7).collect()}
    assert first == again and first <= set(labels) and 100 <= len(first) <= 300
