import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from shelfscope.llm import hamming_search, mixing, warc
from tests.llm.helpers import documents


def test_nearest_vectors_find_nine_in_ten_and_rank_exactly(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(1500, 32)))]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0]), (5004, vectors[0][1]), (None, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = hamming_search.nearest_vectors(table.where("vec_id % 50 = 0"), table, k=10).collect()
    every = {i: np.array(v) for i, v in vectors + [odd[4]]}
    hits = 0
    for query in range(0, 1500, 50):
        rows = sorted((r.rank, -r.score, r.vec_id) for r in found if r.query_id == query)
        assert rows == sorted(rows, key=lambda r: r[1:]) and [r[0] for r in rows] == list(range(1, len(rows) + 1))
        best = sorted(((-float(every[i] @ every[query]), i) for i in every if i != query))[:10]
        hits += len({i for _, i in best} & {r[2] for r in rows})
    assert hits >= 0.9 * 10 * 30


def test_vectors_apart_from_tight_clusters_get_all_their_neighbours(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 32))
    points = np.vstack([np.repeat(centres, 60, axis=0) + 0.01 * draw.normal(size=(1200, 32)), draw.normal(size=(5, 32))])
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = hamming_search.nearest_vectors(table.where("vec_id % 100 = 0 or vec_id >= 1200"), table, k=10).collect()
    for query in [*range(0, 1200, 100), *range(1200, 1205)]:
        assert sorted(r.rank for r in found if r.query_id == query) == list(range(1, 11))


def test_archives_round_trip_over_small_splits(spark, tmp_path):
    draw = random.Random(2)
    pages = [(i, f"http://a.example/{i}\n", "".join(draw.choice("ab<é") for _ in range(draw.randrange(400)))) for i in range(200)]
    pages += [(300, None, None), (301, "u", ""), (302, "u", "same" * 50), (303, "u", "same" * 50), (304, "u", "tiny"), (305, "u", "tiny")]
    folder = f"file://{tmp_path}/archive"
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    got = {int(r.page_id): r for r in warc.read_warc(spark, folder, split_bytes=777).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        row = got[page_id]
        if page_id == 303:
            assert (row.record_type, row.refers_to, row.payload, row.payload_bytes) == ("revisit", "302", None, 200)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload).decode()) == ("response", None, html or "")


def test_archives_of_other_writers(spark, tmp_path):
    def entry(kind, body, *more):
        head = "\r\n".join(["WARC/1.0", f"warc-type: {kind}", f"CONTENT-LENGTH:{len(body)}", *more])
        return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    page = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n<p>a\r\n\r\nb"
    parts = [
        entry("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields", "WARC-Record-ID: <urn:uuid:0>"),
        entry("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        entry("response", page, http, "WARC-Target-URI: http://a.example/\r\n  long", "WARC-Record-ID: <urn:uuid:1>"),
        entry("response", page, http, "WARC-Payload-Digest: sha1:ABC") + entry("metadata", b""),
        entry("revisit", b"HTTP/1.1 200 OK\r\ncontent-length: 9\r\n\r\n", http, "WARC-Refers-To: <urn:uuid:1>"),
    ]
    folder = tmp_path / "a folder" / "deep"
    folder.mkdir(parents=True)
    (folder / "made.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (folder / "notes.txt").write_text("no archive")
    got = sorted(warc.read_archives(spark, str(tmp_path), split_bytes=100).collect(), key=lambda r: (r.record_type, r.page_id or ""))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    body, info = b"<p>a\r\n\r\nb", b"software: made up\r\n"
    assert [tuple(r) for r in got] == [
        (None, "metadata", None, None, 0, sha(b""), b""),
        (None, "request", None, None, 0, sha(b""), b""),
        (None, "response", None, None, len(body), "sha1:ABC", body),
        ("urn:uuid:1", "response", None, "http://a.example/  long", len(body), sha(body), body),
        (None, "revisit", "urn:uuid:1", None, 9, None, None),
        ("urn:uuid:0", "warcinfo", None, None, len(info), sha(info), info),
    ]


def test_no_pages_and_no_archives(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_warc(spark, folder).count() == 0
    (tmp_path / "empty").mkdir()
    assert warc.read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_mixture_reaches_targets_and_leaves_toxic_text_out(spark):
    draw, rows, labels = random.Random(3), [], []
    for i in range(600):  # "vile" marks made-up toxic texts, "|" poor ones
        kind = i % 6
        words = [f"w{draw.randrange(50)}" for _ in range(60)] + (["vile"] * 3 if kind == 0 else ["|"] * 5 if kind == 1 else [])
        rows.append(" ".join(words))
        if i % 2:
            labels.append((100 + i, int(kind != 1), int(kind == 0)))
        elif i % 12 == 0:
            labels.append((100 + i, 1, 1))
    docs = documents(spark, rows)
    known = spark.createDataFrame(labels + [(None, 1, 0), (9999, None, None)], "doc_id long, quality int, toxic int")
    got = mixing.mixture(docs, known).cache()
    assert got.count() == docs.count() and got.where("rate < 0").count() == 0
    held_out = got.where("doc_id >= 100 and (doc_id - 100) % 12 = 6")
    assert held_out.where("p_toxic > 0.5").count() >= 0.9 * held_out.count()
    share = got.agg(*[(F.sum(F.col("words") * F.col("rate") * F.col(f"p_{d}")) / F.sum(F.col("words") * F.col("rate"))).alias(d) for d in mixing.DOMAINS]).first()
    assert all(abs(share[d] - mixing.TARGETS[d]) < 0.02 for d in mixing.DOMAINS)
    assert mixing.mixture(docs.limit(0), known).count() == 0
    assert {r.copies for r in mixing.mixture(docs, known.limit(0)).collect()} == {1}


def test_rare_toxic_and_poor_texts_are_not_repeated(spark):
    for toxic, poor in ((0.001, 0.01), (0.001, 0.3), (0.1, 0.01)):
        kinds = [("toxic", toxic, [0.01, 0.01, 0.98]), ("poor", poor, [0.02, 0.97, 0.01]), ("good", 1 - toxic - poor, [0.999, 0.0008, 0.0002])]
        rows = [(kind, 100, share) for kind, part, share in kinds for _ in range(round(2000 * part))]
        moves = mixing.fit_moves(spark.createDataFrame(rows, "kind string, words long, share array<double>"), mixing.TARGETS)
        rate = dict(zip([k[0] for k in kinds], mixing.rates(np.array([k[2] for k in kinds]), moves)))
        assert rate["toxic"] < 1.05 and rate["poor"] < 1.05 and 0.95 < rate["good"] < 1.05
        assert (rate["toxic"] < 0.2) == (toxic == 0.1) and (rate["poor"] < 0.2) == (poor == 0.3)


def test_copies_meet_the_targets_where_poor_text_is_slightly_over_its_own(spark):
    draw, rows, labels = random.Random(8), [], []
    for i in range(12_000):  # "|" marks made-up poor texts, 57 in 1,000
        poor = i % 1000 < 57
        rows.append(" ".join([f"w{draw.randrange(50)}" for _ in range(15)] + ["|"] * 5 * poor))
        if i % 3 == 0:
            labels.append((100 + i, int(not poor), 0))
    got = mixing.mixture(documents(spark, rows, odd=False), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    words = F.col("words") * F.col("copies")
    share = got.agg((F.sum(words * F.col("p_poor")) / F.sum(words)).alias("poor"), F.avg((F.col("copies") == 1).cast("int")).alias("kept")).first()
    assert abs(share.poor - 0.05) < 0.004 and share.kept > 0.98
