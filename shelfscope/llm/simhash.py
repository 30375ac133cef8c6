"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds 64 bits, each the majority vote of the hashes of all word shingles.  To find
fingerprints within ``max_bits`` of each other, the 64 bits are cut into segments: of two such
fingerprints, at least one segment differs by no more than ``max_bits // segments`` bits.  So every
distinct fingerprint looks up the small Hamming ball around each of its segments in a table of segments,
and the complete distance decides.  Copies share a fingerprint and enter the search once; a fingerprint
has at most 2080 others within two bits, so the links stay linear in the number of fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfscope.llm.components import connected_components
from shelfscope.llm.tables import read_table, written


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; A-Z are lower-cased, other letters stay."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def links(fingerprints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits."""
    width = 64 // segments
    masks = [sum(1 << b for b in bits) for r in range(max_bits // segments + 1) for bits in combinations(range(width), r)]
    part = [F.shiftrightunsigned("fingerprint", width * s).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)]
    table = fingerprints.select(
        F.col("fingerprint").alias("b"), F.posexplode(F.array(*part)).alias("segment", "value"))
    probes = fingerprints.select(
        F.col("fingerprint").alias("a"), F.posexplode(F.array(*part)).alias("segment", "own")
    ).select("a", "segment", F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("own").bitwiseXOR(m))).alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, ["segment", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Per row: id, ``fingerprint`` (long) and ``component_id``, the smallest id that links reach.

    Texts without words have fingerprint zero and link like any other.  Ties don't arise: equal
    fingerprints are one node.  NULL ids never name a component unless all its ids are NULL.
    """
    prints = written(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(links(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
