"""Deterministic per-key hashing for repeatable sampling and splitting.

``u = first eight hex digits of md5('<seed>:<key>') / 2**32`` lies in [0, 1)
and depends only on the seed and the key, never on partitioning or on the
order rows arrive in, so a sample survives recomputation after a lost
executor unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
