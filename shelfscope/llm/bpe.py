"""Byte-level BPE encoding and decoding by a public rank file.

Texts are split by the vocabulary's pattern; every distinct piece of a batch is encoded once.  Pieces of
similar length form padded matrices of token ids.  In each round every row merges its leftmost pair of
minimum rank, found by a hashed lookup of all neighbouring pairs, and is compacted; rows without a pair
leave the matrix.  A very long piece would be copied in each of its rounds, so it takes the same merges from a heap.

The pattern always starts a new piece at a blank before a visible character.  So texts are first cut
there, which is quick, and only words that a worker hasn't met yet go through the pattern.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from shelfscope.llm.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
# Unicode white space, which differs from Python's by four control characters.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_START = re.compile(f" (?=[^{WHITE}])")
# Distinct words whose ids a worker remembers, from one task to the next.
REMEMBERED = 250_000
# Bytes from which on a piece doesn't go into a matrix.
LONG_PIECE = 1000
# Characters of text that a task splits before it encodes their new words together.
TEXTS_AT_ONCE = 400_000


class Vocabulary:
    """Token bytes by rank, and a hash table from a pair of token ids to the id of their concatenation."""

    def __init__(self, lines: Iterable[bytes]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.known: dict[str, dict[str, bytes]] = {}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.whole = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.bits = np.uint64(64 - int(len(pairs) * 2).bit_length())
        self.keys = np.full(1 << (64 - int(self.bits)), 2**64 - 1, np.uint64)
        self.ranks = np.full(len(self.keys), NO_RANK, np.int32)
        todo, ids = np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slot, self.probes = (todo * MIX) >> self.bits, 0
        while len(todo):  # each round, one pair takes each free slot and the others move on
            self.probes += 1
            free = self.keys[slot] == np.uint64(2**64 - 1)
            self.keys[slot[free]] = todo[free]
            placed = self.keys[slot] == todo
            self.ranks[slot[placed]] = ids[placed]
            todo, ids, slot = todo[~placed], ids[~placed], (slot[~placed] + np.uint64(1)) % np.uint64(len(self.keys))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, NO_RANK where the vocabulary has none (or a side is padding)."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        slot, found = (key * MIX) >> self.bits, np.full(key.shape, NO_RANK, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        key, slot = key[open_], slot[open_]
        for _ in range(self.probes):
            there = self.keys[slot]
            hit = there == key
            found[open_[hit]] = self.ranks[slot[hit]]
            on = ~hit & (there != np.uint64(2**64 - 1))
            if not on.any():
                break
            open_, key, slot = open_[on], key[on], (slot[on] + np.uint64(1)) % np.uint64(len(self.keys))
        return found

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """For each non-empty piece, its token ids as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.whole.get(piece)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for width, members in buckets.items():
            step = max(1, (1 << 18) >> width)
            for at in range(0, len(members), step):
                self._merge(pieces, members[at : at + step], out)
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        parts = [piece[i : i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        pairs = [(rank, i) for i in range(len(parts) - 1) if (rank := self.whole.get(piece[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            rank, at = heapq.heappop(pairs)
            right = after[at]
            # A pair whose parts have changed since is no longer there.
            if parts[at] is None or right == len(parts) or self.whole.get(parts[at] + parts[right]) != rank:
                continue
            parts[at] += parts[right]
            parts[right] = None
            after[at] = after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(parts) and (new := self.whole.get(parts[left] + parts[after[left]])) is not None:
                    heapq.heappush(pairs, (new, left))
        return np.array([self.whole[part] for part in parts if part is not None], "<i4").tobytes()

    def _merge(self, pieces: list[bytes], members: list[int], out: list[bytes]) -> None:
        rows = np.array(members)
        length = np.array([len(pieces[i]) for i in members])
        ids = np.full((len(rows), length.max()), -1, np.int32)
        ids[np.arange(ids.shape[1]) < length[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces[i] for i in members), np.uint8)]
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), -1)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), int)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            if done.any():
                for r in np.flatnonzero(done):
                    out[rows[r]] = ids[r, : length[r]].astype("<i4").tobytes()
                rows, length, ids, ranks, at, best = (x[~done] for x in (rows, length, ids, ranks, at, best))
                if not len(rows):
                    return
            line = np.arange(len(rows))
            length -= 1
            width = length.max()
            # Compaction: columns after the merged pair move one to the left.
            take = np.arange(width)[None, :] + (np.arange(width)[None, :] > at[:, None])
            ids = np.take_along_axis(ids, take, 1)
            ids[line, at] = best
            ids[np.arange(width) >= length[:, None]] = -1
            take = np.arange(width - 1)[None, :] + (np.arange(width - 1)[None, :] > at[:, None])
            ranks = np.take_along_axis(ranks, take, 1)
            for side in (at - 1, at):  # only the two pairs that hold the new token have new ranks
                ok = (side >= 0) & (side < width - 1)
                r, c = line[ok], side[ok]
                ranks[r, c] = self.pair_ranks(ids[r, c], ids[r, c + 1])


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as lines:
        return Vocabulary(lines)


class Encoder:
    """Encodes texts with one vocabulary and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary = vocabulary
        self.pieces_of = regex.compile(pattern.replace(r"[^\s", f"[^{WHITE}").replace(r"\s", f"[{WHITE}]").replace(r"\S", f"[^{WHITE}]")).findall
        self.known = vocabulary.known.setdefault(pattern, {})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit integers."""
        # A text's first word keeps no blank before it, so it isn't looked up among the others.
        cut = [WORD_START.split(text) for text in texts]
        heads = [words.pop(0) for words in cut]
        new = set().union(*cut).difference(self.known)
        split = [self.pieces_of(head) for head in heads] + [self.pieces_of(" " + word) for word in new]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, self.vocabulary.encode_pieces([p.encode() for p in pieces])))
        joined = [b"".join(map(ids.__getitem__, parts)) for parts in split]
        self.known.update(zip(new, joined[len(heads):]))
        coded = [head + b"".join(map(self.known.__getitem__, words)) for head, words in zip(joined, cut)]
        if len(self.known) > REMEMBERED:  # common words come early, so the first ones stay
            for word in new:
                del self.known[word]
        return coded


def in_parts(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about TEXTS_AT_ONCE characters; a longer text is alone."""
    part, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if part and size + len(text) > TEXTS_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


class Codec:
    """Column functions for one vocabulary, which is sent to the executors once (a few megabytes)."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = PATTERN):
        # Only plain values are sent, so executors need no copy of this package.
        self.shared, self.pattern = spark.sparkContext.broadcast(vars(vocabulary)), pattern

    def encode(self, text: Column) -> Column:
        """Token ids as array<int>; NULL and empty texts have none.  No special tokens are recognised."""
        shared, pattern = self.shared, self.pattern

        @F.arrow_udf(ArrayType(IntegerType()))
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary.__new__(Vocabulary)
            vocabulary.__dict__ = shared.value
            encoder = Encoder(vocabulary, pattern)
            for texts in batches:
                rows = [ids for part in in_parts(texts) for ids in encoder.encode(part)]
                ends = np.cumsum([0] + [len(row) // 4 for row in rows])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; NULL arrays decode to no bytes."""
        shared = self.shared

        @F.arrow_udf(BinaryType())
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for lists in batches:
                yield pa.array([b"".join(map(shared.value["tokens"].__getitem__, numbers(x).tolist())) for x in lists], pa.binary())

        return text(ids)


def numbers(ids: pa.ListScalar) -> np.ndarray:
    return ids.values.to_numpy(zero_copy_only=False).astype("<u4") if ids.is_valid else np.array([], "<u4")


@F.arrow_udf(StringType())
def ids_sha256(lists: pa.Array) -> pa.Array:
    """Hexadecimal SHA-256 of the ids as little-endian 32-bit integers."""
    return pa.array([hashlib.sha256(numbers(x).tobytes()).hexdigest() for x in lists])


def token_round_trip_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids again, and reports token counts and digests of both.

    ``tokenizer_dir`` holds the rank file and defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = Codec(spark, load_vocabulary(path))
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    coded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
