"""Finds collocations: phrases of two to four words that occur more often than their parts suggest.

Texts become blocks of word numbers, each with the list of its own words.  Only words frequent enough to stand in
a phrase get a number that holds everywhere; a phrase of four such numbers fits into 128 bits.  Every block counts
its phrases in a counting quotient filter.  The packed phrase goes through an invertible permutation, which spreads phrases evenly; its
upper bits, the quotient, are given by the place in the filter, and only the remainder is stored.  So the counts are exact
and each phrase can be read back.  Filters are sorted, so those of all blocks are merged range by range.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import read_table, written
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.topk import top_k_per_group

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes if a longer one accounts for this share of its occurrences.
COVERED_PERCENT = 80
TOP_PHRASES = 2000
NO_LANGUAGE = "und"
# Lower-cases A to Z, and makes line feeds of the signs that end a piece and blanks of tabs.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
# Bytes of text in a block.
BLOCK_BYTES = 8_000_000
# Phrase occurrences that one range of the merged filters stands for, at most.
RANGE_SIZE = 4_000_000

# Quotients in a range.  More of them shorten every remainder, but each takes a bit of its own.
QUOTIENT_BITS = 12


def in_blocks(data: bytes, size: int) -> Iterator[bytes]:
    """Cuts text at line feeds into blocks of at most ``size`` bytes; a longer piece stays whole."""
    at = 0
    while len(data) - at > size:
        end = data.rfind(b"\n", at, at + size)
        end = end if end >= 0 else data.find(b"\n", at + size)
        if end < 0:
            break
        yield data[at:end]
        at = end + 1
    yield data[at:]


def encode_block(data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A block's distinct words, their counts, and the text as places in that list; one place more ends a piece."""
    coded = pa.array(data.replace(b"\n", b" \n ").split(b" "), pa.binary()).dictionary_encode()
    words, places = coded.dictionary, coded.indices.to_numpy()
    number = np.full(len(words), -1)
    real = ~pc.is_in(words, pa.array([b"", b"\n"])).to_numpy(zero_copy_only=False)
    number[real] = np.arange(real.sum())
    gap = words.index(pa.scalar(b"\n", pa.binary())).as_py()
    if gap >= 0:
        number[gap] = real.sum()
    text = number[places]
    text = text[text >= 0]
    kept = words.filter(pa.array(real)).cast(pa.string())
    return kept, np.bincount(text, minlength=len(kept))[: len(kept)], text


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(block, lang, words, counts, text) from (lang, text).

    The text's numbers are stored as all their lowest bytes, then all the next ones and so on, as the upper ones are mostly zero and take no room.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size, made = 0, TaskContext.get().partitionId() << 32

        def encoded() -> Iterator[pa.RecordBatch]:
            nonlocal made
            for lang, texts in waiting.items():
                for data in in_blocks(b"\n".join(texts), block_bytes):
                    words, counts, text = encode_block(data)
                    made += 1
                    yield pa.RecordBatch.from_pydict({
                        "block": [made], "lang": [lang], "words": pa.array([words.to_pylist()], pa.list_(pa.string())),
                        "counts": pa.array([counts], pa.list_(pa.int64())),
                        "text": [text.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()]})

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                text = text.as_py().translate(PLAIN)
                waiting.setdefault(lang, []).append(text)
                size += len(text)
                if size >= block_bytes:
                    yield from encoded()
                    waiting, size = {}, 0
        yield from encoded()

    given = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInArrow(blocks, "block long, lang string, words array<string>, counts array<long>, text binary")


class Layout(NamedTuple):
    """Bits of a word number, of a filter's range, and of the quotient within the range."""

    word: int
    part: int
    quotient: int

    def mix(self, half: np.ndarray) -> np.ndarray:
        half = half * np.uint64(0x9E3779B97F4A7C15)
        half = (half ^ (half >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return half >> np.uint64(64 - 2 * self.word)

    def permute(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Changes each half by what the other one says, three times.  Done twice, it gives the phrase back."""
        left = left ^ self.mix(right)
        right = right ^ self.mix(left)
        return left ^ self.mix(right), right


def packed_phrases(numbers: np.ndarray, word_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All phrases in a text of word numbers, as two halves of two numbers each; 0 is no word."""
    shift, none = np.uint64(word_bits), np.uint64(0)
    lefts, rights = [], []
    for size in range(2, MAX_WORDS + 1):
        words = [numbers[i: len(numbers) - size + 1 + i] for i in range(size)] if len(numbers) >= size else [numbers[:0]] * size
        whole = np.logical_and.reduce([w != none for w in words])
        words = [w[whole] for w in words] + [np.zeros(whole.sum(), np.uint64)] * (MAX_WORDS - size)
        lefts.append(words[0] << shift | words[1])
        rights.append(words[2] << shift | words[3])
    return np.concatenate(lefts), np.concatenate(rights)


def totals(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct phrases and their summed counts.  The sort merges runs that are already in order."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][: len(left)])
    return left[first], right[first], np.add.reduceat(counts[order], first) if len(first) else counts


def to_bytes(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def from_bytes(data: np.ndarray, bits: int, size: int) -> np.ndarray:
    full = np.zeros((size, 8), np.uint8)
    full[:, : -(-bits // 8)] = data.reshape(size, -(-bits // 8))
    return full.view("<u8").ravel()


def rest_bits(layout: Layout) -> tuple[int, int]:
    """Bits of a remainder: those that fill 64, and those above them."""
    bits = 4 * layout.word - layout.part - layout.quotient
    return min(64, bits), max(0, bits - 64)


def store(left: np.ndarray, right: np.ndarray, counts: np.ndarray, layout: Layout) -> bytes:
    """A filter for sorted phrases of one range.

    A row of bits has a one for each phrase and a zero at the end of each quotient.  Then come the remainders,
    one byte for each count, and eight for each count from 255 on.
    """
    rest = 2 * layout.word - layout.part - layout.quotient
    slot = (left >> np.uint64(rest)).astype(np.int64) & ((1 << layout.quotient) - 1)
    bits = np.zeros(len(left) + (1 << layout.quotient), bool)
    bits[np.arange(len(left)) + slot] = True
    half, (low, high) = np.uint64(2 * layout.word), rest_bits(layout)
    left = left & np.uint64((1 << rest) - 1)
    return b"".join([
        len(left).to_bytes(8, "little"), np.packbits(bits).tobytes(), to_bytes(left << half | right, low),
        to_bytes(left >> np.uint64(64) - half, high), np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()])


def load(data: bytes, part: int, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases and counts of a filter, in order."""
    rest = 2 * layout.word - layout.part - layout.quotient
    size, raw, at = int.from_bytes(data[:8], "little"), np.frombuffer(data, np.uint8), 8

    def take(length: int) -> np.ndarray:
        nonlocal at
        at += length
        return raw[at - length: at]

    total = size + (1 << layout.quotient)
    slot = np.flatnonzero(np.unpackbits(take(-(-total // 8)), count=total)) - np.arange(size)
    low, high = (from_bytes(take(size * -(-bits // 8)), bits, size) for bits in rest_bits(layout))
    half = np.uint64(2 * layout.word)
    left, right = high << np.uint64(64) - half | low >> half, low & np.uint64((1 << 2 * layout.word) - 1)
    counts = take(size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[at:], "<i8")
    return ((part << layout.quotient) + slot).astype(np.uint64) << np.uint64(rest) | left, right, counts


def count_phrases(blocks: DataFrame, layout: Layout, min_count: int) -> DataFrame:
    """(numbers, a) of all phrases with at least ``min_count`` occurrences, from (text, known: places and numbers of words)."""
    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, known in zip(batch.column("text"), batch.column("known")):
                places = np.ascontiguousarray(np.frombuffer(text.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel()
                numbers = np.zeros(int(places.max(initial=0)) + 1, np.uint64)
                at, number = (known.values.field(i).to_numpy() for i in range(2))
                numbers[at[at < len(numbers)]] = number[at < len(numbers)]
                left, right = layout.permute(*packed_phrases(numbers[places], layout.word))
                left, right, counts = totals(left, right, np.ones(len(left), np.int64))
                part = (left >> np.uint64(2 * layout.word - layout.part)).astype(np.int64)
                cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)] if len(part) else np.array([0])
                pieces = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([int(part[p.start]) for p in pieces], pa.int64()),
                    "filter": pa.array([store(left[p], right[p], counts[p], layout) for p in pieces], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        loaded = [load(data.as_py(), part, layout) for data in group.column("filter")]
        left, right, counts = totals(*[np.concatenate(parts) for parts in zip(*loaded)])
        often = counts >= min_count
        left, right = layout.permute(left[often], right[often])
        low = np.uint64((1 << layout.word) - 1)
        numbers = np.stack([half for pair in (left, right) for half in (pair >> np.uint64(layout.word), pair & low)], 1).astype(np.int64)
        ends = np.r_[0, np.cumsum((numbers > 0).sum(1))]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers[numbers > 0]))
        return pa.table({"numbers": lists, "a": counts[often]})

    return blocks.mapInArrow(filters, "part long, filter binary").groupBy("part").applyInArrow(merge, "numbers array<long>, a long")


def phrase_key(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), " ")


def frequent_phrases(docs: DataFrame, min_count: int, block_bytes: int = BLOCK_BYTES, range_size: int = RANGE_SIZE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(lang, n); (lang, word, f, number) of frequent words; and (numbers, a) of frequent phrases."""
    blocks = written(text_blocks(docs, block_bytes), "text-blocks")
    words = written(blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", F.col("words").alias("word")).agg(
        F.sum("counts").alias("f")), "words")
    languages = words.groupBy("lang").agg(F.sum("f").alias("n"))
    # Only words as frequent as a phrase has to be can stand in one.
    vocabulary = written(words.where(F.col("f") >= min_count).select("lang", "word", "f", F.monotonically_increasing_id().alias("row")), "vocabulary")
    file, row = F.shiftright("row", 33), F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    size, occurrences = vocabulary.agg(F.count(F.lit(1)), F.sum("f")).first()
    # Numbered from 1 on without gaps: each file starts after those before it, and only the files' sizes meet in one task.
    before = F.sum("count").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = vocabulary.groupBy(file.alias("file")).count().select("file", F.coalesce(before, F.lit(0)).alias("start"))
    vocabulary = vocabulary.withColumn("file", file).join(starts, "file").select("lang", "word", "f", (row + F.col("start") + 1).alias("number"))
    if not size:
        return languages, vocabulary, vocabulary.select(F.array("number").alias("numbers"), F.col("f").alias("a"))
    word_bits = size.bit_length()
    if word_bits > 31:
        raise ValueError("more than two billion frequent words")
    part_bits = min(2 * word_bits, (occurrences * (MAX_WORDS - 1) // range_size).bit_length())
    layout = Layout(word_bits, part_bits, min(QUOTIENT_BITS, 2 * word_bits - part_bits))
    met = blocks.select("block", "lang", F.posexplode("words").alias("at", "word")).join(vocabulary, ["lang", "word"])
    known = met.groupBy("block").agg(F.collect_list(F.struct("at", F.col("number").cast("int"))).alias("known"))
    coded = blocks.select("block", "text").join(known, "block").select("text", "known")
    return languages, vocabulary, written(count_phrases(coded, layout, min_count), "phrases")


def collocations(docs: DataFrame, top: int = TOP_PHRASES, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT,
                 block_bytes: int = BLOCK_BYTES, range_size: int = RANGE_SIZE) -> DataFrame:
    """Per language, the ``top`` phrases by score: (lang, rank, phrase, a, l, r, n, score).

    A phrase occurs ``a`` times, and is scored by its weakest cut into two parts that occur ``l`` and ``r`` times:
    2,000,000 * a / (l + r), rounded down.  Phrases that mostly occur inside one longer phrase are left out.  Texts without a
    language count as ``und``; NULL and empty texts have no words, and repeated rows count each time.
    """
    languages, vocabulary, phrases = frequent_phrases(docs, min_count, block_bytes, range_size)
    size = F.size("numbers")
    places = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(
        F.sequence(F.lit(1), size - i + 1), lambda n: F.struct(i.alias("start"), n.alias("length")))))
    parts = phrases.select(phrase_key(F.col("numbers")).alias("phrase"), "a", size.alias("size"), "numbers", F.inline(places)).where("length < size")
    parts = parts.select("phrase", "a", "size", "start", "length", phrase_key(F.slice("numbers", F.col("start"), F.col("length"))).alias("part"))
    known = phrases.select(phrase_key(F.col("numbers")).alias("part"), F.col("a").alias("f"), F.lit(None).cast("string").alias("word"), F.lit(None).cast("string").alias("lang"))
    known = known.union(vocabulary.select(F.col("number").cast("string"), "f", "word", "lang"))
    # A common word is part of many phrases.
    found = lookup_join(parts, known, "part", "inner")

    start, length = F.col("start"), F.col("length")
    cuts = [F.max(F.when(condition, F.col("f"))).alias(f"{side}{k}") for k in range(1, MAX_WORDS)
            for side, condition in (("l", (start == 1) & (length == k)), ("r", (start == k + 1) & (length == F.col("size") - k)))]
    words = [F.max(F.when((start == k) & (length == 1), F.col("word"))) for k in range(1, MAX_WORDS + 1)]
    whole = found.groupBy("phrase", "a").agg(*cuts, F.concat_ws(" ", *words).alias("text"), F.max("lang").alias("lang"))
    # Decimals hold products of more than 64 bits.
    exact = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r", "longer")}
    ways = F.filter(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, MAX_WORDS)]),
                    lambda way: way["r"].isNotNull())
    scored = whole.select("lang", "phrase", "text", "a", F.inline(ways)).withColumn("score", F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "text", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = parts.where("length > 1").groupBy(F.col("part").alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * exact["longer"] >= covered_percent * exact["a"], F.lit(False))
    kept = weakest.join(longer, "phrase", "left").where(~covered).select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents", "lang", "text"))
