"""Packs tokenized documents into training sequences of a fixed length.

Each task keeps a limited number of sequences open.  A set of bits says how much room they have; the lowest bit that is
high enough gives the tightest fit.  Where a piece fits nowhere and no further sequence may be opened, the fullest is closed.
Pieces that arrive together go in by length, longest first.  What is still open at the end of some neighbouring tasks
is packed once more, each sequence as a whole.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfscope.llm.tables import read_table, written

SEQUENCE_TOKENS = 2048
END_ID = 0
OPEN_SEQUENCES = 4096
# Neighbouring tasks whose open sequences are packed together.
TASKS_TOGETHER = 32
# Bytes of text that are tokenized, and whose pieces are sorted, at once.
TEXT_BYTES = 8_000_000
# Signs that texts hardly ever hold; one that a text lacks can stand between its words.
MARKS = "\x01\x02\x03\x04\x05\x06\x07\x08"
PIECE = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, open boolean"


class OpenSequences:
    """Room for pieces of up to ``size`` tokens in at most ``most`` open sequences, which are numbered from ``first`` on."""

    def __init__(self, size: int, most: int, first: int = 0):
        self.size, self.most, self.next = size, most, first
        self.rooms, self.by_room, self.count = 0, {}, 0

    def _take(self, room: int) -> int:
        there = self.by_room[room]
        sequence = there.pop()
        if not there:
            self.rooms ^= 1 << room
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int, int | None]:
        """(sequence, offset, closed) for a piece; ``closed`` is a sequence that had to make way."""
        fits, closed = self.rooms >> length, None
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.count == self.most and length < self.size:
                closed = self._take((self.rooms & -self.rooms).bit_length() - 1)
            sequence, room = self.next, self.size
            self.next += 1
        if room > length:
            there = self.by_room.setdefault(room - length, [])
            self.rooms |= 1 << room - length
            there.append(sequence)
            self.count += 1
        return sequence, self.size - room, closed


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, and where each text's begin and end.

    For tokenizers that ignore white space and the case of letters, so that every distinct word needs to be encoded once only.
    """
    cut = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = cut.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    together = "".join(words)
    mark = next((m for m in MARKS if m not in together), None)
    if mark:
        lines = [f" {mark} ".join([*words[i: i + 500], ""]) for i in range(0, len(words), 500)]
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]])
        between = ids == tokenizer.encode(mark, add_special_tokens=False).ids[0]
        ends, ids = np.cumsum(~between)[between], ids[~between]
    else:
        lists = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ends, ids = np.cumsum([len(x) for x in lists]), np.array([i for x in lists for i in x], np.uint32)
    known = pa.LargeListArray.from_arrays(pa.array(np.r_[0, ends], pa.int64()), pa.array(ids, pa.uint32()))
    found = known.take(coded.indices)
    bounds = found.offsets.to_numpy()[np.r_[0, np.cumsum(pc.list_value_length(cut).to_numpy(zero_copy_only=False))].astype(int)]
    return found.flatten().to_numpy(), bounds


def in_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``text`` has about ``size`` bytes; a longer text is alone."""
    for batch in batches:
        ends, at = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)), 0
        while at < len(ends):
            end = max(at + 1, int(np.searchsorted(ends, size + (ends[at - 1] if at else 0), "right")))
            yield batch.slice(at, end - at)
            at = end


def pack(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text", text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Where each piece of a document goes: (id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its token ids and ``end_id``.  Only longer ones than ``size`` are cut, into pieces of that size and a rest.
    NULL and empty texts have the end alone, repeated rows are packed each, and special tokens in a text are plain text.
    ``tokenizer_json`` is the content of a tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    names = ["id", *[column.split()[0] for column in PIECE.split(", ")]]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.encode_special_tokens = True
        sequences = OpenSequences(size, most, TaskContext.get().partitionId() << 32)
        kind, waiting = None, {}

        def rows(parts: list[list[tuple]], still_open: bool) -> pa.RecordBatch:
            columns = list(zip(*[(*row, still_open) for part in parts for row in part])) or [[]] * len(names)
            types = [kind, pa.int32(), *[pa.int64()] * 5, pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in in_parts(batches, text_bytes):
            kind = batch.schema.field("id").type
            ids, bounds = token_ids(tokenizer, batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = (bounds + np.arange(len(bounds))).tolist()
            raw, pieces, done = memoryview(ids).cast("B"), [], []
            for doc, start, end in zip(batch.column("id").to_pylist(), bounds, bounds[1:]):
                pieces += [(min(size, end - at), n, doc, start, at) for n, at in enumerate(range(start, end, size))]
            for length, n, doc, start, at in sorted(pieces, key=lambda piece: -piece[0]):
                sequence, offset, closed = sequences.place(length)
                row = doc, n, at - start, length, zlib.crc32(raw[4 * at: 4 * (at + length)]), sequence, offset
                waiting.setdefault(sequence, []).append(row)
                if offset + length == size:
                    done.append(waiting.pop(sequence))
                if closed is not None:
                    done.append(waiting.pop(closed))
            yield rows(done, False)
        if waiting:
            yield rows(list(waiting.values()), True)

    def packed_again(group: pa.Table) -> pa.Table:
        used = group.group_by("sequence_id").aggregate([("length", "sum")]).sort_by([("length_sum", "descending"), ("sequence_id", "ascending")])
        old, lengths = used.column("sequence_id").to_pylist(), used.column("length_sum").to_pylist()
        sequences, new = OpenSequences(size, len(old)), {}
        for sequence, length in zip(old, lengths):
            number, offset, _ = sequences.place(length)
            new[sequence] = old[number], offset
        to = [new[s] for s in group.column("sequence_id").to_pylist()]
        moved = pc.add(group.column("offset"), pa.array([offset for _, offset in to], pa.int64()))
        columns = {"sequence_id": pa.array([sequence for sequence, _ in to], pa.int64()), "offset": moved}
        return pa.table({name: columns.get(name, group.column(name)) for name in group.column_names})

    schema = StructType([given.schema["id"], *StructType.fromDDL(PIECE).fields])
    table = written(given.mapInArrow(packed, schema), "packed")
    tasks = F.shiftright("sequence_id", 32)
    again = table.where("open").groupBy((tasks / TASKS_TOGETHER).cast("long")).applyInArrow(packed_again, schema)
    return table.where("not open").union(again).drop("open").withColumnRenamed("id", id_col)


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The places of all documents in sequences of 2,048 tokens; ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack(read_table(spark, data_dir, "documents", "doc_id", "text"), file.read())
