"""Packed sequences hold every token of every document once, without gaps; the texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfscope.llm import packing
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("marks", [packing.MARKS, ""])
@pytest.mark.parametrize("most, text_bytes", [(3, 2000), (4096, 8_000_000)])
def test_pieces_are_whole_and_gapless(spark, tokenizer_json, monkeypatch, marks, most, text_bytes):
    monkeypatch.setattr(packing, "MARKS", marks)
    draw = random.Random(7)
    words = ["The", "ΣΑΣ", "don't", "é", "漢字", "42", "<|endoftext|>", "\x01", "a\x1cb", " ", "\x85", "\xa0x", "…?!", "İ"]
    docs = documents(spark, ["".join(draw.choice(words) + draw.choice(["", " ", "\n\t"]) for _ in range(draw.choice([3, 30, 300]))) for _ in range(150)])
    found = packing.pack(docs.repartition(3), tokenizer_json, 128, most, text_bytes=text_bytes).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(doc_id, n, at, len(ids[at:at + 128]), zlib.crc32(ids[at:at + 128].tobytes())) for n, at in enumerate(range(0, len(ids), 128))]
    assert sorted((r[:5] for r in found), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    if most > 3:
        assert len(sequences) <= 1.03 * sum(r.length for r in found) / 128 + 1


def test_tightest_fit_and_the_fullest_closes_first():
    room = packing.OpenSequences(10, 2)
    assert [room.place(n) for n in (6, 7, 3, 8, 9, 4)] == [(0, 0, None), (1, 0, None), (1, 7, None), (2, 0, None), (3, 0, 2), (0, 6, None)]


def test_empty_table(spark, tokenizer_json):
    assert packing.pack(documents(spark, odd=False).limit(0), tokenizer_json).collect() == []
