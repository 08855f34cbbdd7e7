"""Packing of tokenised texts, against the tokenizer itself and the lower bound on sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchlens.llm import packing

DOCS = "doc_id long, text string, length string"


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_long_texts_are_encoded_in_slices(path, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_CHARS", 50)
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    text = "Some words, and Å ones;\n" * 40 + "x" * 200 + " end"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_are_the_tokenizers_ids(spark, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(4)
    odd = ["It's WE'LL don'T 'S", "Straße ÉCOLE é H̱ İ. ΟΔΟΣ", "a b\x1fc ²½ …. ...", "<|endoftext|> x", "x" * 5000, " \n\t ", "", None,
           " ".join("".join(rng.choices("abcde'.,1é", k=rng.randint(1, 9))) for _ in range(3000))]
    rows = [*enumerate(odd), (3, odd[3]), (None, "no id")]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], DOCS)
    got = {}
    for r in packing.token_pieces(docs, path, sequence_tokens=500).collect():
        assert r.length == len(r.token_ids) // 4 and r.start == 500 * r.piece
        got.setdefault(r.doc_id, []).append((r.piece, np.frombuffer(r.token_ids, "<u4").tolist()))
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        parts = [(k // 500, ids[k:k + 500]) for k in range(0, len(ids), 500)]
        assert sorted(got[i]) == sorted(parts * (2 if i == 3 else 1))


def test_sequences_are_full_and_without_gaps(spark, path):
    rng = random.Random(1)
    rows = [(i, 0, 0, min(100, int(rng.expovariate(1 / 30)) + 1)) for i in range(5000)] + [(7, 0, 0, 100)] * 3
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long")
    placed = packing.place_pieces(pieces, sequence_tokens=100, task_tokens=60_000).collect()
    assert sorted(tuple(r)[:4] for r in placed) == sorted(rows)
    sequences = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    least = -(-sum(r[3] for r in rows) // 100)
    assert max(sequences.values()) <= 100 and len(sequences) <= 1.01 * least
    assert packing.place_pieces(pieces.limit(0)).count() == 0


def test_the_fullest_sequence_closes_first():
    sequences = packing.OpenSequences(10, 2, first_id=0)
    assert [sequences.place(n) for n in (8, 7, 6)] == [(0, 0), (1, 0), (2, 0)]
    assert sequences.place(2) == (1, 7)
    assert sequences.place(4) == (2, 6)


def test_packed_sequences_hold_the_texts(spark, path):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four"), (3, None)], "doc_id long, text string")
    placed = packing.place_pieces(packing.token_pieces(docs, path))
    (row,) = packing.packed_sequences(placed).collect()
    assert row.doc_ids == [1, 2, 3] and row.offsets == [0, 4, 6] and row.n_tokens == len(row.token_ids) // 4 == 7
