"""Byte-level BPE encoding and decoding by a given table of merge ranks.

Each piece of text is merged with a segment tree over its bytes. A leaf holds the rank of the
pair that starts there, and every inner node the leftmost least rank below it, so the next merge
is read off the root. A merge changes the pairs of its live neighbours only: three leaves, each
updated along one path to the root. A piece of n bytes takes O(n log n) steps, however long.
Short pieces, which are nearly all, have trees of equal size and merge side by side in numpy.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_PIECES = 1 << 18
TEXTS_AT_ONCE = 200
WIDEST = 32
NO_PAIR = 1 << 62


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    width = 1 << (n - 1).bit_length()
    end, before = list(range(1, n + 1)), list(range(-1, n))
    tree = [NO_PAIR] * (2 * width)
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[width + i] = rank * n + i
    for i in range(width - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b

    def update(i: int, key: int) -> None:
        i += width
        tree[i] = key
        while i > 1:
            other = tree[i ^ 1]
            key = key if key < other else other
            i >>= 1
            if tree[i] == key:
                return
            tree[i] = key

    while tree[1] < NO_PAIR:
        at = tree[1] % n
        joined = end[at]
        end[at] = stop = end[joined]
        before[stop] = at
        if joined < n - 1:
            update(joined, NO_PAIR)
        rank = ranks.get(piece[at:end[stop]]) if stop < n else None
        update(at, NO_PAIR if rank is None else rank * n + at)
        if at:
            left = before[at]
            rank = ranks.get(piece[left:stop])
            update(left, NO_PAIR if rank is None else rank * n + left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class PairTable:
    """Merge ranks by bytes and by pairs of token ids, with the pieces encoded so far."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.letters = np.array([ranks[bytes([b])] for b in range(256)])
        self.base = max(ranks.values()) + 1
        pairs = sorted((ranks[token[:i]] * self.base + ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = (np.array(c, np.int64) for c in zip(*pairs, (1 << 62, 0)))

    def keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values for the pairs (left, right) at positions `at`; negative ids stand for no token."""
        pair = left * self.base + right
        found = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[found] == pair) & (right >= 0) & (left >= 0), self.merged[found] * width + at, NO_PAIR)

    def merge_all(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed token ids of pieces of at most `width` bytes, a power of two."""
        n, rows = len(pieces), np.arange(len(pieces))
        lengths = np.array([len(p) for p in pieces])
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        tokens = np.full((n, width + 2), -1)
        tokens[:, :width] = np.where(np.arange(width) < lengths[:, None], self.letters[padded], -1)
        after = np.tile(np.minimum(np.arange(1, width + 3), width), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.full((2 * width, n), NO_PAIR)
        for i in range(width - 1):
            tree[width + i] = self.keys(tokens[:, i], tokens[:, i + 1], i, width)
        for i in range(width - 1, 0, -1):
            np.minimum(tree[2 * i], tree[2 * i + 1], out=tree[i])
        while len(rows := rows[tree[1, rows] < NO_PAIR]):
            rank, at = np.divmod(tree[1, rows], width)
            joined = after[rows, at]
            stop, left = after[rows, joined], before[rows, at]
            tokens[rows, at], tokens[rows, joined] = rank, -1
            after[rows, at], before[rows, stop] = stop, at
            tree[width + joined, rows] = NO_PAIR
            tree[width + at, rows] = self.keys(rank, tokens[rows, stop], at, width)
            has_left = left >= 0
            tree[width + left[has_left], rows[has_left]] = self.keys(tokens[rows, left], rank, left, width)[has_left]
            for leaf in (joined, at, np.maximum(left, 0)):
                node = (leaf + width) >> 1
                while node[0]:
                    tree[node, rows] = np.minimum(tree[2 * node, rows], tree[2 * node + 1, rows])
                    node >>= 1
        live = tokens[:, :width] >= 0
        packed, ends = tokens[:, :width][live].astype("<u4").tobytes(), np.cumsum(live.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces, those of similar length together."""
        waiting: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > WIDEST:
                self.known[piece] = np.array(merge_piece(raw, self.ranks), "<u4").tobytes()
            else:
                waiting.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, new in waiting.items():
            self.known.update(zip([p for p, _ in new], self.merge_all([raw for _, raw in new], width)))


#: A worker process keeps its tables from task to task.
_TABLES: dict[int, PairTable] = {}


def pair_table(ranks: dict[bytes, int]) -> PairTable:
    key = hash(frozenset(ranks.items()))
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = PairTable(ranks)
    return _TABLES[key]


def encoder(ranks) -> Callable:
    """Adds n_tokens and token_ids (little-endian unsigned 32-bit integers) to (doc_id, text) batches."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pair_table(ranks.value)
        known = table.known
        for batch in batches:
            packed = []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [PIECE.findall(t.as_py() or "") for t in batch.column("text").slice(first, TEXTS_AT_ONCE)]
                table.learn(set().union(*texts).difference(known))
                packed += [b"".join([known[p] for p in pieces]) for pieces in texts]
                if len(known) > CACHED_PIECES:
                    for piece in list(known)[:CACHED_PIECES // 2]:
                        del known[piece]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary())],
                names=["doc_id", "n_tokens", "token_ids"])

    return encode


def decoder(ranks) -> Callable:
    """Adds the decoded bytes to (doc_id, n_tokens, token_ids) batches."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(ranks.value, key=ranks.value.get)
        of = tokens.__getitem__ if ranks.value[tokens[-1]] == len(tokens) - 1 else {r: t for t, r in ranks.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(of, np.frombuffer(ids.as_py(), "<u4").tolist())) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return decode


ENCODED = "doc_id long, n_tokens long, token_ids binary"


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) for each row of `docs`; a null text is empty and has no tokens.

    `ranks_path` is read once, where the job starts, and reaches tasks as a broadcast of fixed size.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoder(ranks), ENCODED)


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`encoded` (doc_id, n_tokens, token_ids) with the decoded UTF-8 bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(decoder(ranks), f"{ENCODED}, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for every row of `documents`."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    decoded = decode_texts(encode_texts(read_table(spark, tables_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
