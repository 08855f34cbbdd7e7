"""Packing of tokenised texts into sequences of a fixed length.

Texts are cut only if they are longer than a sequence. The pieces are packed by bounded-space
online best fit: each goes into the open sequence that it fills best, and if none has room while
the fixed number of open sequences is reached, the fullest one closes first. Open sequences are
found in a bitset keyed by their free space, so a piece costs a few operations on one integer.
Long pieces arrive first, so the short ones fill what those leave.
"""

from __future__ import annotations

import math
import os
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlens.llm.storage import read_table, staged

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_SEQUENCES = 8192
#: Tokens that one task packs. Only the last few sequences of a task stay part empty.
TASK_TOKENS = 1 << 24
CACHED_WORDS = 1 << 20
BATCH_BYTES = 8 << 20
SLICE_CHARS = 1 << 20
#: What the tokenizer encodes separately, in lower case.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"
PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                          ("token_ids", pa.binary())])


class WordEncoder(dict):
    """Token ids of texts (little-endian unsigned 32-bit integers), word by word.

    Maps each word to its ids and encodes only words that are new. Strings of special tokens are
    ordinary text.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            ids = [token.id for token in self.merge(word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = self[word] = array("I", ids).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        packed = b"".join(map(self.encode_slice, slices(text)))
        if len(self) > CACHED_WORDS:
            for word in list(self)[:CACHED_WORDS // 2]:
                del self[word]
        return packed

    def encode_slice(self, text: str) -> bytes:
        lower = text.lower()
        if text.isascii() or same_in_lower_case(text, lower):
            return b"".join(map(self.__getitem__, WORD.findall(lower)))
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def same_in_lower_case(text: str, lower: str) -> bool:
    """Whether words may be cut from the lower-case text: not if composing its characters would change it,
    nor with capitals whose small form depends on the place or takes two characters."""
    return (unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower)
            and "\u03a3" not in text and "\u0130" not in text)


def slices(text: str) -> Iterator[str]:
    """`text` in parts of about SLICE_CHARS that end at a blank; the tokenizer joins nothing across one."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else -1
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


#: A worker process keeps its encoder from task to task.
_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, token_ids) of each text of `docs`, which `end_id` closes.

    A text is one piece unless it is longer than a sequence. Null counts as empty and gives one
    piece that holds `end_id` alone; repeated rows give repeated pieces. The tokenizer file is
    read once, where the job starts, and reaches tasks as a broadcast of fixed size.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = end_id.to_bytes(4, "little"), 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                tokens = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(tokens), width)):
                    part = tokens[at:at + width]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, part))
                    held += len(part) + 100
                    if held > BATCH_BYTES:
                        yield piece_batch(rows)
                        rows, held = [], 0
        if rows:
            yield piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_SCHEMA)], schema=PIECE_SCHEMA)


class OpenSequences:
    """At most `most` open sequences of `size` tokens, in a bitset by free space."""

    def __init__(self, size: int, most: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, most, first_id
        self.free, self.by_free, self.count = 0, [[] for _ in range(size + 1)], 0

    def take(self, room: int) -> int:
        """An open sequence with exactly `room` free tokens, no longer in the bitset."""
        same = self.by_free[room]
        sequence = same.pop()
        if not same:
            self.free ^= 1 << room
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece of `length` tokens goes to, and its offset there."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(room)
        else:
            if self.count == self.most:
                self.take((self.free & -self.free).bit_length() - 1)
            room, sequence = self.size, self.next_id
            self.next_id += 1
        if room > length:
            self.by_free[room - length].append(sequence)
            self.free |= 1 << (room - length)
            self.count += 1
        return sequence, self.size - room


def place_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                 task_tokens: int = TASK_TOKENS) -> DataFrame:
    """`pieces` with the sequence_id and offset of each; `length` (1 to `sequence_tokens`) decides.

    Offsets leave no gaps. Equal rows get places of their own; an empty table gives an empty
    result. `pieces` is read twice, so pass a written table.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 32)
        for batch in batches:
            if len(batch):
                places = [pa.array(c, pa.int64()) for c in zip(*map(sequences.place, batch.column("length").to_pylist()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *places], names=[*batch.schema.names, "sequence_id", "offset"])

    return (pieces.repartition(max(1, math.ceil(total / task_tokens)))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(place, schema))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, token_ids, doc_ids, offsets) of each sequence of `placed`, whose rows carry token_ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "token_ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
                    F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"])).alias("token_ids"),
                    F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets")))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every row of `documents` in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), path)
    return place_pieces(staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), "pieces"))
