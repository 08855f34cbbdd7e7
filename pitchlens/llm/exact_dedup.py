"""Exact deduplication with compressed radix tries.

Texts are dealt to partitions by length and a short content hash, which many texts share. Each
partition inserts the full byte strings into a Patricia trie per length and hash, whose nodes decide
which texts are equal. Terminal nodes hold the text's owner: the id that stays, and how many rows
had that text. Tasks first build tries over their own rows and pass on one row per distinct text,
so a text with very many copies costs the shuffle one row per task. Tries that outgrow their
memory bound hand over their subtrees early, which the next step merges.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table

TRIE_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
#: Different values of the content hash. Texts of one length and hash share a trie.
HASH_VALUES = 1 << 16
NODE_BYTES = 500
LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))

OWNER_FIELDS = "length long, content_hash long, text_sha256 string, body binary, owner long, copies long"
OWNER_SCHEMA = pa.schema([("length", pa.int64()), ("content_hash", pa.int64()), ("text_sha256", pa.string()),
                          ("body", pa.binary()), ("owner", pa.int64()), ("copies", pa.int64())])


class Trie:
    """A radix trie over byte strings; a node is [label, children by first byte, terminal]."""

    def __init__(self) -> None:
        self.root = [b"", {}, None]

    def terminal(self, key: bytes) -> list:
        """The terminal [owner, copies] of `key`, made if the key is new."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                at = len(key)
            elif key.startswith(child[0], at):
                at += len(child[0])
            else:
                shared = len(os.path.commonprefix([child[0], key[at:at + len(child[0])]]))
                upper = [child[0][:shared], {child[0][shared]: child}, None]
                child[0] = child[0][shared:]
                node[1][key[at]] = upper
                child, at = upper, at + shared
            node = child
        if node[2] is None:
            node[2] = [None, 0]
        return node[2]

    def items(self) -> Iterator[tuple[bytes, list]]:
        stack = [(b"", self.root)]
        while stack:
            path, (label, children, terminal) = stack.pop()
            if terminal is not None:
                yield path + label, terminal
            stack += [(path + label, child) for child in children.values()]


def later(a: int | None, b: int | None) -> int | None:
    """The larger id; null loses to any id."""
    return b if a is None else a if b is None else max(a, b)


def _rows(owners: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in owners:
        rows.append(row)
        size += len(row[3] or b"") + 100
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), OWNER_SCHEMA)], schema=OWNER_SCHEMA)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), OWNER_SCHEMA)], schema=OWNER_SCHEMA)


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER)


def own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a task's (doc_id, text) rows, or a few if its tries outgrow TRIE_BYTES."""
    def owners():
        tries, held = {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                body = normalised(text.as_py())
                key = (len(body), zlib.crc32(body) % HASH_VALUES)
                terminal = tries.setdefault(key, Trie()).terminal(body)
                if not terminal[1]:
                    held += len(body) + NODE_BYTES
                terminal[0], terminal[1] = later(terminal[0], doc_id.as_py()), terminal[1] + 1
                while held > TRIE_BYTES:
                    oldest = next(iter(tries))
                    for row in spilled(oldest, tries.pop(oldest)):
                        held -= oldest[0] + NODE_BYTES
                        yield row
        for key, trie in tries.items():
            yield from spilled(key, trie)

    return _rows(owners())


def spilled(key: tuple[int, int], trie: Trie) -> Iterator[tuple]:
    return ((*key, hashlib.sha256(body).hexdigest(), body, *terminal) for body, terminal in trie.items())


def merge_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge owners of rows sorted by length, content hash and text; one trie is held at a time.

    Texts arrive in order, so when a trie outgrows TRIE_BYTES, all subtrees but that of the last text are complete.
    """
    def complete(key: tuple[int, int], trie: Trie, but: bytes | None = None) -> Iterator[tuple]:
        return (row[:3] + (None,) + row[4:] for row in spilled(key, trie) if row[3] != but)

    def owners():
        key, trie, held = None, Trie(), 0
        for batch in batches:
            for length, content, body, owner, copies in zip(*(batch.column(c) for c in ("length", "content_hash", "body", "owner", "copies"))):
                own, body = (length.as_py(), content.as_py()), body.as_py()
                if own != key:
                    yield from complete(key, trie)
                    key, trie, held = own, Trie(), 0
                terminal = trie.terminal(body)
                if not terminal[1]:
                    held += len(body) + NODE_BYTES
                terminal[0], terminal[1] = later(terminal[0], owner.as_py()), terminal[1] + copies.as_py()
                if held > TRIE_BYTES:
                    yield from complete(key, trie, but=body)
                    trie, held = Trie(), 0
                    trie.terminal(body)[:] = terminal
        yield from complete(key, trie)

    return _rows(owners())


def text_owners(docs: DataFrame) -> DataFrame:
    """(text_sha256, owner, copies) of each distinct text of `docs` (doc_id, text)."""
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(own_texts, OWNER_FIELDS)
            .repartition("length", "content_hash").sortWithinPartitions("length", "content_hash", "body")
            .mapInArrow(merge_owners, OWNER_FIELDS)
            .select("text_sha256", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size")))


def text_digest(text: str) -> F.Column:
    """SHA-256 of a text after lower-casing A-Z only; null counts as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.sha2(F.encode(F.translate(F.coalesce(F.col(text), F.lit("")), upper, upper.lower()), "UTF-8"), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The largest
    doc_id of a group stays; a null id stays only if all are null. Repeated rows of
    the id that stays are all marked kept, and group_size counts them. An empty table gives
    an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("text_sha256"))
    return (rows.join(text_owners(docs), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row per distinct text, that of the largest doc_id; all columns are kept."""
    digest, keep, size = (f"_exact_{c}" for c in ("digest", "keep", "size"))
    owners = text_owners(docs).toDF(digest, keep, size)
    return (docs.withColumn(digest, text_digest("text")).join(owners, digest)
            .where(F.col("doc_id").eqNullSafe(F.col(keep)))
            .dropDuplicates([digest]).select(*docs.columns))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of `documents` stays for each text, for every row."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
