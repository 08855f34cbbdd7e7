"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. Shards take
turns to claim their next free slot until the table is full, so shares differ by one slot at
most, and when a shard goes, few rows of the other shards move. A row's key hashes to a slot, and
the table, of the same size for any input, is broadcast: placing a row is one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def fill_slots(shards: tuple[str, ...], slots: int = SLOTS) -> list[str]:
    """The shard of each slot. `slots` must be prime and at least the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    steps = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        steps.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    owner: list[str | None] = [None] * slots
    free = slots
    while True:
        for shard, step in zip(shards, steps):
            while owner[step[0]] is not None:
                step[0] = (step[0] + step[1]) % slots
            owner[step[0]] = shard
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: tuple[str, ...], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) as a DataFrame."""
    names = F.split(F.lit(",".join(str(shards.index(s)) for s in fill_slots(shards, slots))), ",")
    number = F.col("number").cast("int")
    return (spark.range(1).select(F.posexplode(names).alias("slot", "number"))
            .select("slot", F.element_at(F.array(*map(F.lit, shards)), number + 1).alias("shard")))


def assign_shards(rows: DataFrame, key: str, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """`rows` with the slot and shard of each row's key; other columns of those names are replaced.

    A key column named `slot` or `shard` stays, and the new column of that name is called
    `key_slot` or `key_shard`. Equal keys share a shard. Rows whose key is null are spread by all
    their columns, so they don't gather on one shard. An empty table gives an empty result.
    """
    slot, shard = (f"key_{name}" if name == key else name for name in ("slot", "shard"))
    rows = rows.drop(slot, shard)
    spread = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    table = slot_table(rows.sparkSession, shards, slots).toDF(slot, shard)
    return rows.withColumn(slot, F.pmod(spread, F.lit(slots)).cast("int")).join(F.broadcast(table), slot).select(*rows.columns, slot, shard)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every row of `documents`, with its length for balance reports."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("text_chars"))
    return assign_shards(docs, "doc_id")
