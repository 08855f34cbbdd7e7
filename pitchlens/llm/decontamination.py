"""Finds benchmark passages in texts, with DataFrame functions only.

Texts and benchmark items are compared in windows of the item's length, as sets of hashed 5-word
shingles. A similar window shares a shingle with its item, so windows are taken where one does,
aligned with it. Each gets a 64-bit SimHash. Fingerprints are cut into one block more than the
radius in bits, so any two within the radius agree in a block: joining on blocks misses none of them.
The weighted shingle similarity of window and item then decides exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table, staged

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Windows of similarity 0.8 differ in 10 bits on average; one in 10,000 differs in more than 20.
RADIUS = 20
BROADCAST_ROWS = 500_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def shingles(text: str) -> Column:
    """Hashes of each run of five words in order; words are letters and digits in lower case.

    The words of a shorter text make one hash together.
    """
    words = F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")
    hashes = lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(w[i + k] for k in range(SHINGLE_WORDS))))
                              ).when(F.size(w) > 0, F.array(F.xxhash64(w)))
    return F.coalesce(let(words, hashes), F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """64 bits; each is the majority of that bit over all hashes."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda out, bit: F.when(ones(bit) * 2 > F.size(hashes), out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(out))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint's RADIUS + 1 blocks of bits, each with its number."""
    edges = [round(i * 64 / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("number"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))))


def if_small(table: DataFrame) -> DataFrame:
    """A broadcast hint for a written table of at most BROADCAST_ROWS rows; larger ones join by shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, size, item, fingerprint) of each item that has words; size counts shingles.

    `weighted` holds the distinct shingles with their weight: one over how many different items have
    it. An item stored under several ids counts once.
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), shingles("text").alias("item"))
             .where(F.size("item") > 0).dropDuplicates())
    weights = items.select("item").distinct().select(F.explode(F.array_distinct("item")).alias("shingle")).groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = (items.select("item_id", "item", F.explode(F.array_distinct("item")).alias("shingle")).join(weights, "shingle")
                .groupBy("item_id", "item").agg(F.collect_list(F.struct("shingle", "weight")).alias("weighted")))
    return staged(weighted.select("item_id", F.size("item").alias("size"), "item", "weighted", simhash(F.col("item")).alias("fingerprint")), "items")


def candidate_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(text_key, windows): for each text that shares a shingle with an item, the aligned windows."""
    places = staged(items.select("size", F.posexplode("item").alias("offset", "shingle")).distinct(), "places")
    hits = docs.select("text_key", F.posexplode(shingles("text")).alias("at", "shingle")).join(if_small(places), "shingle")
    windows = hits.select("text_key", "size", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct()
    return staged(windows.groupBy("text_key").agg(F.collect_list(F.struct("size", "start")).alias("windows")), "windows")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, similarity): texts with a window that is similar to an item.

    One row per document and item, of its most similar window. An item of fewer than five words
    matches texts that consist of the same words: inside longer texts such phrases are common. Null
    and empty texts and items match nothing, and an empty table gives an empty result.
    """
    items = benchmark_items(benchmark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")).where("text is not null")
    found = docs.join(if_small(candidate_windows(docs, items)), "text_key")
    cut = let(shingles("text"), lambda all_: F.transform("windows", lambda w: F.struct(
        w["size"].alias("size"), w["start"].alias("start"), F.slice(all_, w["start"] + 1, w["size"]).alias("window"))))
    windows = found.select("doc_id", F.inline(cut)).where(F.size("window") > 0)
    marked = staged(windows.withColumn("fingerprint", simhash(F.col("window"))), "fingerprints")
    keys = items.select("size", "item_id", F.col("fingerprint").alias("item_fingerprint"), F.inline(blocks(F.col("fingerprint"))))
    near = (marked.select("doc_id", "size", "start", "fingerprint", "window", F.inline(blocks(F.col("fingerprint"))))
            .join(if_small(staged(keys, "blocks")), ["size", "number", "bits"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
            .where(F.col("number") == first_equal_block()))
    both = near.join(if_small(items.select("item_id", "size", "weighted")), ["item_id", "size"])
    total = lambda entries: F.aggregate(entries, F.lit(0.0), lambda sum_, e: sum_ + e["weight"])
    shared = F.filter("weighted", lambda e: F.array_contains("window", e["shingle"]))
    # Shingles that only the window has weigh as much as the item's do on average.
    only_window = (F.size(F.array_distinct("window")) - F.size(shared)) / F.size("weighted")
    union = total(F.col("weighted")) * (1 + only_window)
    return (both.select("doc_id", "item_id", F.col("start").alias("start_word"), (total(shared) / union).alias("similarity"))
            .where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("start"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.start")).alias("start_word"), F.col("best.similarity").alias("similarity")))


def first_equal_block() -> Column:
    """Number of the first block that two fingerprints share, so that each pair goes on once."""
    pairs = F.arrays_zip(blocks(F.col("fingerprint")).alias("a"), blocks(F.col("item_fingerprint")).alias("b"))
    return F.filter(pairs, lambda p: p["a"]["bits"] == p["b"]["bits"])[0]["a"]["number"]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage; all columns are kept."""
    leaks = staged(contaminated(docs, benchmark).select(F.col("doc_id").alias("_leak_id")).distinct(), "leaks")
    return docs.join(if_small(leaks), F.col("doc_id").eqNullSafe(F.col("_leak_id")), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of `benchmark` found in any row of `documents`."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
