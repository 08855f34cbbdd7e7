"""Ranked lexical search of a set of items against all documents.

For a set of items, all that matters of a document is how often it holds each of their terms, and
its length relative to the others (`m`). Documents alike in both form a class: they are
grouped by hash and the grouping compares the full values. Each class is scored once for every item and
then stands for its members by ascending doc_id. Only as many members as the ranking can show are kept,
before the shuffle, so a class with very many members costs no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table, staged
from pitchlens.llm.words import PUNCTUATION, sorted_distinct, text_slices, text_words

TOP = 10
#: Text of the items that are searched together; more items take further passes over the documents.
ITEM_BYTES = 4 << 20
CELLS_AT_ONCE = 1 << 22
DOCUMENTS_PER_TASK = 1 << 14

BAGS = "doc_id long, n_terms long, bag binary"
RANKED = "item_id long, rank int, doc_id long, score long"


def item_terms(items: pa.Table) -> dict[int | None, np.ndarray]:
    """The distinct term hashes of each item; rows with the same item_id are one item."""
    terms: dict[int | None, np.ndarray] = {}
    ids = items.column("item_id").to_pylist()
    for first, texts in text_slices(items.column("text")):
        hashes, bounds = text_words(texts, PUNCTUATION)
        for item, a, b in zip(ids[first:], bounds[:-1], bounds[1:]):
            terms[item] = sorted_distinct(np.concatenate([terms.get(item, hashes[:0]), hashes[a:b]]))
    return {item: found for item, found in terms.items() if len(found)}


def term_bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, bag) of each row of `docs`: how many terms it has, and its counts of the
    vocabulary's terms as pairs of 32-bit integers (place in the vocabulary, occurrences)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, bags = [], []
            for _, texts in text_slices(batch.column("text")):
                hashes, bounds = text_words(texts, PUNCTUATION)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                held = known[place] == hashes
                keys = np.sort(owner[held] * len(known) + place[held])
                firsts = np.flatnonzero(np.diff(keys, prepend=-1))
                owners, places = np.divmod(keys[firsts], len(known))
                pairs = np.column_stack([places, np.diff(firsts, append=len(keys))]).astype("<i4")
                packed, ends = pairs.tobytes(), np.searchsorted(owners, np.arange(len(texts) + 1)) * 8
                lengths.append(np.diff(bounds))
                bags += [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            if bags:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(lengths)), pa.array(bags, pa.binary())],
                                                 names=["doc_id", "n_terms", "bag"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, BAGS)


def document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of the vocabulary's terms occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for bag in batch.column("bag"):
                total[np.frombuffer(bag.as_py(), "<i4")[::2]] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "documents"])

    out = np.zeros(terms, np.int64)
    for row in bags.select("bag").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n")).collect():
        out[row.term] = row.n
    return out


def bag_classes(bags: DataFrame, n_documents: int, n_terms: int, top: int) -> DataFrame:
    """(m, bag, members) of each class: its `top` smallest doc_ids in ascending order."""
    length = F.expr(f"10 + (90 * n_terms * {n_documents}L) div {max(1, n_terms)}L")
    in_class = Window.partitionBy("m", "bag").orderBy("doc_id")
    return (bags.where("doc_id is not null and length(bag) > 0").select("doc_id", length.alias("m"), "bag")
            .withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= top)
            .groupBy("m", "bag").agg(F.array_sort(F.collect_list(F.struct("place", "doc_id"))).alias("members"))
            .select("m", "bag", F.col("members.doc_id").alias("members")))


def leading(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, top: int) -> np.ndarray:
    """Places of the `top` rows of each item, by falling score, then rising doc_id."""
    order = np.lexsort((doc_id, -score, item))
    ranked = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < top]


def best_documents(classes: DataFrame, items: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """(item, score, doc_id) of the `top` best documents that each task finds for each item.

    An item is given by its terms' places in the vocabulary. Classes of equal score are ordered by their
    smallest member, so a document of a class beyond the first `top` has as many documents before it.
    """
    starts = np.cumsum([0, *map(len, items[:-1])])
    shared = classes.sparkSession.sparkContext.broadcast((np.concatenate(items), starts, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, starts, weight = shared.value
        at_once = max(1, CELLS_AT_ONCE // max(len(weight), len(terms)))
        item, points, first = np.zeros((3, 0), np.int64)
        members, least = np.zeros(0, object), np.ones(len(starts), np.int64)
        for batch in batches:
            for part in (batch.slice(at, at_once) for at in range(0, len(batch), at_once)):
                bags = part.column("bag").to_pylist()
                term, times = np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2).astype(np.int64).T
                owner = np.repeat(np.arange(len(part)), [len(bag) // 8 for bag in bags])
                cells = np.zeros((len(weight), len(part)), np.int64)
                cells[term, owner] = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * part.column("m").to_numpy()[owner]))
                scores = np.add.reduceat(cells[terms], starts, axis=0)
                new_item, of = np.nonzero(scores >= least[:, None])
                new_members = np.empty(len(part), object)
                new_members[:] = part.column("members").to_pylist()
                item, points = np.concatenate([item, new_item]), np.concatenate([points, scores[new_item, of]])
                first = np.concatenate([first, np.array([ids[0] for ids in new_members], np.int64)[of]])
                members = np.concatenate([members, new_members[of]])
                kept = leading(item, points, first, top)
                item, points, first, members = item[kept], points[kept], first[kept], members[kept]
                last = np.flatnonzero(np.arange(len(item)) - np.searchsorted(item, item) == top - 1)
                least[item[last]] = points[last]
        size = [len(ids) for ids in members]
        item, points = np.repeat(item, size), np.repeat(points, size)
        doc_id = np.array([i for ids in members for i in ids], np.int64)
        kept = leading(item, points, doc_id, top)
        yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (item, points, doc_id)], names=["item", "score", "doc_id"])

    return classes.mapInArrow(score, "item long, score long, doc_id long")


def search_block(docs: DataFrame, terms: dict[int | None, np.ndarray], top: int) -> DataFrame:
    """The ranking of `docs` for a block of items, given by the term hashes of each."""
    spark = docs.sparkSession
    vocabulary = sorted_distinct(np.concatenate(list(terms.values())))
    bags = staged(term_bags(docs, vocabulary), "bags")
    n_documents, n_terms = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(n) + 1))) for n in document_counts(bags, len(vocabulary))])
    classes = bag_classes(bags, n_documents, n_terms, top).repartition(math.ceil((n_documents + 1) / DOCUMENTS_PER_TASK))
    best = best_documents(classes, [np.searchsorted(vocabulary, found) for found in terms.values()], weights, top)
    names = spark.createDataFrame(list(enumerate(terms)), "item long, item_id long")
    by_rank = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score) of the `top` documents of each item with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as a-z. Null and empty texts
    have none and appear nowhere. Rows with the same item_id are one item; each row of `docs` is
    a document, and those with a null doc_id are left out of the ranking, though they count
    for the statistics. Equal scores rank by ascending doc_id. An empty table on either side gives
    an empty result. Other columns are ignored.
    """
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    found = docs.sparkSession.createDataFrame([], RANKED)
    for block in range(blocks):
        terms = item_terms(texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        if terms:
            found = found.unionByName(search_block(docs, terms, top))
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents of `documents` that rank highest for each item of `benchmark`."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
