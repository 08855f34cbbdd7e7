"""Exact similarity self-join on word shingles, by set-relation skipping.

Two texts link when the Jaccard similarity of their sets of 5-word shingles is at least 0.8.

1. Shingles are ordered by how common they are, from a fixed-size table of hashed counts over
   the whole corpus. Similar sets must share several of their rarest shingles, so index lists
   hold only those prefixes. Most texts share none with any other and are done.
2. Sets of like size that meet in index lists form candidate groups. A large group is cut into
   blocks. Each block first meets the group's block 0, which joins most near copies; then only
   sets outside the group's largest component meet the other blocks.
3. Where blocks meet, index lists are ordered by set size, so a lookup skips to the stretch of
   sizes that can match. The overlaps of a set that resembles one already answered are
   derived from that answer by looking up only the shingles in which the two differ.

Only a spanning forest of the links leaves a task, which is enough to find the components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.llm.components import connected_components
from pitchlens.llm.storage import read_table, staged
from pitchlens.llm.words import mix, shingle_sets, text_slices

PERCENT = 80
COUNTERS = 1 << 20
COUNTER_PARTS = 16
INDEX_ROWS = 1 << 20
BLOCK_SETS = 256


def least_overlap(size):
    """The least intersection of a set with any set that it can link to."""
    return -(-PERCENT * size // 100)


def shared_needed(size):
    """How many index entries linked sets of at least this size share."""
    return np.maximum(1, size // 20)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of a set of shingles."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, list[bytes], list[np.ndarray]]]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            yield batch, first, texts, shingle_sets(texts)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


DESCRIBED = "row_id long, doc_id long, set_id long, n_shingles long, part int, counts binary"
DESCRIBED_NAMES = [field.split()[0] for field in DESCRIBED.split(", ")]


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, then the task's shingle counts by hash slot, in COUNTER_PARTS rows."""
    total = np.zeros(COUNTERS, np.int64)
    for batch, first, texts, sets in text_sets(batches):
        total += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        nothing = pa.nulls(len(texts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id").slice(first, len(texts)), batch.column("doc_id").slice(first, len(texts)), pa.array([set_id(s) for s in sets], pa.int64()),
             pa.array([len(s) for s in sets], pa.int64()), nothing.cast(pa.int32()), nothing.cast(pa.binary())], names=DESCRIBED_NAMES)
    if total.any():
        nothing = pa.nulls(COUNTER_PARTS, pa.int64())
        counts = [p.tobytes() for p in total.astype(np.uint32).reshape(COUNTER_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([nothing] * 4 + [pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(counts)], names=DESCRIBED_NAMES)


def add_counts(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS // COUNTER_PARTS, np.uint64)
    for batch in batches:
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_py(), np.uint32)
    commonness = np.log2(total + 1.0) * 1024
    yield _batch(part=np.array([key[0].as_py()], np.int32), counts=[commonness.astype(np.uint16).tobytes()])


def shingle_commonness(described: DataFrame) -> np.ndarray:
    """How common each hash slot's shingles are, on a log scale; COUNTERS values at any input size."""
    parts = described.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(add_counts, "part int, counts binary").collect()
    out = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.uint16)
    for part, counts in parts:
        out[part] = np.frombuffer(counts, np.uint16)
    return out.reshape(-1)


ENTRY = "place long, shingle long, set_id long, size int, known boolean"


def rarest(shingles: np.ndarray, commonness: np.ndarray) -> np.ndarray:
    """The index keys of a set's rarest shingles. A key is a shingle's commonness, then 48 of its hash bits."""
    n = len(shingles)
    keys = commonness[(shingles % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(48) | shingles >> np.uint64(16)
    wanted = n - least_overlap(n) + int(shared_needed(n))
    return np.partition(keys, wanted - 1)[:wanted] if wanted < n else keys


def index_prefixes(commonness) -> Callable:
    """Index entries of each set's rarest shingles.

    `known` entries met another set within the task; they need no further meeting, so they are
    placed by set. The first set of each shingle goes to the shingle's place to meet other tasks' sets.
    """
    def entries(shingle, own, size):
        order = np.argsort(shingle)
        shingle, own, size = shingle[order], own[order], size[order]
        first = np.append(True, shingle[1:] != shingle[:-1])
        known = ~(first & np.append(first[1:], True))
        rows = [(shingle[first], shingle[first], own[first], size[first], np.zeros(first.sum(), bool)),
                (own[known], shingle[known], own[known], size[known], np.ones(known.sum(), bool))]
        place, shingle, own, size, known = (np.concatenate(c) for c in zip(*rows))
        for a in range(0, len(place), 100_000):
            b = slice(a, a + 100_000)
            yield _batch(place=place[b], shingle=shingle[b], set_id=own[b], size=size[b], known=known[b])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, rows = set(), [], 0
        for *_, sets in text_sets(batches):
            for s in sets:
                if len(s) == 0 or (own := set_id(s)) in seen:
                    continue
                seen.add(own)
                held.append((rarest(s, commonness.value).view(np.int64), own, len(s)))
                rows += len(held[-1][0])
            if rows >= INDEX_ROWS:
                yield from entries(*_flat(held))
                held, rows = [], 0
        if held:
            yield from entries(*_flat(held))

    return index


def _flat(held: list[tuple[np.ndarray, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = [len(p) for p, _, _ in held]
    return (np.concatenate([p for p, _, _ in held]), np.repeat(np.array([s for _, s, _ in held], np.int64), lengths),
            np.repeat(np.array([n for *_, n in held], np.int32), lengths))


def shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries whose shingle several sets have, from entries sorted by place and set."""
    last = None
    for batch in batches:
        shingle, own, size, known = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shingle", "set_id", "size", "known"))
        yield _batch(shingle=shingle[known], set_id=own[known], size=size[known])
        shingle, own, size = shingle[~known], own[~known], size[~known]
        if last is not None:
            shingle, own, size = (np.append(np.array([x], c.dtype), c) for x, c in zip(last, (shingle, own, size)))
        if not len(shingle):
            continue
        last = shingle[-1], own[-1], size[-1]
        meets = (shingle[1:] == shingle[:-1]) & (own[1:] != own[:-1])
        keep = np.append(meets, False) | np.append(False, meets)
        yield _batch(shingle=shingle[keep], set_id=own[keep], size=size[keep])


def meetings(entries: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets of like size within each index list.

    Sizes fall into bands. A set meets the head of its band, and the head that of the band below
    if the nearest sizes of the two could match. A list has at most a few dozen bands.
    """
    entries = entries.withColumn("band", F.floor(F.log("size") / math.log(100 / PERCENT)).cast("int"))
    heads = entries.groupBy("shingle", "band").agg(F.min("set_id").alias("head"), F.min("size").alias("low"), F.max("size").alias("high"), F.count("*").alias("n"))
    below = Window.partitionBy("shingle").orderBy("band")
    steps = (heads.withColumns({"b": F.lag("head").over(below), "under": F.lag("high").over(below)})
             .where(F.col("under") * 100 >= F.col("low") * PERCENT).select(F.col("head").alias("a"), "b"))
    own = entries.join(heads.where("n > 1"), ["shingle", "band"]).select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    return own.unionByName(steps).where("a <> b").distinct()


def candidate_groups(texts: DataFrame, commonness: np.ndarray) -> DataFrame:
    """(set_id, label): the sets that can have a link, by group; links never cross groups."""
    shared = texts.sparkSession.sparkContext.broadcast(commonness)
    entries = staged(texts.mapInArrow(index_prefixes(shared), ENTRY)
                     .repartition("place").sortWithinPartitions("place", "shingle", "set_id")
                     .mapInArrow(shared_entries, "shingle long, set_id long, size int").distinct(), "index")
    # Linked sets of at least 80 % of a set's size share one entry, and one more for each 20 shingles.
    need = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * PERCENT / 100) / 20))
    able = entries.groupBy("set_id", "size").agg(F.count("*").alias("n")).where(F.col("n") >= need).select("set_id")
    edges = meetings(staged(entries.join(able, "set_id", "left_semi"), "lists"))
    return connected_components(staged(edges, "meetings")).withColumnRenamed("node", "set_id")


def _stretches(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of the ranges [first, end)."""
    length = end - first
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


class SizeOrderedLists:
    """Index lists over up to two blocks of sets, each list in order of set size."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.n = len(sets)
        self.sizes = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(flat.astype(np.int64), np.cumsum(self.sizes)[:-1])
        self.entries = np.sort(flat * self.n + np.repeat(np.arange(self.n), self.sizes))

    def overlaps(self, shingles: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of `shingles` each set in [low, high) has; other sets' stretches are skipped."""
        first = np.searchsorted(self.entries, shingles * self.n + low)
        end = np.searchsorted(self.entries, shingles * self.n + high)
        return np.bincount(self.entries[_stretches(first, end)] % self.n, minlength=self.n)


def link_forest(sets: list[np.ndarray], sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that join the same components as all links among `sets` do.

    With `sides`, only links between different sides count.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    lists = SizeOrderedLists([sets[i] for i in order])
    sizes, side = lists.sizes, None if sides is None else np.asarray(sides)[order]
    group = np.arange(lists.n)
    links, answered, nearest = [], {}, np.full(lists.n, -1)
    for i in range(lists.n):
        low, high = np.searchsorted(sizes, least_overlap(sizes[i])), np.searchsorted(sizes, sizes[i] * 100 // PERCENT, "right")
        open_ = group[low:high] != group[i]
        if side is not None:
            open_ &= side[low:high] != side[i]
        if not open_.any():
            continue
        if nearest[i] >= 0:
            base, own = lists.sets[nearest[i]], lists.sets[i]
            overlap = (answered[nearest[i]] - lists.overlaps(np.setdiff1d(base, own, assume_unique=True), low, high)
                       + lists.overlaps(np.setdiff1d(own, base, assume_unique=True), low, high))
        else:
            wide = np.searchsorted(sizes, least_overlap(least_overlap(sizes[i]))), np.searchsorted(sizes, sizes[i] * 10_000 // PERCENT**2 + 1, "right")
            overlap = answered[i] = lists.overlaps(lists.sets[i], *wide)
            similar = 100 * overlap >= PERCENT * (sizes + sizes[i] - overlap)
            similar[:i + 1] = False
            nearest[similar & (nearest < 0)] = i
        linked = 100 * overlap[low:high] >= PERCENT * (sizes[low:high] + sizes[i] - overlap[low:high])
        for j in np.flatnonzero(linked & open_) + low:
            if group[j] != group[i]:
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def unit_links(key: tuple, table: pa.Table) -> pa.Table:
    """The links between two blocks (label, block_a, block_b) of a candidate group, and within them if `inner`."""
    own, texts = table.column("set_id").to_numpy(), table.column("text").combine_chunks()
    sets = [s for _, run in text_slices(texts) for s in shingle_sets(run)]
    links = link_forest(sets, None if table.column("inner")[0].as_py() else table.column("block").to_numpy())
    return pa.table({"a": pa.array([own[i] for i, _ in links], pa.int64()), "b": pa.array([own[j] for _, j in links], pa.int64())})


def block_links(members: DataFrame, others: F.Column, inner: F.Column) -> DataFrame:
    """Links between each member's block and the blocks of its group that `others` lists."""
    units = members.withColumn("other", F.explode(others)).withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")})
    # The work of a unit grows faster than its bytes, so small partitions are not merged here.
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (units.select("label", "block_a", "block_b", "block", "set_id", "text", inner.alias("inner")).repartition(partitions, "label", "block_a", "block_b")
            .groupBy("label", "block_a", "block_b").applyInArrow(unit_links, "a long, b long"))


def in_blocks(sets: F.Column) -> F.Column:
    """How many blocks hold so many sets."""
    return F.ceil(sets / BLOCK_SETS).cast("int")


def set_block(blocks: str) -> F.Column:
    return F.pmod(F.xxhash64("set_id"), F.greatest(F.lit(1), blocks)).cast("int")


def shingle_links(members: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of `members` (set_id, label, text); enough of them to join every linked pair."""
    sizes = members.groupBy("label").agg(in_blocks(F.count("*")).alias("blocks"))
    dealt = members.join(sizes, "label").withColumn("block", set_block("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).when(F.col("block") == 0, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array(F.lit(0)))
    links = staged(block_links(dealt, others, F.lit(True)), "first-links")
    if sizes.where("blocks > 2").isEmpty():
        return links
    found = connected_components(links).select(F.col("node").alias("set_id"), F.col("label").alias("component"))
    large = (members.select("set_id", "label").join(sizes.where("blocks > 2"), "label").join(found, "set_id", "left")
             .select("set_id", "label", F.coalesce("component", "set_id").alias("component")))
    counts = large.groupBy("label", "component").agg(F.count("*").alias("n"))
    shape = counts.groupBy("label").agg(F.max_by("component", F.struct("n", "component")).alias("main"), in_blocks(F.max("n")).alias("main_blocks"),
                                        in_blocks(F.sum("n") - F.max("n")).alias("rest_blocks")).where("rest_blocks > 0")
    in_main = F.col("component") == F.col("main")
    dealt = (large.join(shape, "label").withColumn("block", F.when(in_main, F.col("rest_blocks") + set_block("main_blocks")).otherwise(set_block("rest_blocks")))
             .withColumn("others", F.sequence(F.lit(0), F.col("rest_blocks") + F.when(in_main, F.lit(0)).otherwise(F.col("main_blocks")) - 1))
             .select("set_id", "block", "others").join(members, "set_id"))
    same_block = F.col("block_a") == F.col("block_b")
    return links.unionByName(block_links(dealt, F.col("others"), same_block))


def similar_components(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_shingles and component_id.

    component_id is the smallest doc_id that links lead to, the row's own included. A text
    with fewer than five words is one shingle. Null and blank texts have no shingle and no
    link, so their component is their own id. Texts with equal sets are handled once.
    Null ids never name a component that has another id. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(F.xxhash64("doc_id", "text").alias("row_id"), "doc_id", "text")
    described = staged(docs.mapInArrow(describe_sets, DESCRIBED), "sets")
    groups = candidate_groups(docs.select("text"), shingle_commonness(described))
    described = described.where("part is null")
    # Each candidate set is read again from one of its rows.
    rows = described.groupBy("set_id").agg(F.min("row_id").alias("row_id")).join(groups, "set_id")
    members = staged(docs.select("row_id", "text").join(rows, "row_id").dropDuplicates(["set_id"]).select("set_id", "label", "text"), "members")
    labels = connected_components(staged(shingle_links(members), "links")).withColumnRenamed("node", "set_id")
    grouped = described.where("n_shingles > 0").join(labels, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label"))
    least = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(least, "label").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def drop_similar(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each component, the one with the smallest doc_id.

    Texts without words all stay. Repeated rows of an id that stays are kept; all columns are.
    """
    keep = similar_components(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("_keep_id")).distinct()
    return docs.join(keep, F.col("doc_id").eqNullSafe(F.col("_keep_id")), "left_semi")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every row of `documents`."""
    return similar_components(read_table(spark, tables_dir, "documents"))
