"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: a text's score is the sum of shared weights of its hashed features, and
ordered thresholds turn the score into the probability of each grade or better. Features are
the distinct words and punctuation runs, their first four letters, whether words repeat in a
row, and the share of distinct words in eighths. Presence counts, not length, so one telling word
counts the same in a long text. An L1 penalty leaves weights only on features that many texts
share.
"""

from __future__ import annotations

import operator
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table

#: The model learns from at most this many rated texts, chosen by a hash of their id.
TRAINING_TEXTS = 6000
SLOTS = 1 << 18
LEAST_TEXTS = 5
STEPS = 150
L1 = 1e-3
STEP_SIZE = 0.1
CACHED_WORDS = 1 << 18
GRADES = ("toxic", "low", "good")

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
REPEATS = 3


def features(text: str | None, slots: dict[str, int]) -> set[int]:
    """The hashed features of a text; none if it has no words or marks. `slots` caches hashes between texts of a task."""
    tokens = TOKEN.findall((text or "").lower())
    if not tokens:
        return set()
    names = set(tokens)
    variety = 8 * len(names) // max(1, len(tokens))
    names |= {"\0" + t[:4] for t in names}
    names.add(f"\0\0variety {variety}")
    if sum(map(operator.eq, tokens, tokens[1:])) >= REPEATS:
        names.add("\0\0repeats")
    if len(slots) > CACHED_WORDS:
        slots.clear()
    for new in names.difference(slots):
        slots[new] = zlib.crc32(new.encode("utf-8", "surrogatepass")) % SLOTS
    return {slots[n] for n in names}


def hash_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots: dict[str, int] = {}
    for batch in batches:
        found = [np.fromiter(features(t.as_py(), slots), np.int32).tobytes() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], names=["grade", "features"])


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or better, per score."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(self.thresholds - np.asarray(score, float)[:, None]))


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, levels: int) -> OrdinalModel:
    """Fit weights and thresholds by proximal AdaGrad on the ordinal log loss.

    Without rated texts every text gets the best grade.
    """
    weights, rows = np.zeros(SLOTS), len(texts)
    if rows == 0:
        return OrdinalModel(weights, np.full(levels - 1, -np.inf))
    feature, text = np.concatenate(texts), np.repeat(np.arange(rows), [len(t) for t in texts])
    shared = np.bincount(feature, minlength=SLOTS)[feature] >= min(LEAST_TEXTS, rows)
    feature, text = feature[shared], text[shared]
    below = np.cumsum(np.bincount(grades, minlength=levels))[:-1] + np.arange(1, levels)
    thresholds = np.log(below / (rows + levels - below))
    squares, threshold_squares = np.full(SLOTS, 1e-8), np.full(levels - 1, 1e-8)
    edges, each = np.zeros((rows, levels + 1)), np.arange(rows)
    edges[:, -1] = 1
    for step in range(STEPS):
        score = np.bincount(text, weights[feature], rows)
        edges[:, 1:-1] = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -30, 30)))
        high, low = edges[each, grades + 1], edges[each, grades]
        chance = np.maximum(high - low, 1e-9)
        pull_high, pull_low = high * (1 - high) / chance, low * (1 - low) / chance
        slope = np.bincount(feature, ((pull_high - pull_low) / rows)[text], SLOTS)
        threshold_slope = np.array([(pull_low * (grades == k + 1) - pull_high * (grades == k)).mean() for k in range(levels - 1)])
        squares += slope**2
        threshold_squares += threshold_slope**2
        rate = STEP_SIZE / np.sqrt(squares)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * L1, 0)
        thresholds = np.maximum.accumulate(thresholds - STEP_SIZE * threshold_slope / np.sqrt(threshold_squares))
        if step == STEPS // 3:
            used = weights[feature] != 0
            feature, text = feature[used], text[used]
    return OrdinalModel(weights, thresholds)


def train(rated: DataFrame, levels: int = len(GRADES)) -> OrdinalModel:
    """Fit on `rated` (doc_id, text, grade); rows without a grade are left out."""
    rated = rated.where("grade is not null").select("doc_id", "text", F.col("grade").cast("int").alias("grade"))
    share = TRAINING_TEXTS / max(1, rated.count())
    chosen = rated.where(F.pmod(F.xxhash64("doc_id", F.lit("rated")), F.lit(1_000_003)) < share * 1_000_003).limit(TRAINING_TEXTS)
    rows = chosen.select("text", "grade").mapInArrow(hash_features, "grade int, features binary").collect()
    return fit_ordinal([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.grade for r in rows], int), levels)


def text_tails(model: OrdinalModel, texts: pa.Array, slots: dict[str, int]) -> np.ndarray:
    """Probability of each grade from 1 on, or better, per text."""
    return model.at_least(np.array([model.weights[list(features(t.as_py(), slots))].sum() for t in texts]))


def grade_texts(model) -> Callable:
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, int] = {}
        for batch in batches:
            tails = text_tails(model.value, batch.column("text"), slots)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                                             names=["doc_id", "expected_grade", "top_probability"])

    return grade


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with a grade: 0 toxic, 1 low quality, 2 good; unrated or half-rated rows drop out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    rated = labels.groupBy("doc_id").agg(F.min(grade).alias("grade"))
    return docs.select("doc_id", "text").join(rated, "doc_id")


def graded(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, expected_grade, top_probability) for each row of `docs`.

    expected_grade runs from 0 to the best grade; top_probability is the chance of the best
    one. Null, empty and blank texts have no features and get the model's base rate. An empty
    table gives an empty result.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        grade_texts(held), "doc_id long, expected_grade double, top_probability double")


def select_good(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose chance of the best grade is at least `least`, with all columns."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    fields = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, int] = {}
        for batch in batches:
            yield batch.filter(pa.array(text_tails(held.value, batch.column("text"), slots)[:, -1] >= least))

    return docs.mapInArrow(keep, fields)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade, chance of the best grade and selection of every row of `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(rated_documents(docs, read_table(spark, tables_dir, "labels")))
    return graded(docs, model).withColumn("selected", F.col("top_probability") >= 0.5)
