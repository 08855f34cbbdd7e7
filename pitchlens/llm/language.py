"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in segments, forwards and backwards, and gives every byte
a probability for each language. A document's probabilities are the mean over all its bytes.
It is trained by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlens.llm.storage import read_table
from pitchlens.llm.words import text_slices

UNKNOWN = "und"
SEGMENT = 64
UNITS = 8
#: The network learns from at most this many segments of each language.
TRAINING_SEGMENTS = 600
STEPS = 260
SEGMENTS_AT_ONCE = 1024

ONE_HOT = np.eye(256, dtype=np.float32)


def _squash(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Direction:
    """One gated recurrent layer. Arrays are (units, segments), so that each gate is contiguous."""

    def __init__(self, embed: np.ndarray, carry: np.ndarray) -> None:
        self.embed, self.carry = embed, carry

    @staticmethod
    def random(rng: np.random.Generator) -> Direction:
        return Direction(rng.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32),
                         rng.normal(0, UNITS**-0.5, (3 * UNITS, UNITS)).astype(np.float32))

    def run(self, steps: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """The state after each row of `steps` (length, segments), a new array each time."""
        h = np.zeros((UNITS, steps.shape[1]), np.float32)
        for letters in steps.astype(np.intp):
            x, u = self.embed.take(letters, axis=1, mode="clip"), self.carry @ h
            gates = _squash(x[:2 * UNITS] + u[:2 * UNITS])
            update, reset = gates[:UNITS], gates[UNITS:]
            new = np.tanh(x[2 * UNITS:] + reset * u[2 * UNITS:])
            if keep is not None:
                keep.append((letters, h, update, reset, new, u[2 * UNITS:]))
            h = new + update * (h - new)
            yield h

    def gradients(self, kept: list, outer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time; `outer` holds each step's gradient from the output layer."""
        embed, carry = np.zeros_like(self.embed), np.zeros_like(self.carry)
        flow = np.zeros_like(outer[0])
        for (letters, h, update, reset, new, inner), out in zip(reversed(kept), reversed(outer)):
            flow = flow + out
            d_new = flow * (1 - update) * (1 - new * new)
            d_update = flow * (h - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            into_x = np.concatenate([d_update, d_reset, d_new])
            into_u = np.concatenate([d_update, d_reset, d_new * reset])
            embed += into_x @ ONE_HOT[letters]
            carry += into_u @ h.T
            flow = flow * update + self.carry.T @ into_u
        return embed, carry


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Direction
    back: Direction
    out: np.ndarray
    bias: np.ndarray

    def label_bytes(self, segments: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: (length, languages, segments)."""
        steps = np.ascontiguousarray(segments.T)
        scores = np.empty((len(steps), len(self.languages), len(segments)), np.float32)
        for i, h in enumerate(self.ahead.run(steps)):
            np.matmul(self.out[:, :UNITS], h, out=scores[i])
        for i, h in enumerate(self.back.run(steps[::-1])):
            scores[-1 - i] += self.out[:, UNITS:] @ h + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text: (texts, languages)."""
        lengths = np.array([len(t) for t in texts])
        counts = -(-lengths // SEGMENT)
        padded = b"".join(t.ljust(int(c) * SEGMENT) for t, c in zip(texts, counts))
        segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT)
        owner, first = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts) - counts
        within = np.arange(len(segments)) - first[owner]
        filled = np.minimum(SEGMENT, lengths[owner] - within * SEGMENT)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(segments), SEGMENTS_AT_ONCE):
            b = slice(a, a + SEGMENTS_AT_ONCE)
            chances = self.label_bytes(segments[b])
            chances *= (np.arange(SEGMENT)[:, None] < filled[b])[:, None]
            np.add.at(total, owner[b], chances.sum(axis=0).T)
        return total / np.maximum(lengths, 1)[:, None]


def fit(segments: np.ndarray, targets: np.ndarray, languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Train on rows of SEGMENT bytes whose language index is `targets`, with Adam."""
    rng = np.random.default_rng(7)
    model = LanguageModel(languages, Direction.random(rng), Direction.random(rng),
                          rng.normal(0, 0.1, (len(languages), 2 * UNITS)).astype(np.float32), np.zeros((len(languages), 1), np.float32))
    if len(languages) < 2:
        return model
    weights = [model.ahead.embed, model.ahead.carry, model.back.embed, model.back.carry, model.out, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(segments), 128)
        letters, truth = segments[chosen].T, np.eye(len(languages), dtype=np.float32)[targets[chosen]].T
        kept: tuple[list, list] = ([], [])
        ahead, back = list(model.ahead.run(letters, kept[0])), list(model.back.run(letters[::-1], kept[1]))[::-1]
        states = np.concatenate([np.stack(ahead), np.stack(back)], axis=1)
        scores = model.out @ states + model.bias
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chances / chances.sum(axis=1, keepdims=True) - truth) / truth.shape[1] / SEGMENT
        into = model.out.T @ error
        slopes = [*model.ahead.gradients(kept[0], list(into[:, :UNITS])), *model.back.gradients(kept[1], list(into[::-1, UNITS:])),
                  np.einsum("lkb,lub->ku", error, states), error.sum(axis=(0, 2))[:, None]]
        norm = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        for w, slope, mean, square in zip(weights, slopes, means, squares):
            slope *= min(1.0, 1.0 / max(norm, 1e-9))
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            w -= 0.02 * (1 - 0.8 * step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on `labelled` (doc_id, text, lang). Rows without text or language are left out."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, SEGMENT), np.uint8), np.zeros(0, int), [])
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, TRAINING_SEGMENTS / 2 / n)))
    place = F.pmod(F.xxhash64("doc_id", F.lit("segment")), F.lit(1_000_003))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - SEGMENT, F.lit(1))) + 1
    rows = (labelled.where(place < shares[F.col("lang")] * 1_000_003).limit(TRAINING_SEGMENTS * len(counts))
            .select("doc_id", "lang", F.expr("substring(text, 1, 64)").alias("head"), F.substring("text", start.cast("int"), F.lit(SEGMENT)).alias("body")).collect())
    languages = sorted(counts)
    parts = [(part.encode()[:SEGMENT].ljust(SEGMENT), languages.index(r.lang)) for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.body)) for part in (r.head, r.body)]
    if not parts:
        return fit(np.zeros((0, SEGMENT), np.uint8), np.zeros(0, int), languages[:1])
    return fit(np.frombuffer(b"".join(p for p, _ in parts), np.uint8).reshape(-1, SEGMENT), np.array([t for _, t in parts]), languages)


def predictor(model) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.languages, UNKNOWN])
        for batch in batches:
            readable = batch.column("readable").to_numpy(zero_copy_only=False)
            for first, texts in text_slices(batch.column("text")):
                rows = slice(first, first + len(texts))
                known = readable[rows] & (len(names) > 1)
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if known.any():
                    chances = model.value.pool([t for t, k in zip(texts, known) if k])
                    best[known], score[known] = chances.argmax(axis=1), np.clip(chances.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of `docs` (doc_id, text).

    Texts that are null or have no letter are `und` with score 0, as all are if no labelled text
    was there to learn from. Only the text decides a prediction.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    return rows.mapInArrow(predictor(held), "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """A third of the documents, by a checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of `documents`, and whether the row was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
