"""Grade documents by ordinal regression on rated examples.

One weight for each hashed word gives a document a score; ordered thresholds cut
the scores into grades: P(grade >= k) = sigmoid(score - threshold k). All
thresholds share the weights, so grades that few examples have are learnt with
the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import span_hashes, text_slices, word_spans

BUCKETS = 1 << 18
SHAPES = 257


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, value): 1 for each word in a text, however often, and for each word shape the root of its share.

    A word's shape is its first and last two bytes by kind (capital, letter,
    digit or other) and whether it repeats the word before it.
    """
    starts, ends, rows = word_spans(data, bounds)
    kind = np.full(256, 1, np.uint64)
    kind[33:128] = 3
    kind[48:58], kind[65:91], kind[97:123] = 2, 0, 1
    shape = kind[data[starts]] * 64 + kind[data[np.minimum(starts + 1, ends - 1)]] * 16 + kind[data[np.maximum(ends - 2, starts)]] * 4 + kind[data[ends - 1]]
    word = span_hashes(data, starts, ends)
    shape[1:][(word[1:] == word[:-1]) & (rows[1:] == rows[:-1])] = SHAPES - 1
    key = np.concatenate([rows, rows]).astype(np.uint64) * np.uint64(BUCKETS) + np.concatenate([word % np.uint64(BUCKETS - SHAPES) + np.uint64(SHAPES), shape.astype(np.uint64)])
    key, count = np.unique(key, return_counts=True)
    row, bucket = (key // np.uint64(BUCKETS)).astype(np.int64), (key % np.uint64(BUCKETS)).astype(np.int64)
    return row, bucket, np.where(bucket < SHAPES, np.sqrt(count / np.bincount(rows, minlength=len(bounds) - 1)[row]), 1.0)


def fit_ordinal(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, grade: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-3, least: float = 0.002) -> OrdinalModel:
    """Maximum likelihood by AdaGrad over all examples at each step.

    Words in less than the share ``least`` of the examples keep a weight of 0: they would be learnt by heart.
    """
    top = int(grade.max())
    common = np.bincount(bucket, minlength=BUCKETS)[bucket] >= max(2, least * len(grade))
    row, bucket, value = row[common], bucket[common], value[common]
    used, place = np.unique(bucket, return_inverse=True)
    # Words that tell the best grade from the rest count for more from the start, by the log of their odds.
    best = grade[row] == top
    odds = (np.bincount(place, value * best) + 1) / (np.bincount(place, value * ~best) + 1) * ((grade < top).sum() + 1) / ((grade == top).sum() + 1)
    scale = np.abs(np.log(odds))
    value = value * scale[place]
    w, past = np.zeros(len(used)), np.full(len(used), 1e-8)
    share = np.clip([(grade >= k).mean() for k in range(1, top + 1)], 1e-3, 1 - 1e-3)
    cut, past_cut = np.log(1 / share - 1), np.full(top, 1e-8)
    cut = np.maximum.accumulate(cut + np.arange(top) * 1e-3)
    for _ in range(steps):
        score = np.bincount(row, w[place] * value, minlength=len(grade))
        edges = np.concatenate([[-np.inf], cut, [np.inf]])
        low, high = (1 / (1 + np.exp(np.clip(edges[grade + i] - score, -50, 50))) for i in (0, 1))
        p = np.maximum(low - high, 1e-9)
        up = 1 - low - high
        slope = np.bincount(place, up[row] * value, minlength=len(used)) / len(grade) - decay * w
        cut_slope = np.array([(np.where(grade == k, high * (1 - high) / p, 0) - np.where(grade == k + 1, low * (1 - low) / p, 0)).mean() for k in range(top)])
        past, past_cut = past + slope**2, past_cut + cut_slope**2
        w += rate * slope / np.sqrt(past)
        cut = np.maximum.accumulate(cut + rate * 0.3 * cut_slope / np.sqrt(past_cut))
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w * scale
    return OrdinalModel(weights, cut)


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = 12_000) -> OrdinalModel | None:
    """A model from at most ``examples`` rated documents, chosen by the hash of their ids.

    ``ratings`` has the id and grade, an integer from 0. None without a rated text or with a single grade.
    """
    rated = ratings.where("grade is not null").select(F.col(id_col).alias("_id"), F.col("grade").cast("int").alias("grade"))
    # At most ``examples`` rows of two numbers, so they fit every executor.
    chosen = F.broadcast(rated.orderBy(F.xxhash64("_id"), "_id").limit(examples))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(chosen, "_id").select("text", "grade")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, data, bounds in text_slices(batch.column("text")):
                row, bucket, value = features(data, bounds)
                cuts = np.searchsorted(row, np.arange(len(bounds)))
                out += [(bucket[a:b].astype(np.int32).tobytes(), value[a:b].astype(np.float32).tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.binary()) for i in (0, 1)] + [batch.column("grade")], ["bucket", "value", "grade"])

    found = texts.mapInArrow(featured, "bucket binary, value binary, grade int").toArrow()
    bucket, value = ([np.frombuffer(x, k) for x in found.column(c).to_pylist()] for c, k in (("bucket", np.int32), ("value", np.float32)))
    grade = found.column("grade").to_numpy()
    if not len(grade) or grade.min() == grade.max():
        return None
    row = np.repeat(np.arange(len(grade)), [len(b) for b in bucket])
    return fit_ordinal(row, np.concatenate(bucket), np.concatenate(value).astype(np.float64), grade)


def tails_of_texts(model: OrdinalModel, texts: pa.Array) -> np.ndarray:
    """P(grade >= k) of each text, one column for each k; 0 for texts without words."""
    tails = [np.zeros((0, len(model.thresholds)))]
    for _, data, bounds in text_slices(texts):
        row, bucket, value = features(data, bounds)
        score = np.bincount(row, model.weights[bucket] * value, minlength=len(bounds) - 1)
        tails.append(model.tails(score) * (np.bincount(row, minlength=len(bounds) - 1) > 0)[:, None])
    return np.concatenate(tails)


def grade_documents(docs: DataFrame, model: OrdinalModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, expected_grade, tails) per row of ``docs``; tails[k - 1] is P(grade >= k).

    A text without words, NULL included, has grade 0 for certain. Without a
    model both columns are NULL.
    """
    given = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    if model is None:
        return given.select(id_col, F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("array<double>").alias("tails"))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = tails_of_texts(model, batch.column("_text"))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))], [id_col, "expected_grade", "tails"])

    return given.mapInArrow(graded, f"`{id_col}` {dict(docs.dtypes)[id_col]}, expected_grade double, tails array<double>")


def ratings_of(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Grades from a quality and a toxicity label: 0 for toxic text, 1 for poor and 2 for good text."""
    return labels.select(id_col, F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def keep_well_graded(docs: DataFrame, labels: DataFrame, least: int = 2, chance: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose chance of a grade of ``least`` or more is ``chance`` or higher.

    Each row is judged by its own text, whatever its id. All rows stay if there
    is no model or no example has that grade.
    """
    model = fit_on_ratings(docs, ratings_of(labels))
    if model is None or least > len(model.thresholds):
        return docs

    def well_graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(tails_of_texts(model, batch.column("text"))[:, least - 1] >= chance))

    return docs.mapInArrow(well_graded, docs.schema)
