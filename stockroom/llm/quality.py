"""Text quality with naive Bayes features and a linear support vector machine.

A text is described by which n-grams of one to three words occur in it, and
which n-grams of word shapes: how letters, capitals, digits and symbols follow
each other, and whether a word repeats the one before. One more indicator
tells how much of the text repeats its own phrases. Each indicator is scaled by
the log ratio of its frequencies in good and bad texts, and a linear model
with hinge loss is fitted on the scaled indicators by dual coordinate descent.
Margins become scores by a logistic curve fitted on rows held back.

Defined cases: a null text counts as empty; a text without words gets the
model's score for no evidence. The fit uses a bounded sample per class.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.labelled import fit_logistic, fold_of, labelled_texts, sigmoid
from stockroom.llm.near_dedup import word_hashes
from stockroom.llm.workers import prepare_workers

#: Buckets of shape n-grams, of word n-grams, and steps of the share of phrases that are new.
SHAPE_BUCKETS, WORD_BUCKETS, NEW_STEPS = 1 << 18, 1 << 20, 20
BUCKETS = SHAPE_BUCKETS + WORD_BUCKETS + NEW_STEPS + 1
#: Words whose shapes a task remembers.
REMEMBERED = 250_000
RUNS = re.compile(r"(.)\1{2,}")
#: Longer runs without spaces are described piece by piece.
LONGEST = 64
PIECES = re.compile(rf"\S{{1,{LONGEST}}}")


class _Shapes(dict):
    """Hash of each word's shape, such as that of ``Aa,`` for ``House,``."""

    def __missing__(self, word: str) -> int:
        kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word]
        shape = "".join(c for k, c in enumerate(kinds) if k == 0 or c not in "Aa0" or c != kinds[k - 1])
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = zlib.crc32(RUNS.sub(r"\1\1\1", shape).encode("utf-8", "replace")) >> 1
        return found


shapes = _Shapes()


def ngrams(items: np.ndarray) -> list[np.ndarray]:
    """40-bit hashes of all runs of one, two and three items."""
    found, mixed = [], np.zeros(len(items), dtype=np.uint64)
    for size in range(min(3, len(items))):
        mixed = (mixed[: len(items) - size] + items[size:] + np.uint64(size + 1)) * np.uint64(0x9E3779B97F4A7C15)
        found.append(mixed >> np.uint64(24))
    return found


def indicators(text: str | None) -> np.ndarray:
    """Buckets of the n-grams of words and of word shapes that occur in a text, and of its share of new phrases."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    if max(map(len, words)) > LONGEST:
        words = PIECES.findall(text)
    repeats = np.fromiter(map(str.__eq__, words, ["", *words[:-1]]), dtype=np.uint64, count=len(words))
    shape = np.fromiter(map(shapes.__getitem__, words), dtype=np.uint64, count=len(words)) * np.uint64(2) + repeats
    found = [np.unique((np.concatenate(ngrams(shape)) >> np.uint64(16)) % np.uint64(SHAPE_BUCKETS))]
    phrases = ngrams(word_hashes(text))
    if phrases:
        new = len(np.unique(phrases[-1])) / len(phrases[-1])
        found.append(np.unique(np.concatenate(phrases) % np.uint64(WORD_BUCKETS)) + np.uint64(SHAPE_BUCKETS))
        found.append(np.array([BUCKETS - 1 - int(NEW_STEPS * new)], dtype=np.uint64))
    return np.concatenate(found).astype(np.int64)


@dataclass
class QualityModel:
    """Weight of every indicator, and the logistic curve that turns a sum of weights into a score."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.slope * self.weights[indicators(text)].sum() + self.shift))


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 0.1, epochs: int = 12, seed: int = 3) -> np.ndarray:
    """Weights of a linear model with hinge loss over indicator rows whose columns have the given scale."""
    weights, duals = np.zeros(len(scale)), np.zeros(len(rows))
    squares = np.array([(scale[row] ** 2).sum() for row in rows])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            if squares[k]:
                values = scale[rows[k]]
                slope = signs[k] * (weights[rows[k]] @ values) - 1
                new = min(max(duals[k] - slope / squares[k], 0.0), cost)
                weights[rows[k]] += (new - duals[k]) * signs[k] * values
                duals[k] = new
    return weights


def train_quality_model(rows: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> QualityModel:
    """Fit on the indicators of labelled texts; one row in four only calibrates."""
    order = np.random.default_rng(seed).permutation(len(rows))
    held, used = order[: len(rows) // 4], order[len(rows) // 4 :]
    counts = np.ones((2, BUCKETS))
    for k in used:
        counts[labels[k], rows[k]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights = ratio * dual_coordinate_descent([rows[k] for k in used], 2.0 * labels[used] - 1, ratio, seed=seed)
    margins = np.array([weights[rows[k]].sum() for k in held])
    slope, shift = fit_logistic(margins[:, None], labels[held], ridge=1e-3) if len(set(labels[held])) == 2 else (1.0, 0.0)
    return QualityModel(weights, float(slope), float(shift))


def fit_quality(labelled: DataFrame, seed: int = 3) -> QualityModel:
    """Train on (``label``, ``text``) rows, a bounded number of them."""
    prepare_workers(labelled.sparkSession)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [indicators(text.as_py()).astype("<i4").tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "row"])

    rows = labelled.select(F.col("label").cast("int"), "text").mapInArrow(found, "label int, row binary").collect()
    return train_quality_model([np.frombuffer(r["row"], "<i4") for r in rows], np.array([r["label"] for r in rows], dtype=int), seed)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(``doc_id``, ``score``) of every document: near 1 for good texts."""
    prepare_workers(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score).astype("float64")

    return documents.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))


def document_quality_job(spark: SparkSession, source_dir: str, per_class: int = 3000, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from at most ``per_class`` labelled rows a class outside the held-out fold."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = fit_quality(labelled_texts(documents, labels.where(~held_out), "quality", per_class, seed=3))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
