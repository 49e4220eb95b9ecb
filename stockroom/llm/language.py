"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords (two to four letters
within a word, hashed into a table), and a linear softmax over that average
gives the language. Embeddings and softmax are trained together by stochastic
gradient descent in numpy on a bounded sample per language. A part of the
sample is held back to set the softmax's temperature and the confidence below
which a prediction is rejected.

Defined cases: a null text or one without letters is ``und`` with score 0 and
is rejected. Texts of any length are read in blocks. With no labelled text at
all every text is ``und``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.labelled import fold_of, sample_classes
from stockroom.llm.workers import free_worker, prepare_workers

UNKNOWN = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
BLOCK = 1 << 19
#: Odd multipliers that mix the letters of a subword.
MIXERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint64)


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Hashed subwords of a text, block by block; nothing where it has no letters."""
    text = (text or "").lower()
    for start in range(0, len(text), BLOCK):
        points = np.frombuffer(f" {text[start : start + BLOCK]} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letters = letter_table()[points]
        if not letters.any():
            continue
        kept = letters | np.r_[False, letters[:-1]]  # one gap after each word
        kept[0] = True
        letters, points = letters[kept], np.where(letters, points, 32)[kept].astype(np.uint64)
        for size in (2, 3, 4):
            count = len(points) - size + 1
            if count < 1:
                break
            mixed, inside = np.full(count, size, dtype=np.uint64), np.ones(count, dtype=bool)
            for k in range(size):
                mixed = (mixed ^ points[k : k + count]) * MIXERS[k]
                if 0 < k < size - 1:
                    inside &= letters[k : k + count]
            yield (((mixed >> np.uint64(15)) ^ mixed) & np.uint64(BUCKETS - 1))[inside].astype(np.int32)


@dataclass
class LanguageModel:
    """Class scores of every subword bucket, with the calibration that turns them into a confidence."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, text: str | None) -> np.ndarray | None:
        total, count = np.zeros(len(self.languages)), 0
        for found in subwords(text):
            total += self.scores[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / count + self.bias if count else None

    def predict(self, text: str | None) -> tuple[str, float]:
        logits = self.logits(text) if self.languages else None
        if logits is None:
            return UNKNOWN, 0.0
        chances = softmax(logits / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_language_model(
    rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 0.5, rejected: float = 0.001, seed: int = 5
) -> LanguageModel:
    """Fit on (language, subword buckets, their counts); one row in five only calibrates."""
    languages = sorted({language for language, _, _ in rows})
    number = {language: k for k, language in enumerate(languages)}
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for k in rng.permutation(used):
            language, buckets, counts = rows[k]
            share = (counts / counts.sum()).astype(np.float32)
            average = share @ embeddings[buckets]
            error = softmax(average @ weights + bias)
            error[number[language]] -= 1
            back = weights @ error
            weights -= step * np.outer(average, error)
            bias -= step * 0.1 * error
            # Rare subwords have small shares; a larger step lets their embeddings follow.
            embeddings[buckets] -= step * 20 * share[:, None] * back
    model = LanguageModel(languages, embeddings @ weights, bias)
    if len(held) and languages:
        logits = np.array([(rows[k][2] / rows[k][2].sum()) @ model.scores[rows[k][1]] + bias for k in held])
        truth = np.array([number[rows[k][0]] for k in held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.25, 8, 26), key=loss)
        model.least_score = min(0.5, float(np.quantile(softmax(logits / model.temperature).max(axis=1), rejected)))
    return model


def fit_languages(labelled: DataFrame, per_language: int = 500, seed: int = 5) -> LanguageModel:
    """Train on about ``per_language`` texts of each language in (``lang``, ``text``) rows; on fewer of each beyond 200 languages."""
    prepare_workers(labelled.sparkSession)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts = [], []
            for text in batch.column("text"):
                found = np.concatenate([np.zeros(0, np.int32), *subwords(text.as_py())])
                used, times = np.unique(found, return_counts=True)
                buckets.append(used.astype("<i4").tobytes())
                counts.append(times.astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets, pa.binary()), pa.array(counts, pa.binary())], ["lang", "buckets", "counts"])

    sample = sample_classes(labelled.select("lang", "text"), "lang", per_language, seed)
    rows = sample.mapInArrow(counted, "lang string, buckets binary, counts binary").collect()
    numbers = lambda data: np.frombuffer(data, "<i4")
    return train_language_model([(r["lang"], numbers(r["buckets"]), numbers(r["counts"])) for r in rows if len(r["buckets"])], seed=seed)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``documents`` packed in ``document``, with ``lang_pred``, ``score`` and ``accepted``."""
    spark = documents.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts):
        import pandas as pd

        free_worker()
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), predicted(F.col("text")).alias("found"))
    accepted = (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= model.least_score)
    return packed.select("document", "found.lang_pred", "found.score", accepted.alias("accepted"))


def keep_recognised(documents: DataFrame, per_language: int = 500) -> DataFrame:
    """The documents whose language is recognised, with all their columns.

    The model learns from the documents that state their language in ``lang``.
    """
    return predict_languages(documents, fit_languages(documents, per_language)).where("accepted").select("document.*")


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is marked held out."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = fit_languages(documents.where(~held_out))
    found = predict_languages(documents.select("doc_id", "text"), model)
    return found.select("document.doc_id", "lang_pred", "score", "accepted").withColumn("held_out", held_out)
