"""Toxicity by compression distance.

zstandard dictionaries are trained on the toxic and on the ordinary texts of a
labelled sample. A window of text that compresses shorter with toxic texts than
with ordinary ones is close to toxic language, also where its words are new but
built like known ones. Windows are single words: toxic texts are mostly
ordinary language with few toxic words in it, which larger windows would drown.

Any dictionary also holds, or lacks, some words by chance. The texts of each
class are therefore dealt into three parts with a dictionary each, equal texts
into the same one, and a window gains what it saves with any toxic dictionary
over any ordinary one, at the least. How many windows gain or lose at least so many bytes, relative to the text's
length, gives the score through a calibrated logistic curve.

Defined cases: a null text counts as empty; texts without words get the score
of a text without findings. A sample without texts of both classes, or an empty
one, gives 0.5 to every text. Rows that repeat a text count as often as they
occur. Texts of any length are read in full by the score; training takes a
bounded number of rows a class and of passages a dictionary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.labelled import fit_logistic, fold_of, labelled_texts, sigmoid
from stockroom.llm.workers import prepare_workers
from stockroom.session import ensure_checkpoint_dir

WORDS = re.compile(r"\w+")
#: zstandard looks for no match in the last bytes of its input, so a window ends with some that compress by themselves.
TAIL = b"q7#z" * 4
DICTIONARY_BYTES = 131_072
#: Dictionaries of each class.
PARTS = 3
PASSAGE_CHARACTERS = 256
#: Gains and losses of a window are counted from 1 to this many bytes.
MOST_GAIN = 9
REMEMBERED = 250_000


class _Gains(dict):
    """Bytes that each word saves at least with a toxic dictionary over an ordinary one, plus ``MOST_GAIN``."""

    def __init__(self, ordinary: list[bytes], toxic: list[bytes]):
        parameters = zstandard.ZstdCompressionParameters.from_level(3, min_match=3, write_content_size=False, write_dict_id=False)

        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=parameters)
            return zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)

        self.ordinary, self.toxic = [list(map(compressor, contents)) for contents in (ordinary, toxic)]

    def __missing__(self, word: str) -> int:
        window = f" {word} ".encode("utf-8", "replace") + TAIL
        saved = min(len(c.compress(window)) for c in self.ordinary) - max(len(c.compress(window)) for c in self.toxic)
        gain = MOST_GAIN + min(max(saved, -MOST_GAIN), MOST_GAIN)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = gain
        return gain


@dataclass
class ToxicityModel:
    """The dictionaries and the weights of the calibrated gains."""

    ordinary: list[bytes]
    toxic: list[bytes]
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "gains"}

    @cached_property
    def gains(self) -> _Gains:
        return _Gains(self.ordinary, self.toxic)

    def features(self, text: str | None) -> np.ndarray:
        """For each number of bytes, how many words in a hundred gain, and how many lose, at least that many, on a log scale."""
        words = WORDS.findall((text or "").lower())
        if not (words and self.toxic and self.ordinary):
            return np.zeros(2 * MOST_GAIN)
        gains = np.fromiter(map(self.gains.__getitem__, words), dtype=np.int64, count=len(words))
        found = np.bincount(gains, minlength=2 * MOST_GAIN + 1)
        at_least = np.concatenate([found[::-1].cumsum()[:MOST_GAIN], found.cumsum()[:MOST_GAIN]])
        return np.log1p(100 * at_least / (len(words) + 10))

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.features(text) @ self.weights[:-1] + self.weights[-1]))


def train_dictionary(passages: list[str]) -> bytes:
    """Dictionary content for passages of text; few passages are the content themselves."""
    samples = [f" {passage} ".encode("utf-8", "replace") for passage in passages]
    if sum(map(len, samples)) > DICTIONARY_BYTES:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=32, d=8, level=3).as_bytes()
        except zstandard.ZstdError:  # the passages repeat too much to choose from
            samples = list(dict.fromkeys(samples))
    return b"".join(samples)[-DICTIONARY_BYTES:]


def train_dictionaries(labelled: DataFrame, most_passages: int) -> dict[int, bytes]:
    """Dictionaries by number, each trained in a task of its own on about ``most_passages`` passages at most.

    The numbers below ``PARTS`` are those of ordinary texts.
    """

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, text in zip(frame["dictionary"], frame["text"]):
                words = " ".join(WORDS.findall(text.lower()))
                passages = [words[k : k + PASSAGE_CHARACTERS] for k in range(0, len(words), PASSAGE_CHARACTERS)]
                yield pd.DataFrame({"dictionary": np.int32(number), "passage": pd.Series(passages, dtype=object)})

    def train(key: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        passages = frame.sort_values(["draw", "passage"])["passage"].tolist()
        return pd.DataFrame({"dictionary": [key[0]], "content": [train_dictionary(passages)]})

    part = (PARTS * F.col("label") + F.pmod(F.xxhash64("text"), F.lit(PARTS))).cast("int")
    passages = labelled.select(part.alias("dictionary"), "text").mapInPandas(cut, "dictionary int, passage string").checkpoint()
    shares = passages.groupBy("dictionary").agg((F.lit(float(most_passages)) / F.count(F.lit(1))).alias("share"))
    drawn = passages.withColumn("draw", F.rand(1)).join(F.broadcast(shares), "dictionary").where("draw < share")
    trained = drawn.groupBy("dictionary").applyInPandas(train, "dictionary int, content binary").collect()
    return {row["dictionary"]: bytes(row["content"]) for row in trained}


def fit_toxicity(labelled: DataFrame, most_passages: int = 40_000) -> ToxicityModel:
    """Train on (``label``, ``text``) rows, a bounded number of them; label 1 marks toxic texts."""
    spark = labelled.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_workers(spark)
    labelled = labelled.select((F.col("label") == 1).cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text")).checkpoint()
    trained = train_dictionaries(labelled, most_passages)
    ordinary, toxic = [[trained[k] for k in range(first, first + PARTS) if trained.get(k)] for first in (0, PARTS)]
    model = ToxicityModel(ordinary, toxic, np.zeros(2 * MOST_GAIN + 1))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(texts):
        return texts.map(lambda text: shared.value.features(text))

    rows = labelled.select("label", features("text").alias("features")).collect()
    labels = np.array([r["label"] for r in rows], dtype=int)
    if len(set(labels)) == 2:
        model.weights = fit_logistic(np.array([r["features"] for r in rows]), labels, ridge=1e-3)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(``doc_id``, ``score``) of every document: near 1 for toxic texts."""
    prepare_workers(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score).astype("float64")

    return documents.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))


def document_toxicity_job(spark: SparkSession, source_dir: str, per_class: int = 3000, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from at most ``per_class`` labelled rows a class outside the held-out fold."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(source_dir, "labels.parquet"))
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = fit_toxicity(labelled_texts(documents, labels.where(~held_out), "toxic", per_class, seed=1))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
