"""Packing of tokenised documents into training sequences of fixed length.

The plan needs only how many pieces there are of each length, at most one
number per possible length, however large the corpus is. Pieces longer than a
third of a sequence can share one with only one other such piece, so they are
matched greedily first: the longest takes the longest that still fits.
Shorter pieces then go, longest first, into the smallest gap that holds them,
and new sequences open only when no gap does. Equal pieces are planned
together as runs; afterwards every piece looks up its place by its length and
its number among the pieces of that length, which tasks count for themselves.

Defined cases: a null text counts as empty and is packed as its end mark
alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.bpe import default_tokenizer, shared_tokenizer
from stockroom.llm.encoding import worker_encoder
from stockroom.session import ensure_checkpoint_dir

#: Room for the number of a piece within its length in a combined 64-bit key.
RANK_BITS = 44


class PackingPlan:
    """Places for pieces of given lengths: runs of equal pieces in consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        self._placed: Counter[int] = Counter()
        self._gaps: list[int] = []
        self._open: dict[int, list[tuple[int, int]]] = {}
        left = {length: n for length, n in counts.items() if n}
        large = sorted(length for length in left if 3 * length > capacity)
        self._match_large({length: left.pop(length) for length in large}, large)
        for length in sorted(left, reverse=True):
            self._fill_gaps(length, left[length])

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length << RANK_BITS | self._placed[length], sequence, offset, length))
        self._placed[length] += count

    def _keep_gap(self, gap: int, sequence: int, count: int) -> None:
        if gap not in self._open:
            self._open[gap] = []
            insort(self._gaps, gap)
        self._open[gap].append((sequence, count))

    def _match_large(self, left: dict[int, int], lengths: list[int]) -> None:
        """At most two large pieces to a sequence; ``lengths`` ascends and loses what is used up."""
        while lengths:
            longest = lengths[-1]
            at = bisect_left(lengths, self.capacity - longest + 1) - 1
            if at >= 0 and lengths[at] == longest and left[longest] == 1:
                at -= 1
            if at < 0:
                partner, count, used = None, left[longest], longest
            else:
                partner = lengths[at]
                count = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
                used = longest + partner
            self._place(longest, count, self.sequences, 0)
            if partner is not None:
                self._place(partner, count, self.sequences, longest)
            if used < self.capacity:
                self._keep_gap(self.capacity - used, self.sequences, count)
            self.sequences += count
            for length in (longest, partner):
                if length is not None:
                    left[length] -= count
                    if not left[length] and lengths[(k := bisect_left(lengths, length)) : k + 1] == [length]:
                        lengths.pop(k)

    def _fill_gaps(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self._gaps, length)
            if at == len(self._gaps):
                fresh = -(-count // (self.capacity // length))
                self._keep_gap(self.capacity, self.sequences, fresh)
                self.sequences += fresh
                continue
            gap = self._gaps[at]
            sequence, free = self._open[gap].pop()
            taken = min(free, count)
            if taken < free:
                self._open[gap].append((sequence + taken, free - taken))
            if not self._open[gap]:
                del self._open[gap]
                self._gaps.pop(at)
            self._place(length, taken, sequence, self.capacity - gap)
            if gap > length:
                self._keep_gap(gap - length, sequence, taken)
            count -= taken

    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs by (length, first number): their keys, first sequences and offsets."""
        runs = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 4)
        return runs[:, 0].copy(), runs[:, 1].copy(), runs[:, 2].copy()


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """Every document's ids, closed with ``end_id`` and cut where they exceed ``capacity``.

    Besides the piece itself a row has the task that made it and the number it
    has there among the pieces of its length.
    """
    shared = shared_tokenizer(documents.sparkSession, tokenizer_path)
    source = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    id_type = source.schema["doc_id"].dataType
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
    end, most = end_id.to_bytes(4, "little"), capacity * 4

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = worker_encoder(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, owners = [], []
            for row, encoded in enumerate(encoder.encode(batch.column("text"))):
                ids = memoryview(encoded + end)
                for piece, start in enumerate(range(0, len(ids), most)):
                    part = ids[start : start + most]
                    length = len(part) // 4
                    owners.append(row)
                    rows.append((piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners)), *columns], names)

    schema = f"doc_id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long, task int, number long"
    return source.mapInArrow(cut, schema)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Sequence and offset of every piece of every document.

    Returns ``doc_id``, ``piece``, ``start`` and ``length`` (ids before and in
    the piece), ``ids_crc32``, ``sequence_id`` and ``offset``. Sequences are
    filled from 0 without gaps and hold at most ``capacity`` ids.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = tokenised_pieces(documents, tokenizer_path, capacity, end_id, doc_id, text).checkpoint()
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces")).checkpoint()
    # One row per length, so no more than ``capacity`` rows.
    counts = {r["length"]: r["pieces"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = spark.sparkContext.broadcast(PackingPlan(counts, capacity).lookup())
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["length", "task"]).withColumn("number", F.col("number") + F.col("first"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = plan.value
        for batch in batches:
            key = (batch.column("length").to_numpy() << RANK_BITS) | batch.column("number").to_numpy()
            run = np.searchsorted(keys, key, side="right") - 1
            found = [pa.array(sequences[run] + (key - keys[run])), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names[:5]], *found], names)

    kept = numbered.select(*names[:5], "number")
    id_type = kept.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return kept.mapInArrow(place, schema)


def packed_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of the folder packed into sequences of 4,096 ids, with the tokenizer in ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    return pack_documents(documents, default_tokenizer())
