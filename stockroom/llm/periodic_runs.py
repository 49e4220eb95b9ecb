"""Stretches of text that repeat with a period, found while the words arrive.

For each power of two the text is cut into blocks of that many words. Once a
block is complete, a catcher watches the words that follow: wherever the last
words equal the block, two stretches at that distance are equal, which is the
beginning of a square. A catcher of ``L`` words watches distances from ``L`` up
to ``2 L``, so each period has exactly one size of block. Squares of equal
distance in neighbouring blocks merge, and are extended word by word to the
run that holds them.

Equality of blocks is equality of 64-bit hashes, built for each size from those
of half the size. All words of one ``append`` advance together as array
operations, so time grows with the number of words times its logarithm, also
for a text that is one word repeated.

Defined cases: a null text has no words and no runs. Rows that repeat an id are
separate documents. Words are what stands between ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.workers import prepare_workers


#: Documents are searched together in groups of about this many bytes of text.
GROUP_BYTES = 4_000_000
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_MIX = np.random.default_rng(13).integers(1 << 62, 1 << 63, 3, dtype=np.uint64) | np.uint64(1)


def _join_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _MIX[0] + second * _MIX[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed * _MIX[2]


class RunCatcher:
    """Finds runs of at least ``least_repeats`` (three or more) periods and ``least_length`` words.

    Words are numbers; equal words have equal numbers. They may be appended in
    portions of any size.
    """

    def __init__(self, least_length: int = 6, least_repeats: int = 4):
        if least_repeats < 3:
            raise ValueError("runs of fewer than three periods may hold no whole block")
        self.least_length, self.least_repeats = least_length, least_repeats
        self.words = np.zeros(0, dtype=np.int64)
        self.hashes: list[np.ndarray] = []  # of the words from each position on, for 1, 2, 4, ... words
        self.squares: list[list[np.ndarray]] = []  # for each size of block: (distance, first block, last block)

    def append(self, words: np.ndarray) -> None:
        self.words = np.concatenate([self.words, words])
        size, level = 1, 0
        # A run of the shortest period that a block serves must fit into the text.
        while self.least_repeats * size <= len(self.words):
            if level == len(self.hashes):
                self.hashes.append(np.zeros(0, dtype=np.uint64))
                self.squares.append([])
            known = len(self.hashes[level])
            if level:
                below, half = self.hashes[level - 1], size // 2
                fresh = _join_hashes(below[known : len(below) - half], below[known + half :])
            else:
                fresh = self.words[known:].astype(np.uint64) * _MIX[0]
            self.hashes[level] = np.concatenate([self.hashes[level], fresh])
            self._catch(level, size, known)
            size, level = 2 * size, level + 1

    def _catch(self, level: int, size: int, known: int) -> None:
        """Compare every stretch that became complete with the block that watches it."""
        hashes = self.hashes[level]
        start = max(known, size)
        if start >= len(hashes):
            return
        first, last = start // size, (len(hashes) - 1) // size
        watched = np.repeat(hashes[(first - 1) * size : last * size : size], size)[start - first * size :][: len(hashes) - start]
        found = np.flatnonzero(hashes[start:] == watched) + start
        block = found // size - 1
        distance = found - block * size
        order = np.lexsort((block, distance))
        self.squares[level].append(_merge(distance[order], block[order], block[order]))

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, ends and smallest periods of all runs so far, by first word and period."""
        found = np.zeros((0, 3), dtype=np.int64)
        for level, parts in enumerate(self.squares):
            if not parts:
                continue
            size = 1 << level
            distance, first, last = np.concatenate(parts, axis=1)
            order = np.lexsort((first, distance))
            distance, first, last = _merge(distance[order], first[order], last[order])
            # A run holds this many whole blocks that recur one period later.
            long = last - first + 1 >= self.least_repeats - 2
            distance, start, stop = distance[long], first[long] * size, (last[long] + 1) * size
            if len(found) and len(start):
                # Inside a run with a shorter period the distance is a multiple of that period.
                reach = np.zeros(len(self.words) + 1, dtype=np.int64)
                np.maximum.at(reach, found[:, 0], found[:, 1])
                new = np.maximum.accumulate(reach)[start] < stop + distance
                distance, start, stop = distance[new], start[new], stop[new]
            runs = [self._extend(*square, size) for square in zip(distance.tolist(), start.tolist(), stop.tolist())]
            runs = [r for r in runs if r[1] - r[0] >= max(self.least_length, self.least_repeats * r[2])]
            if runs:
                found = np.concatenate([found, np.array(runs, dtype=np.int64)])
        found = found[np.lexsort((found[:, 2], found[:, 0]))]
        return found[:, 0], found[:, 1], found[:, 2]

    def _extend(self, period: int, start: int, stop: int, size: int) -> tuple[int, int, int]:
        """The longest stretch with this period around a square; it ends within a block on either side."""
        words, low = self.words, max(start - size, 0)
        before = (words[low:start] != words[low + period : start + period])[::-1]
        after = words[stop + period : stop + period + size]
        after = after != words[stop : stop + len(after)]
        left = int(before.argmax()) if before.any() else len(before)
        right = int(after.argmax()) if after.any() else len(after)
        return start - left, stop + right + period, period


def _merge(distance: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Join neighbouring blocks of equal distance; the input is sorted by distance and first block."""
    if not len(distance):
        return np.zeros((3, 0), dtype=np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (distance[1:] != distance[:-1]) | (first[1:] != last[:-1] + 1)]))
    ends = np.concatenate([begins[1:], [len(distance)]]) - 1
    return np.stack([distance[begins], first[begins], last[ends]])


def find_runs(texts: Sequence[Sequence], least_length: int = 6, least_repeats: int = 4) -> Iterator[list[tuple[int, int, int]]]:
    """(first word, length, period) of the runs in each list of words, searched together."""
    numbers: dict = {}
    for words in texts:
        for word in words:
            numbers.setdefault(word, len(numbers))
    total = sum(map(len, texts)) + len(texts)
    stream = np.fromiter(
        (n for k, words in enumerate(texts) for n in (*map(numbers.__getitem__, words), -1 - k)), dtype=np.int64, count=total
    )
    catcher = RunCatcher(least_length, least_repeats)
    catcher.append(stream)  # a number of its own closes each text, so no run crosses a border
    starts, ends, periods = catcher.runs()
    borders = np.cumsum([0, *(len(words) + 1 for words in texts)])
    cuts = np.searchsorted(starts, borders)
    for border, low, high in zip(borders.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        yield list(zip((starts[low:high] - border).tolist(), (ends - starts)[low:high].tolist(), periods[low:high].tolist()))


def collapse(words: Sequence, runs: Iterable[tuple[int, int, int]]) -> Sequence:
    """The words without what a run repeats: all of it after its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return words if keep.all() else [words[k] for k in np.flatnonzero(keep).tolist()]


def periodic_runs(
    documents: DataFrame, least_length: int = 6, least_repeats: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Runs of every text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (``start``, ``length`` and smallest ``period``
    in words, by start and period) and ``collapsed`` (the words left, joined by
    one space).
    """
    prepare_workers(documents.sparkSession)
    source = documents.select(documents[doc_id].alias("doc_id"), F.encode(documents[text].cast("string"), "UTF-8").alias("text"))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = [(value or b"").split() for value in part.column("text").to_pylist()]
            found = list(find_runs(texts, least_length, least_repeats))
            left = [b" ".join(collapse(words, runs)).decode("utf-8", "replace") for words, runs in zip(texts, found)]
            runs = [[{"start": s, "length": n, "period": p} for s, n, p in of_text] for of_text in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(runs, run_type), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"]
            )

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(search, f"doc_id {id_type}, runs {RUN_TYPE}, collapsed string")


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about ``GROUP_BYTES`` of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.cumsum([len(value.as_buffer() or b"") if value.is_valid else 0 for value in batch.column("text")])
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(sizes, before + GROUP_BYTES, side="right")))
            yield batch.slice(first, stop - first)
            first = stop


def run_summary(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shortest
    period; without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_longest"),
        F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).alias("_lines"), "collapsed",
    )
    length, period = F.col("_longest.length"), -F.col("_longest.col3")
    return found.select(
        "doc_id", "n_runs", (-F.col("_longest.col2")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
