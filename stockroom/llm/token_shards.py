"""Token ids in compact binary shards: Simple-8b words with per-block offsets.

A 64-bit word holds a selector in its upper four bits and as many equally wide
ids as fit into the other sixty: sixty of one bit, three of twenty, one of
sixty. An id that needs more than sixty bits stands in the shard's list of
escapes, and its word holds the place there. For every block of words the
shard keeps the number of ids before it, so a reader starts at any id and
decodes whole blocks with array operations.

A shard is one file: the words, then the block offsets, the escapes and the
documents (id and number of tokens) as an Arrow table, then their sizes.
Shards hold the documents in ascending order of their ids. The tasks write them
to a folder that all machines share; a repeated task writes new files under
new names, and only those named in the result of the task that counted are used.

Defined cases: a null text counts as empty and is its end mark alone. A null
id comes first. Rows that repeat an id stay separate documents, ordered by
their texts' hash. An empty table gives no shards.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.bpe import default_tokenizer, shared_tokenizer
from stockroom.llm.encoding import worker_encoder
from stockroom.llm.warc import open_folder
from stockroom.llm.workers import free_worker
from stockroom.session import ensure_checkpoint_dir, run_folder

#: Bits of an id for each selector; selector 0 is the escape.
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint64)
#: Ids in a word of each selector.
IDS = np.array([1, *(60 // BITS[1:])], dtype=np.int64)
#: The narrowest selector for ids of 0, 1, 2, ... 64 bits; beyond the last selector an id is an escape.
NARROWEST = (np.searchsorted(BITS[1:], np.arange(65)) + 1).astype(np.uint8)
PAYLOAD = np.uint64((1 << 60) - 1)
SELECTOR = np.uint64(60)
#: Words between two block offsets.
BLOCK_WORDS = 1024
#: Ids that a task packs at once.
PACK_IDS = 1 << 18
SIZES = np.dtype([("words", "<u8"), ("ids", "<u8"), ("escapes", "<u8"), ("documents", "<u8")])


def pack_words(ids: np.ndarray, escaped: int = 0, last: bool = True) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids (unsigned 64-bit) as words, the escapes among them, and how many ids that took.

    Unless this is the ``last`` part, ids that may share a word with later ones
    are left over. ``escaped`` escapes were written before.
    """
    total = len(ids)
    # The narrowest selector that holds each id, and the widest of those over the next 2, 3, 4, ... ids.
    narrowest = np.zeros(total + int(IDS.max()), dtype=np.uint8)
    narrowest[:total] = NARROWEST[np.frexp(ids.astype(np.float64))[1]]
    widest = {1: narrowest}
    choice = np.zeros(total, dtype=np.uint8)
    for selector in range(len(BITS) - 1, 0, -1):
        count = int(IDS[selector])
        if count > 1:
            half = min(known for known in widest if 2 * known >= count)
            widest[count] = np.maximum(widest[half][: len(narrowest) - count], widest[half][count - half : len(narrowest) - half])
        np.copyto(choice, selector, where=widest[count][:total] <= selector)
    steps, starts, at = IDS[choice].tolist(), [], 0
    stop = total if last else total - int(IDS.max()) + 1
    while at < stop:
        starts.append(at)
        at += steps[at]
    start = np.array(starts, dtype=np.int64)
    chosen = choice[start]
    words = chosen.astype(np.uint64) << SELECTOR
    padded = np.concatenate([ids, np.zeros(int(IDS.max()), dtype=np.uint64)])
    for selector in np.unique(chosen).tolist():
        rows = np.flatnonzero(chosen == selector)
        if selector:
            first, packed = start[rows], words[rows]
            for place in range(int(IDS[selector])):
                packed |= padded[first + place] << (np.uint64(place) * BITS[selector])
            words[rows] = packed
        else:
            words[rows] |= np.arange(escaped, escaped + len(rows), dtype=np.uint64)
            escapes = ids[start[rows]]
    return words, escapes if (chosen == 0).any() else ids[:0], min(at, total)


def unpack_words(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """All ids of consecutive words; the last word of a shard ends in zeros that were not written."""
    selectors = (words >> SELECTOR).astype(np.int64)
    counts = IDS[selectors]
    start = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), dtype=np.uint64)
    for selector in np.unique(selectors).tolist():
        rows = np.flatnonzero(selectors == selector)
        payload = words[rows] & PAYLOAD
        if selector:
            places = np.arange(IDS[selector])
            mask = (np.uint64(1) << BITS[selector]) - np.uint64(1)
            ids[start[rows, None] + places] = (payload[:, None] >> (places.astype(np.uint64) * BITS[selector])) & mask
        else:
            ids[start[rows]] = escapes[payload.astype(np.int64)]
    return ids


class ShardWriter:
    """Writes one shard, document by document."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.waiting: list[np.ndarray] = []
        self.waiting_ids = self.words = self.ids = 0
        self.escapes: list[np.ndarray] = []
        self.escaped = 0
        self.offsets: list[np.ndarray] = []

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= PACK_IDS:
            self._pack(last=False)

    def _pack(self, last: bool) -> None:
        ids = np.concatenate([np.zeros(0, np.uint64), *self.waiting]).astype(np.uint64, copy=False)
        words, escapes, taken = pack_words(ids, self.escaped, last)
        # Ids before each word that begins a block.
        counts = IDS[(words >> SELECTOR).astype(np.int64)]
        before = self.ids + np.cumsum(counts) - counts
        self.offsets.append(before[(-self.words) % BLOCK_WORDS :: BLOCK_WORDS])
        self.file.write(words.astype("<u8").tobytes())
        self.words += len(words)
        self.ids += taken
        self.escapes.append(escapes)
        self.escaped += len(escapes)
        self.waiting, self.waiting_ids = [ids[taken:]], len(ids) - taken

    def close(self, documents: pa.Table) -> int:
        """Finish the shard; ``documents`` lists what it holds, in order. Returns the number of ids."""
        self._pack(last=True)
        table = pa.BufferOutputStream()
        with pa.ipc.new_stream(table, documents.schema) as stream:
            stream.write_table(documents)
        table = table.getvalue()
        self.file.write(np.concatenate(self.offsets).astype("<u8").tobytes())
        self.file.write(np.concatenate(self.escapes).astype("<u8").tobytes())
        self.file.write(table)
        self.file.write(np.array([(self.words, self.ids, self.escaped, len(table))], SIZES).tobytes())
        return self.ids


class ShardReader:
    """Reads ids of one shard from any position."""

    def __init__(self, file):
        self.file = file
        end = file.size() - SIZES.itemsize
        sizes = np.frombuffer(file.read_at(SIZES.itemsize, end), SIZES)[0]
        self.words, self.ids = int(sizes["words"]), int(sizes["ids"])
        blocks = -(-self.words // BLOCK_WORDS)
        at = 8 * self.words
        self.offsets = np.frombuffer(file.read_at(8 * blocks, at), "<u8").astype(np.int64)
        at += 8 * blocks
        self.escapes = np.frombuffer(file.read_at(8 * int(sizes["escapes"]), at), "<u8")
        self.documents = pa.ipc.open_stream(file.read_at(int(sizes["documents"]), end - int(sizes["documents"]))).read_all()

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the shard."""
        if not count:
            return np.zeros(0, np.uint64)
        first = int(np.searchsorted(self.offsets, start, side="right")) - 1
        stop = int(np.searchsorted(self.offsets, start + count, side="left"))
        size = min(stop * BLOCK_WORDS, self.words) - first * BLOCK_WORDS
        words = np.frombuffer(self.file.read_at(8 * size, 8 * BLOCK_WORDS * first), "<u8")
        skipped = start - int(self.offsets[first])
        return unpack_words(words, self.escapes)[skipped : skipped + count]


def range_ends(keys: DataFrame, parts: int) -> list[tuple[bool, Any, int]]:
    """The last key of each of ``parts`` ranges that hold about equally many (``doc_id``, ``order``) keys; null ids come first."""
    key = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "order")
    dealt = keys.repartitionByRange(parts, "doc_id", "order").withColumn("part", F.spark_partition_id())
    lasts = dealt.groupBy("part").agg(F.max(key).alias("last")).collect()
    # Keys after the last range's end are impossible, so that end isn't needed.
    return sorted(tuple(row["last"]) for row in lasts)[:-1]


def write_shards(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, close it with ``end_id``, and write all ids to ``folder`` in ascending order of ``doc_id``.

    Returns one row per shard: ``position`` (their order), ``shard`` (file
    name), ``start`` (ids in the shards before it) and ``ids``.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    shared = shared_tokenizer(spark, tokenizer_path)
    # The hash spreads rows that share one id, and orders them.
    source = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text")).withColumn("order", F.xxhash64("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    parts = max(source.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = spark.sparkContext.broadcast(range_ends(source.select("doc_id", "order"), parts))
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            ids, orders = batch.column("doc_id"), batch.column("order")
            keys = zip(ids.is_valid().to_pylist(), ids.to_pylist(), orders.to_pylist())
            places = [bisect_left(bounds.value, key) for key in keys]
            counts, narrow = [], []
            for known in encoder.encode(batch.column("text")):
                wide = np.frombuffer(known + end, "<u4")
                counts.append(len(wide))
                # Two bytes an id where they suffice.
                narrow.append((wide.astype("<u2") if wide.max() < 1 << 16 else wide).tobytes())
            columns = [pa.array(places, pa.int32()), ids, orders, pa.array(counts, pa.int64()), pa.array(narrow, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "order", "tokens", "ids"])

    # Texts are encoded where they are read, so that only ids are shuffled and sorted.
    encoded = source.mapInArrow(encode, f"part int, doc_id {id_type}, order long, tokens long, ids binary")
    ordered = encoded.repartitionById(parts, "part").sortWithinPartitions("doc_id", "order")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        task = TaskContext.get()
        writer, held = None, []
        for batch in batches:
            if writer is None:
                system, base = open_folder(folder)
                system.create_dir(base, recursive=True)
                name = f"ids-{task.partitionId():06d}-{task.taskAttemptId():08d}.s8b"
                writer = ShardWriter(system.open_output_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20))
            for ids, count in zip(batch.column("ids"), batch.column("tokens").to_pylist()):
                data = ids.as_buffer()
                writer.add(np.frombuffer(data, f"<u{data.size // count}").astype(np.uint64))
            held.append(pa.record_batch({"doc_id": batch.column("doc_id"), "tokens": batch.column("tokens")}))
        if writer is not None:
            total = writer.close(pa.Table.from_batches(held))
            writer.file.close()
            yield pa.record_batch({"position": pa.array([task.partitionId()], pa.int32()), "shard": [name], "ids": pa.array([total], pa.int64())})

    shards = ordered.mapInArrow(write, "position int, shard string, ids long").checkpoint()
    # One row per file.
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("position", "shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"), "ids")


def shard_documents(shard: ShardReader, before: int = 0) -> Iterator[pa.RecordBatch]:
    """Documents of one shard that has ``before`` ids ahead of it, about ``PACK_IDS`` ids at a time."""
    ends = np.cumsum(shard.documents["tokens"].to_numpy())
    first, at = 0, 0
    while first < len(ends):
        # One document at least.
        stop = max(first + 1, int(np.searchsorted(ends, at + PACK_IDS, side="right")))
        cuts = np.concatenate([[at], ends[first:stop]]) - at
        # The column lies over the ids themselves. Arrow never frees what it converts from a memoryview.
        places, data = (4 * cuts).astype(np.int32), shard.read(at, int(cuts[-1])).astype("<u4")
        yield pa.record_batch({
            "doc_id": shard.documents["doc_id"].slice(first, stop - first).combine_chunks(),
            "start": pa.array(before + at + cuts[:-1]),
            "ids": pa.Array.from_buffers(pa.binary(), stop - first, [None, pa.py_buffer(places), pa.py_buffer(data)]),
        })
        first, at = stop, int(ends[stop - 1])


def read_shards(shards: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Documents of written shards: ``doc_id``, ``start`` (ids before it in all shards) and ``ids``
    (binary, little-endian unsigned 32-bit)."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for name, before in zip(batch.column("shard").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_file(f"{base}/{name}") as file:
                    yield from shard_documents(ShardReader(file), before)

    files = max(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return shards.repartition(files, "shard").mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def document_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents of the folder as shards and list what the shards then hold.

    Columns: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.
    """
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    folder = run_folder(spark, "token-shards")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = read_shards(write_shards(documents, folder, default_tokenizer()), folder, id_type)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
