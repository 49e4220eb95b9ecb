"""Near-duplicate texts: a set-similarity join along chosen paths.

Texts are sets of word shingles, and each set carries a row of minimum hashes:
values that two sets share as often as their Jaccard similarity says. A run
picks a few of these positions at random and splits the sets into buckets by
their values there. Buckets that are still large are split again on other
positions, unless their members are alike anyway, and small buckets are
compared in full with the exact sets. One run finds a similar pair with a known
probability, so the number of runs follows from the recall wanted.

Equal sets are compared once and counted as often as they occur. A pair that
meets in several buckets counts in the first of them, and buckets with the same
members are compared once. Large buckets of alike texts are compared in blocks
spread over tasks. Only sums and one link per member leave a comparison.

Defined cases: words are runs of letters and digits in lower case, with their
combining marks; in scripts without spaces between words, every character is a
word. A text with fewer words than a shingle is one shingle of all its words.
Null texts and texts without words match nothing. Rows that repeat an id stay
separate rows.
"""

from __future__ import annotations

import hashlib
import math
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.blocks import across, block_pairs, nearest_roots
from stockroom.llm.bloom import cell_bitmaps, filter_bits, key_cells, maybe_in
from stockroom.llm.workers import free_worker, prepare_workers
from stockroom.operators.graph import link_components
from stockroom.session import ensure_checkpoint_dir

#: Minimum hashes per set.
POSITIONS = 64
#: Buckets up to this size are compared in full; larger ones are cut into blocks of it.
SMALL_BUCKET = 256
#: How often a large bucket is split before it is compared in blocks.
MOST_SPLITS = 2
#: A bucket whose members share this part of their hashes is not split further.
ALIKE = 0.5
TEXT_BLOCK = 1 << 20
#: Items of all sets together that are compared at once.
RANGE_ITEMS = 1 << 19
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Code points of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Tai, Javanese, Japanese and Chinese.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
    (0x3005, 0x3007), (0x3040, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)
#: Kinds of characters: part of a word, or a word by itself. All others have 0.
PART, WHOLE = 1, 2


@cache
def character_kinds() -> np.ndarray:
    """Kind of every code point. Variation selectors only change how a character looks and belong to no word."""
    kinds = np.array([chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)], dtype=np.uint8)
    kinds[0xFE00:0xFE10] = kinds[0xE0100:0xE01F0] = 0
    for first, last in UNSPACED:
        kinds[first : last + 1] *= WHOLE
    return kinds


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of every word of a text, read in blocks that end between words."""
    text, kinds = text.lower(), character_kinds()
    found, start = [], 0
    while start < len(text):
        end = min(start + TEXT_BLOCK, len(text))
        while end < len(text) and kinds[ord(text[end - 1])] == kinds[ord(text[end])] == PART:
            end += 1
        points = np.frombuffer(text[start:end].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kind = kinds[points]
        inside, part = kind > 0, kind == PART
        first = np.flatnonzero(inside & ~(part & np.r_[False, part[:-1]]))
        if len(first):
            kept = np.flatnonzero(inside)
            lengths = np.add.reduceat(inside.astype(np.int64), first)
            begins = np.r_[0, np.cumsum(lengths)[:-1]]
            place = np.arange(len(kept)) - np.repeat(begins, lengths)
            terms = (points[kept].astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(int(lengths.max()), FACTOR))[place]
            mixed = np.add.reduceat(terms, begins)
            found.append((mixed ^ (mixed >> np.uint64(29))) * FACTOR)
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 32-bit hashes of all runs of ``words`` words."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return np.zeros(0, dtype=np.uint32)
    size = min(words, len(hashes))
    mixed = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * FACTOR + hashes[k : k + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * FACTOR
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def minimum_hashes(items: np.ndarray, seed: int) -> np.ndarray:
    """For each position, the smallest value of the set under that position's hash function."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(1, 2**63, POSITIONS, dtype=np.uint64) | np.uint64(1)
    shifts = rng.integers(0, 2**63, POSITIONS, dtype=np.uint64)
    least = np.full(POSITIONS, 2**32 - 1, dtype=np.uint64)
    for start in range(0, len(items), 4096):
        part = items[start : start + 4096].astype(np.uint64)
        np.minimum(least, ((factors[:, None] * part + shifts[:, None]) >> np.uint64(32)).min(axis=1), out=least)
    return least.astype(np.uint32).view(np.int32)


def shingle_sets(documents: DataFrame, words: int, seed: int, doc_id: str, text: str) -> DataFrame:
    """One row per document: its set, the set's digest (null if empty), and its minimum hashes."""
    prepare_workers(documents.sparkSession)
    source = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    names = ["doc_id", "digest", "items", "hashes"]
    kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32())]

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                items = shingles(value.as_py(), words)
                data = items.astype("<u4").tobytes()
                digest = hashlib.blake2b(data, digest_size=16).digest() if data else None
                rows.append((digest, data, minimum_hashes(items, seed) if data else None))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(build, f"doc_id {id_type}, digest binary, items binary, hashes array<int>")


def run_positions(similarity: float, recall: float, seed: int) -> list[int]:
    """Positions that the runs split on first: as many as pairs at the given similarity need for the recall.

    Such a pair must agree on a run's first position and then in up to
    ``MOST_SPLITS`` splits, as in :func:`_split`. All runs use the same hashes,
    so the chance of a miss is averaged over how many of them the pair shares.
    """
    again = min(1 / similarity - 1, 1)
    shared = np.arange(POSITIONS + 1) / POSITIONS
    found = shared * (shared + (1 - shared) * again * shared) ** MOST_SPLITS
    likely = np.array([math.comb(POSITIONS, k) * similarity**k * (1 - similarity) ** (POSITIONS - k) for k in range(POSITIONS + 1)])
    runs = next((n for n in range(1, POSITIONS) if likely @ (1 - found) ** n <= 1 - recall), POSITIONS)
    return np.random.default_rng(seed).permutation(POSITIONS)[:runs].tolist()


def _split(bucket: Column, hashes: Column, similarity: float) -> Column:
    """Child buckets of a set in a bucket: positions follow from the bucket, so all its members use the same."""
    choice = lambda k: F.pmod(F.xxhash64(bucket, F.lit(k)), F.lit(POSITIONS)).cast("int")
    child = lambda k: F.struct(choice(k).alias("position"), F.xxhash64(bucket, choice(k), F.element_at(hashes, choice(k) + 1)).alias("child"))
    again = F.pmod(F.xxhash64(bucket, F.lit(3)), F.lit(1000)) < int(1000 * (1 / similarity - 1))
    return F.when(again & (choice(1) != choice(2)), F.array(child(1), child(2))).otherwise(F.array(child(1)))


def candidate_buckets(sets: DataFrame, similarity: float, recall: float, seed: int) -> DataFrame:
    """(``class``, ``bucket``) rows of all buckets to compare, from (``class``, ``hashes``) rows."""
    first = F.array(*[F.xxhash64(F.lit(p), F.element_at("hashes", p + 1)) for p in run_positions(similarity, recall, seed)])
    rows = sets.select("class", F.explode(first).alias("bucket"))
    ready = []
    for depth in range(MOST_SPLITS + 1):
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rows = rows.join(sizes, "bucket").checkpoint()
        if depth == MOST_SPLITS:
            ready.append(rows.select("class", "bucket"))
            break
        ready.append(rows.where(F.col("size") <= SMALL_BUCKET).select("class", "bucket"))
        large = rows.where(F.col("size") > SMALL_BUCKET)
        if large.isEmpty():
            break
        split = large.join(sets, "class").select("class", "bucket", "size", F.explode(_split(F.col("bucket"), F.col("hashes"), similarity)).alias("to"))
        split = split.select("class", "bucket", "size", "to.*").checkpoint()
        counts = split.groupBy("bucket", "size", "position", "child").agg(F.count(F.lit(1)).alias("part"))
        shared = F.sum(F.col("part").cast("double") * F.col("part")) / F.first(F.col("size").cast("double") * F.col("size"))
        alike = counts.groupBy("bucket", "position").agg(shared.alias("shared")).groupBy("bucket").agg(F.max("shared").alias("shared"))
        alike = alike.where(F.col("shared") >= ALIKE).select("bucket")
        ready.append(large.join(alike, "bucket", "left_semi").select("class", "bucket"))
        rows = split.join(alike, "bucket", "left_anti").select("class", F.col("child").alias("bucket"))
    found = ready[0]
    for more in ready[1:]:
        found = found.union(more)
    found = found.distinct()
    same = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("class")).alias("members"), F.bit_xor(F.xxhash64("class", F.lit(1))).alias("also"))
    once = same.groupBy("size", "members", "also").agg(F.min("bucket").alias("bucket")).select("bucket")
    return found.join(once, "bucket").select("class", "bucket")


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common items of every two sorted sets, counted for one range of items after the other."""
    ranges = -(-sum(map(len, sets)) // RANGE_ITEMS)
    if ranges <= 1:
        return _range_intersections(sets)
    every = np.sort(np.concatenate([items[::64] for items in sets]))
    ends = every[np.linspace(0, len(every), ranges, endpoint=False, dtype=np.int64)[1:]]
    cuts = [np.concatenate([[0], np.searchsorted(items, ends), [len(items)]]) for items in sets]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for k in range(ranges):
        common += _range_intersections([items[cut[k] : cut[k + 1]] for items, cut in zip(sets, cuts)])
    return common


def _range_intersections(sets: list[np.ndarray]) -> np.ndarray:
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    times = np.bincount(column, minlength=len(values))
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(1, (1 << 21) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(column[b - 1]) - start + 1)), dtype=np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return common


def _compare(similarity: float):
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets = [np.frombuffer(data, "<u4") for data in group["items"].to_pylist()]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        common = intersections(sets)
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        linked = across(linked, group["block"].to_numpy())
        if linked.any():  # a pair counts in the first bucket that both are in
            bucket = group["bucket"][0].as_py()
            earlier = [np.array(sorted(b for b in buckets if b < bucket), dtype=np.int64) for buckets in group["buckets"].to_pylist()]
            if any(map(len, earlier)):
                linked &= intersections(earlier) == 0
        names, found = group["class"].to_numpy(), linked.any(axis=1)
        links = linked @ group["copies"].to_numpy()
        return pa.table({"class": names[found], "links": links[found], "neighbour": names[nearest_roots(linked)][found]})

    return compare


def near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    seed: int = 11,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Links and groups of texts whose shingle sets have at least the given Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``class_id`` (smallest id that
    links reach), ``n_links`` (other rows at ``similarity`` or above) and
    ``kept``, true for exactly one row of each group: one with that id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = shingle_sets(documents, words, seed, doc_id, text).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    classes = (
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("digest", "first", "copies", F.col("first.row").alias("class"))
        .checkpoint()
    )
    sets = rows.select(F.col("row").alias("class"), "hashes", "items").join(classes.select("class", "copies"), "class")
    buckets = candidate_buckets(sets.select("class", "hashes"), similarity, recall, seed).checkpoint()
    content = sets.select("class", "items", "copies").join(
        buckets.groupBy("class").agg(F.collect_set("bucket").alias("buckets")), "class"
    )
    compared = (
        block_pairs(buckets, ["bucket"], "class", SMALL_BUCKET)
        .join(content, "class")
        .groupBy("bucket", "low", "high")
        .applyInArrow(_compare(similarity), "class long, links long, neighbour long")
        .checkpoint()
    )
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    groups = link_components(compared, "class", "neighbour")
    placed = classes.join(links, "class", "left").join(groups, classes["class"] == groups["node"], "left")
    placed = placed.withColumn("component", F.coalesce("component", classes["class"])).drop("node").checkpoint()
    lowest = placed.groupBy("component").agg(F.min("first").alias("stays"))
    found = placed.join(lowest, "component").select("digest", "stays", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return rows.select("doc_id", "digest", "row").join(found, "digest", "left").select(
        "doc_id",
        F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("row") == F.col("stays.row"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents with one of each group of near-duplicates, with all their columns.

    Rows that repeat both id and text are the same document here and stay or
    go together; exact deduplication is what separates them. A Bloom filter of
    the documents that go lets most others pass without a shuffle.
    """
    key = F.struct(documents[doc_id].alias("id"), F.xxhash64(documents[text]).alias("content"))
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), key.alias("key"), documents[text].alias("text"))
    found = near_duplicates(packed, doc_id="key", text="text", **settings)
    gone = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept")).select(F.col("doc_id").alias("gone")).checkpoint()
    bits = filter_bits(gone.count())
    cells = gone.select(F.explode(F.array(*key_cells(F.col("gone"), bits))).alias("cell")).distinct()
    tested = maybe_in(packed.select("document", "key"), "key", cell_bitmaps(cells), bits, "maybe_gone")
    compared = tested.where("maybe_gone").join(gone, F.col("key").eqNullSafe(F.col("gone")), "left_anti")
    return tested.where(~F.col("maybe_gone")).select("document").union(compared.select("document")).select("document.*")


def near_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of the folder."""
    return near_duplicates(spark.read.parquet(os.path.join(source_dir, "documents.parquet")))
