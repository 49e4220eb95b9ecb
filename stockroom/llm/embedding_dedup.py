"""Near-duplicate embeddings: sign hashing, exact verification, connected components.

Each table of hashes cuts the space with a few random hyperplanes; vectors on
the same sides share a bucket, and only they are compared, by exact cosine in
double precision. How many hyperplanes a table has follows from the number of
vectors, and how many tables there are follows from the recall wanted at the
threshold. Equal vectors are compared once and counted as often as they occur.

Defined cases: only vectors with the same, non-null label and the same number
of components are compared. Vectors that are null, empty, zero, or hold a null
or non-finite component link with nothing. Rows that repeat an id stay
separate rows.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.blocks import across, block_pairs, nearest_roots
from stockroom.llm.workers import prepare_workers
from stockroom.operators.graph import link_components
from stockroom.session import ensure_checkpoint_dir

#: Vectors a bucket should hold on average, and the most that one block compares at once.
BUCKET_SIZE = 128
BLOCK_SIZE = 1024


def table_layout(vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """(hyperplanes in a table, number of tables) for a count of vectors to tell apart."""
    planes = max(4, min(24, round(math.log2(max(vectors, 1) / BUCKET_SIZE)) if vectors > BUCKET_SIZE else 4))
    same_sides = (1 - math.acos(similarity) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - same_sides))


def side_hashes(vectors: np.ndarray, planes: int, tables: int, seed: int) -> np.ndarray:
    """Bucket of every vector in every table, as (vectors, tables) integers."""
    normals = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals >= 0).reshape(len(vectors), tables, planes)
    return (sides << np.arange(planes)).sum(axis=2).astype(np.int32)


def _hash_vectors(classes: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            buckets: list = [None] * len(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                matrix = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                for row, found in zip(rows, side_hashes(matrix, planes, tables, seed)):
                    buckets[row] = found
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(buckets, pa.list_(pa.int32()))], ["class", "buckets"])

    return classes.select("class", "vector").mapInArrow(hashed, "class long, buckets array<int>")


def _compare(similarity: float):
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        vectors = np.array(group["vector"].to_pylist(), dtype=np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = across(vectors @ vectors.T >= similarity, group["block"].to_numpy())
        table = group["table"][0].as_py()
        if table and linked.any():  # a pair counts in the first table that puts it together
            buckets = np.array(group["buckets"].to_pylist(), dtype=np.int32)[:, :table]
            for row in np.flatnonzero(linked.any(axis=1)):
                others = np.flatnonzero(linked[row])
                linked[row, others] = ~(buckets[others] == buckets[row]).any(axis=1)
        names = group["class"].to_numpy()
        found = linked.any(axis=1)
        links = linked @ group["copies"].to_numpy()
        return pa.table({"class": names[found], "links": links[found], "neighbour": names[nearest_roots(linked)][found]})

    return compare


def near_vectors(
    embeddings: DataFrame,
    similarity: float = 0.93,
    recall: float = 0.995,
    seed: int = 7,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Links and groups of near-equal vectors.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows at
    ``similarity`` or above), ``component_id`` (smallest id reachable over
    links) and ``kept`` (the row has that id).
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_workers(spark)
    rows = embeddings.select(
        embeddings[vec_id].alias("vec_id"), embeddings[label].alias("label"), embeddings[vector].cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    comparable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("comparable", comparable)
    classes = (
        rows.where("comparable")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
        .withColumn("class", F.monotonically_increasing_id())
        .checkpoint()
    )
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = table_layout(most, similarity, recall)
    buckets = _hash_vectors(classes, planes, tables, seed).checkpoint()
    members = (
        buckets.select("class", F.posexplode("buckets").alias("table", "bucket"))
        .join(classes.select("class", "label", F.size("vector").alias("size")), "class")
    )
    pairs = block_pairs(members, ["label", "size", "table", "bucket"], "class", BLOCK_SIZE)
    compared = (
        pairs.join(buckets, "class")
        .join(classes.select("class", "vector", "copies"), "class")
        .groupBy("label", "size", "table", "bucket", "low", "high")
        .applyInArrow(_compare(similarity), "class long, links long, neighbour long")
        .checkpoint()
    )
    links = compared.groupBy("class").agg(F.sum("links").alias("links"))
    groups = link_components(compared, "class", "neighbour")
    placed = classes.join(links, "class", "left").join(groups, classes["class"] == groups["node"], "left")
    placed = placed.withColumn("component", F.coalesce("component", classes["class"])).drop("node").checkpoint()
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = placed.join(lowest, "component").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    same = F.col("comparable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of the folder."""
    return near_vectors(spark.read.parquet(os.path.join(source_dir, "embeddings.parquet")))
