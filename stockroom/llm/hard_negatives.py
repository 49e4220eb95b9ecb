"""Hard negatives for training embedding models, searched in a tree of hyperplanes.

A node of the tree has several split points, and each vector belongs to the
nearest one, so the borders are hyperplanes. For every split point the node
keeps the least and greatest distance to the vectors below each of its
siblings. A search wants vectors whose score lies in a window, which is a ring
of distances around the query. A sibling is left out when the distances that
its vectors can have, seen from any split point, don't meet that ring. What is
left is searched exactly, leaf by leaf.

Scores are inner products. One more component gives all vectors the same
length, which makes a greater inner product the same as a smaller distance.
The split points come from a sample of at most ``sample`` rows; all rows are
placed in the tree and all count for its distances. The sample also gives each
search a first bound, since the best matches are at least as good as the best
ones of the sample. Large leaves are searched in blocks, so equal vectors don't
meet in one task.

Defined cases: rows with a null label or vector, or with a null or non-finite
component, take no part. A shorter vector counts as if zeros followed. Rows
that share an anchor's id are not among its own matches, and each of them is
an anchor of its own. Scores are exact below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.workers import prepare_workers
from stockroom.session import ensure_checkpoint_dir

#: Split points of a node, and rows that a leaf should hold.
FAN_OUT = 16
LEAF_ROWS = 4096
#: Rows and searches that one task compares at once.
ROW_BLOCK = 8192
SEARCH_BLOCK = 2048


def matrix(column, dimensions: int) -> np.ndarray:
    """A column of arrays as a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(sizes), dimensions))
    found[np.arange(dimensions) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


@dataclass
class SplitNode:
    """Split points and, for each of them, a child: another node or, as ``~leaf``, a leaf."""

    points: np.ndarray
    children: list[int]
    least: np.ndarray | None = None  # distances from split point (row) to the vectors of a child (column)
    most: np.ndarray | None = None


class SplitTree:
    """A tree over vectors of equal length ``radius``; see the module's text."""

    def __init__(self, sample: np.ndarray, radius: float, leaf_size: int, fan_out: int = FAN_OUT, seed: int = 11):
        self.radius, self.leaf_size, self.fan_out = radius, leaf_size, fan_out
        self.rng = np.random.default_rng(seed)
        self.nodes: list[SplitNode] = []
        self.leaves = 0
        self.root = self._grow(self.lift(sample))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that gives all of them the length ``radius``."""
        rest = np.maximum(self.radius**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def _grow(self, rows: np.ndarray) -> int:
        points = self._far_apart(rows) if len(rows) > self.leaf_size else rows[:0]
        if len(points) < 2:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = SplitNode(points, [])
        self.nodes.append(node)
        number = len(self.nodes) - 1
        nearest = np.argmax(rows @ points.T, axis=1)
        node.children = [self._grow(rows[nearest == k]) for k in range(len(points))]
        return number

    def _far_apart(self, rows: np.ndarray) -> np.ndarray:
        """Distinct rows, each far from those chosen before it."""
        rows = rows[self.rng.permutation(len(rows))[: 4 * self.fan_out]]
        chosen, nearest = [0], self._distances(rows, rows[:1])[:, 0]
        while len(chosen) < self.fan_out and nearest.max() > 1e-3 * self.radius:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, self._distances(rows, rows[chosen[-1:]])[:, 0])
        return rows[chosen]

    def _distances(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.radius**2 - 2 * (rows @ points.T), 0))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]]:
        """Leaf of each vector, and the range of distances from each split point to the vectors of (node, child)."""
        rows, ranges = self.lift(vectors), {}
        leaf = np.zeros(len(rows), dtype=np.int32)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            number, members = waiting.pop()
            if number < 0:
                leaf[members] = ~number
                continue
            node = self.nodes[number]
            distances = self._distances(rows[members], node.points)
            nearest = distances.argmin(axis=1)
            for child in np.unique(nearest).tolist():
                inside = nearest == child
                ranges[number, child] = distances[inside].min(axis=0), distances[inside].max(axis=0)
                waiting.append((node.children[child], members[inside]))
        return leaf, ranges

    def set_ranges(self, rows: Iterable[tuple[int, int, int, float, float]]) -> None:
        """Take in (node, child, split point, least, most) over all vectors; a child without rows is never visited."""
        for node in self.nodes:
            node.least = np.full((len(node.points), len(node.points)), np.inf)
            node.most = -node.least
        for node, child, point, least, most in rows:
            self.nodes[node].least[point, child], self.nodes[node].most[point, child] = least, most

    def visit(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that can hold a score from ``low`` to ``high`` (one column per window), with the vectors that search them."""
        squares = np.einsum("ij,ij->i", vectors, vectors)
        reach = (squares + self.radius**2)[:, None]
        slack = 1e-5 * (self.radius + np.sqrt(squares))[:, None]  # rounding of square roots near zero
        inner = np.sqrt(np.maximum(reach - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(reach - 2 * low, 0)) + slack
        wanted = low <= high
        waiting = [(self.root, np.flatnonzero(wanted.any(axis=1)))]
        while waiting:
            number, members = waiting.pop()
            if number < 0:
                if len(members):
                    yield ~number, members
                continue
            node = self.nodes[number]
            # Split points lie at full length, queries in the plane without the added component.
            seen = np.sqrt(np.maximum(reach[members] - 2 * (vectors[members] @ node.points[:, :-1].T), 0))
            for child, below in enumerate(node.children):
                possible = np.zeros(len(members), dtype=bool)
                for window in range(low.shape[1]):
                    near, far = inner[members, window, None], outer[members, window, None]
                    meets = (node.least[:, child] <= seen + far) & (node.most[:, child] >= np.maximum(seen - far, near - seen))
                    possible |= meets.all(axis=1) & wanted[members, window]
                if possible.any():
                    waiting.append((below, members[possible]))


def best_in_window(scores: np.ndarray, allowed: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Positions of the ``count`` greatest allowed scores from ``low`` to ``high``, ties by position."""
    found = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
    if len(found) > count:
        values = scores[found]
        found = found[values >= np.partition(values, -count)[-count]]
    return found[np.argsort(-scores[found], kind="stable")[:count]]


class NegativeMiner:
    """All usable rows of a table of embeddings, placed in a tree and ready for searches."""

    def __init__(self, embeddings: DataFrame, scale: float | None, sample: int, leaf_rows: int, vec_id: str, vector: str, label: str):
        self.spark = spark = embeddings.sparkSession
        ensure_checkpoint_dir(spark)
        prepare_workers(spark)
        values = embeddings[vector].cast("array<double>")
        rows = embeddings.select(embeddings[vec_id].alias("vec_id"), embeddings[label].alias("label"), values.alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        rows = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
        if scale is not None:
            rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        count, self.dimensions, greatest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.dimensions = dimensions = self.dimensions or 0
        drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
        self.drawn = drawn["vec_id"].to_numpy(), drawn["label"].to_numpy(), matrix(drawn["vector"], dimensions)
        tree = SplitTree(self.drawn[2], np.sqrt(greatest or 0.0), max(8, sample * leaf_rows // max(count, sample)))
        planted = spark.sparkContext.broadcast(tree)

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf, _ = planted.value.place(matrix(batch.column("vector"), dimensions))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, ranges = planted.value.place(matrix(batch.column("vector"), dimensions))
                found = [(*key, point, *pair) for key, ends in ranges.items() for point, pair in enumerate(zip(*ends))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "child", "point", "least", "most"])

        types = {f.name: f.dataType.simpleString() for f in rows.schema}
        self.rows = rows.mapInArrow(place, ", ".join(f"{n} {t}" for n, t in types.items()) + ", leaf int").checkpoint()
        measured = self.rows.select("vector").mapInArrow(measure, "node long, child long, point long, least double, most double")
        # One row per split point and sibling: the tree's size, whatever the number of vectors.
        tree.set_ranges(measured.groupBy("node", "child", "point").agg(F.min("least"), F.max("most")).collect())
        self.tree = spark.sparkContext.broadcast(tree)
        self.sizes = self.rows.groupBy("leaf").agg(F.count("*").alias("rows"))

    def search(self, searches: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The ``count`` best rows in each window of each search.

        ``searches`` has ``search`` (a number), ``vec_id``, ``label``, ``vector``
        and the arrays ``low`` and ``high``. Rows have the search's own label or,
        without ``same_label``, another one. Returns ``search``, ``window``,
        ``vec_id``, ``score`` and ``rank``.
        """
        tree, dimensions = self.tree, self.dimensions
        drawn = self.spark.sparkContext.broadcast(self.drawn)
        names = ["search", "vec_id", "label", "vector", "low", "high"]

        def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, labels, vectors = drawn.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                queries = matrix(batch.column("vector"), dimensions)
                windows = batch.column("low").value_lengths().to_numpy().max()
                low = matrix(batch.column("low"), windows)
                high = matrix(batch.column("high"), windows)
                none = np.arange(windows) >= batch.column("low").value_lengths().to_numpy()[:, None]
                low[none], high[none] = np.inf, -np.inf
                own, mine = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                for row, scores in enumerate(queries @ vectors.T):
                    allowed = ((labels == mine[row]) == same_label) & (ids != own[row])
                    for window in range(windows):
                        best = best_in_window(scores, allowed, low[row, window], high[row, window], count)
                        if len(best) == count:
                            low[row, window] = scores[best[-1]]
                # A window that ends before it begins stays as it is and finds nothing.
                bounds = [pa.array(list(ends), pa.list_(pa.float64())) for ends in (low, high)]
                bounded = pa.RecordBatch.from_arrays([*[batch.column(n) for n in names[:4]], *bounds], names)
                for leaf, members in tree.value.visit(queries, low, high):
                    part = bounded.take(pa.array(members))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(members), leaf, np.int32))], [*names, "leaf"])

        types = {f.name: f.dataType.simpleString() for f in searches.schema}
        schema = ", ".join(f"{n} {types[n]}" for n in names) + ", leaf int"
        visits = searches.select(*names).mapInArrow(visit, schema).checkpoint()
        # One row per leaf: how many blocks its rows and its searches make.
        blocks = self.sizes.join(visits.groupBy("leaf").agg(F.count("*").alias("visits")), "leaf").select(
            "leaf", F.ceil(F.col("rows") / ROW_BLOCK).alias("row_blocks"), F.ceil(F.col("visits") / SEARCH_BLOCK).alias("search_blocks")
        )

        def block(frame: DataFrame, key: str, own: str, other: str) -> DataFrame:
            frame = frame.join(blocks, "leaf").withColumn(own, F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.col(f"{own}s")))
            return frame.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop(f"{own}s", f"{other}s")

        keys = ["leaf", "row_block", "search_block"]
        id_type = types["vec_id"]

        def compare(key: tuple, asked: pa.Table, rows: pa.Table) -> pa.Table:
            found = []
            if asked.num_rows and rows.num_rows:
                rows = rows.sort_by("vec_id")
                ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                scores = matrix(asked["vector"], dimensions) @ matrix(rows["vector"], dimensions).T
                wanted = zip(*(asked[n].to_pylist() for n in ("search", "vec_id", "label", "low", "high")))
                for row, (search, own, label, low, high) in enumerate(wanted):
                    allowed = ((labels == label) == same_label) & (ids != own)
                    for window, ends in enumerate(zip(low, high)):
                        best = best_in_window(scores[row], allowed, *ends, count)
                        found += [(search, window, ids[k], int(scores[row, k])) for k in best]
            kinds = [pa.int64(), pa.int32(), rows.schema.field("vec_id").type, pa.int64()]
            columns = zip(*found) if found else [[]] * 4
            return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["search", "window", "vec_id", "score"])

        left = block(visits, "search", "search_block", "row_block").groupBy(*keys)
        right = block(self.rows, "vec_id", "row_block", "search_block").groupBy(*keys)
        found = left.cogroup(right).applyInArrow(compare, f"search long, window int, vec_id {id_type}, score long")
        order = Window.partitionBy("search", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float | None = 256,
    sample: int = 4096,
    leaf_rows: int = LEAF_ROWS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best ``positives``, rows of other labels that score almost as high.

    ``is_anchor`` is a condition on ``vec_id``, ``label`` and ``vector``. Scores
    are inner products of the components times ``scale``, rounded down. A
    negative scores from ``least_percent`` to ``most_percent`` of the
    positive's score; the best ``negatives`` of these are returned, ties by
    smaller id, as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    miner = NegativeMiner(embeddings, scale, sample, leaf_rows, vec_id, vector, label)
    anchors = miner.rows.where(is_anchor).select(F.monotonically_increasing_id().alias("search"), "vec_id", "label", "vector").checkpoint()
    anywhere = anchors.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    near = miner.search(anywhere, positives, same_label=True).select("search", "rank", "vec_id", "score")
    ends = F.struct(
        "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(F.col("score") * least_percent / 100).cast("double").alias("low"),
        F.floor(F.col("score") * most_percent / 100).cast("double").alias("high"),
    )
    wanted = near.groupBy("search").agg(F.sort_array(F.collect_list(ends)).alias("positives")).join(anchors, "search").checkpoint()
    searches = wanted.withColumns({"low": F.col("positives.low"), "high": F.col("positives.high")})
    found = miner.search(searches, negatives, same_label=False).withColumnRenamed("vec_id", "negative_id")
    known = wanted.select("search", F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("window", "positive"))
    return found.join(known, ["search", "window"]).select(
        "anchor_id", "positive.positive_id", "rank", "negative_id", "positive.positive_score", F.col("score").alias("negative_score")
    )
