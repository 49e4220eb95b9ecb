"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import hard_negatives
from stockroom.llm.hard_negatives import SplitTree, mine_hard_negatives


def direct_search(rows, anchors, positives=5, negatives=10):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    found = []
    for at in np.flatnonzero([i in anchors for i in ids]):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for one in [k for k in order if labels[k] == labels[at] and ids[k] != ids[at]][:positives]:
            near = [k for k in order if labels[k] != labels[at] and 30 * scores[one] <= 100 * scores[k] <= 90 * scores[one]]
            found += [(ids[at], ids[one], rank, ids[k], scores[one], scores[k]) for rank, k in enumerate(near[:negatives], 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("leaf_rows,blocks", [(4096, 8192), (40, 64)])
def test_results_equal_scores_of_all_pairs(spark, monkeypatch, leaf_rows, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks)
    monkeypatch.setattr(hard_negatives, "SEARCH_BLOCK", blocks // 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 900)] * rng.uniform(0.5, 1.5, (900, 1)) + rng.normal(scale=0.2, size=(900, 8))
    vectors[300:600] = vectors[0]  # a third of all rows are equal
    rows = [(k, v.tolist(), int(rng.integers(0, 4))) for k, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [float("nan")] * 8, 1), (2030, [None] * 8, 1), (2040, [float("inf")] * 8, 1)]
    frame = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, leaf string, score int")
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, sample=300, leaf_rows=leaf_rows)
    assert sorted(tuple(r) for r in found.collect()) == direct_search(rows, set(range(0, 900, 10)))


def test_few_rows_short_vectors_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.5, 0.5], 2), (3, [], 2), (4, [-1.0, 0.0], 3)]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int")
    full = [(i, (v + [0.0, 0.0])[:2], label) for i, v, label in rows]
    assert sorted(tuple(r) for r in mine_hard_negatives(frame, F.lit(True)).collect()) == direct_search(full, range(5))
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0


def test_leaves_that_are_left_out_hold_no_match():
    rng = np.random.default_rng(3)
    centres = 4 * rng.normal(size=(30, 5))
    vectors = centres[rng.integers(0, 30, 3000)] + rng.normal(scale=0.1, size=(3000, 5))
    radius = float(np.sqrt((vectors**2).sum(axis=1).max()))
    tree = SplitTree(vectors[:600], radius, leaf_size=20)
    leaf, ranges = tree.place(vectors)
    tree.set_ranges((*key, point, low, high) for key, ends in ranges.items() for point, (low, high) in enumerate(zip(*ends)))
    queries = vectors[:50]
    scores = queries @ vectors.T
    low = np.sort(scores, axis=1)[:, [-20]]
    visited = {(int(m), at) for at, members in tree.visit(queries, low, low + 3.0) for m in members}
    needed = {(int(q), int(leaf[k])) for q, k in zip(*np.nonzero((scores >= low) & (scores <= low + 3.0)))}
    assert needed <= visited and len(visited) < 0.3 * 50 * tree.leaves
