"""Periodic runs against a direct search over all periods."""

import hashlib
import random

import numpy as np
import pytest

from stockroom.llm.periodic_runs import RunCatcher, collapse, find_runs, periodic_runs, run_summary


def direct_runs(words, least_length, least_repeats):
    found, size = set(), len(words)
    for period in range(1, size // least_repeats + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smallest = not any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(least_length, least_repeats * period) and smallest:
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(draw):
    words, letters = [], draw.randint(1, 3)
    for _ in range(draw.randint(0, 6)):
        root = [draw.randint(0, letters) for _ in range(draw.randint(1, 9))]
        words += (root * 7)[: draw.randint(1, 7 * len(root))]
    return words


@pytest.mark.parametrize("least_length,least_repeats", [(6, 4), (1, 3), (20, 5)])
def test_runs_equal_a_direct_search(least_length, least_repeats):
    draw = random.Random(least_length)
    for _ in range(300):
        texts = [made_up_words(draw) for _ in range(3)]
        expected = [direct_runs(words, least_length, least_repeats) for words in texts]
        assert list(find_runs(texts, least_length, least_repeats)) == expected
        # The same words in portions.
        catcher, words, at = RunCatcher(least_length, least_repeats), np.array(texts[0], dtype=np.int64), 0
        while at < len(words):
            step = draw.randint(1, 9)
            catcher.append(words[at : at + step])
            at += step
        starts, ends, periods = catcher.runs()
        assert list(zip(starts.tolist(), (ends - starts).tolist(), periods.tolist())) == expected[0]


def test_long_texts_of_one_word_and_of_one_long_period():
    assert next(find_runs([["a"] * 300_000])) == [(0, 300_000, 1)]
    assert next(find_runs([[*range(30_000)] * 4 + [0, 1]])) == [(0, 120_002, 30_000)]


def test_collapsed_texts_and_summary(spark):
    texts = [None, "", "a b  c a b c\ta b c a b c a d", "x " * 6, "x x " * 5, "one two three"]
    schema = "doc_id long, text string, runs string, collapsed string"
    frame = spark.createDataFrame([(k, t, "own", None) for k, t in enumerate(texts)] + [(None, "x " * 6, None, None)], schema)
    found = periodic_runs(frame)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [tuple(r) for r in rows[2]["runs"]] == [(0, 13, 3)] and rows[2]["collapsed"] == "a b c d"
    assert [tuple(r) for r in rows[3]["runs"]] == [tuple(r) for r in rows[None]["runs"]] == [(0, 6, 1)] and rows[3]["collapsed"] == "x"
    assert rows[4]["runs"] == rows[0]["runs"] == rows[1]["runs"] == [] and rows[0]["collapsed"] == "" and rows[5]["collapsed"] == texts[5]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    summary = {r["doc_id"]: tuple(r)[1:] for r in run_summary(found).collect()}
    assert summary[2] == (1, 0, 13, 3, 4333, digest("0,13,3\n"), digest("a b c d"))
    assert summary[0] == (0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs(frame.limit(0)).count() == 0


def test_the_longest_run_is_the_first_of_equals(spark):
    text = "a a a a a a b c c c c c c d d d d d"
    row = run_summary(periodic_runs(spark.createDataFrame([(1, text)], "doc_id int, text string"))).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (2, 0, 6, 1)
    assert collapse(text.split(), [(0, 6, 1), (7, 6, 1)]) == "a b c d d d d d".split()
