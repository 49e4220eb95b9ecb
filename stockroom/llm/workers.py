"""Readying Spark's Python workers for whole texts."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import SparkSession

import stockroom
from stockroom.session import ship_package

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Spark's own limit. A worker, its task and the buffers between them each hold a batch, for every core.
USUAL_LIMIT = "67108864b"
TEXT_LIMIT = "2m"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in the workers, and let texts reach them in small batches.

    A limit that the session has set itself stays.
    """
    ship_package(spark, stockroom)
    if spark.conf.get(BATCH_BYTES, None) == USUAL_LIMIT:
        spark.conf.set(BATCH_BYTES, TEXT_LIMIT)


_kept: dict[Hashable, Any] = {}


def keep_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """A large object that tasks of this worker process share, made once; the one before it is dropped."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def free_worker() -> None:
    """Drop what earlier tasks of another operator have kept in this worker process."""
    _kept.clear()
