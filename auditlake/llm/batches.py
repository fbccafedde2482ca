"""Arrow functions over rows of long texts, in batches bounded by bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of rows that Spark sends to a Python worker at a time; a longer row goes alone.
BATCH_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def hand_back_memory() -> None:
    """Return freed buffers to the system: Spark keeps Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(rows: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with small batches and no memory held afterwards.

    Ten thousand texts, Spark's usual batch, would fill large buffers on both sides.  The
    session keeps the bound on bytes, since the plan runs later.
    """
    rows.sparkSession.conf.set(_SETTING, str(BATCH_BYTES))

    def run_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        hand_back_memory()

    return rows.mapInArrow(run_and_release, schema)
