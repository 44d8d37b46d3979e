"""Working through Arrow batches a few rows at a time.

Spark sends thousands of rows per batch, and texts may be long.  Batches of two
megabytes, of which only a slice is turned into Python objects at once, keep a
task's memory small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 500
BATCH_BYTES = 2 << 20


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ROWS at most."""
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            yield batch.slice(k, ROWS)


def by_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``function`` of whole columns, applied to ROWS rows after another."""
    def apply(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(len(columns[0]), 1), ROWS)
        return pa.concat_arrays([function(*(c.slice(k, ROWS) for c in columns)) for k in starts])
    return apply


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, which this session from now on sends to Python in batches of about BATCH_BYTES at most.

    Spark reads the setting when a plan runs, which is after an operator has
    returned it, so it stays set.  A smaller limit of the session is kept.
    """
    conf, limit = texts.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(conf.get(limit, str(2**31 - 1)).removesuffix("b")) > BATCH_BYTES:
        conf.set(limit, BATCH_BYTES)
    return texts
