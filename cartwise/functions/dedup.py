"""Keep one whole row per key.

``keep_one_per_key`` groups by the key and keeps the smallest row, comparing
the other columns in order.  Compared with ``dropDuplicates`` the pick is
deterministic, so a task retried after a lost executor picks the same row,
and compared with a ``row_number`` window it aggregates partially on the map
side: exact copies collapse before the shuffle, so a key or group of copies
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__kept_row"


def keep_one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key`` value (NULL forms one group), columns unchanged."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    kept = df.groupBy(key).agg(F.min(F.struct(*others)).alias(_ROW))
    return kept.select(*[F.col(key) if c == key else F.col(f"{_ROW}.{c}").alias(c) for c in df.columns])
