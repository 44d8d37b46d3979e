"""Places of rows in a global order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows ordered together in one window.
ROWS_TOGETHER = 50_000


def with_place(rows: DataFrame, n_rows: int, fraction: Column, order: list, groups: list[str], name: str) -> DataFrame:
    """Add the 0-based place of each row within its group, ordered by ``fraction`` and ``order``.

    ``fraction`` lies in [0, 1) and spreads the rows evenly.  It cuts each group
    into slices that are ordered apart; the rows in earlier slices are added up
    from one count per slice.
    """
    slices = n_rows // ROWS_TOGETHER + 1
    sliced = rows.withColumn("slice", F.least(F.floor(fraction * slices), F.lit(slices - 1)))
    before = F.sum("in_slice").over(Window.partitionBy(*groups).orderBy("slice")) - F.col("in_slice")
    sizes = sliced.groupBy(*groups, "slice").agg(F.count("*").alias("in_slice"))
    sizes = sizes.withColumn("before", before).select(
        *(F.col(g).alias(f"{g}_of_slice") for g in groups), F.col("slice").alias("this_slice"), "before")
    same = F.col("slice") == F.col("this_slice")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"{g}_of_slice"))
    inside = F.row_number().over(Window.partitionBy(*groups, "slice").orderBy(fraction, *order)) - 1
    return (sliced.withColumn(name, inside).join(sizes, same)
            .withColumn(name, F.col(name) + F.col("before"))
            .drop("slice", "this_slice", "before", *(f"{g}_of_slice" for g in groups)))
