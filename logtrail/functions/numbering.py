"""Row numbers within a key that stay balanced when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, key: str, slice_of: Column, order: list, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``key`` in ``order``, without one task per key.

    ``slice_of`` must not decrease along ``order`` (every row of an earlier
    slice sorts before every row of a later one). Rows are numbered inside
    (key, slice) and shifted by the row count of the key's earlier slices,
    taken from a one-row-per-slice summary; a key with a large share of all
    rows is spread over as many tasks as it has slices.
    """
    rows = df.withColumn("_slice", slice_of)
    rows = rows.withColumn("_local", F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order)))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    numbered = rows.join(offsets, [key, "_slice"], "inner")
    return numbered.withColumn(name, F.col("_off") + F.col("_local")).drop("_slice", "_local", "_off")
