"""Find adjacent values in arbitrarily large sets of integers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 15


def find_adjacent_values(
    df: DataFrame, keys: Sequence[str], value_col: str, possible: range
) -> DataFrame:
    """Return a ``(lower, higher)`` row for each pair of adjacent distinct values per key.

    Values are first compared within blocks of 2**15 integers. Each block's min and max are then
    compared within higher-level blocks, and so on until one block spans the ``possible`` range
    (up to 2**60 values). No window partition exceeds 2**15 rows, regardless of skew.
    """
    spans = df.select(
        *keys, F.col(value_col).alias("low"), F.col(value_col).alias("high")
    ).distinct()
    block_window = Window.partitionBy(*keys, "block").orderBy("low")
    lower = F.lag("high").over(block_window).alias("lower")
    higher = F.col("low").alias("higher")
    pairs_by_level = []
    for shift in range(
        _BLOCK_BITS, len(possible).bit_length() + _BLOCK_BITS, _BLOCK_BITS
    ):
        spans = spans.withColumn(
            "block", F.shiftright(F.col("low") - possible.start, shift)
        )
        pairs_by_level.append(spans.select(*keys, lower, higher))
        spans = spans.groupBy(*keys, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return reduce(DataFrame.unionByName, pairs_by_level).filter(
        F.col("lower").isNotNull()
    )
