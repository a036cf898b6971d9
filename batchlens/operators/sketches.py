"""Stored, mergeable distinct-count sketches (HyperLogLog).

A sketch is a ``binary`` column built by ``hll_sketch_agg``; sketches of
finer groups merge with ``hll_union_agg`` into coarser ones without the raw
rows, and ``hll_sketch_estimate`` turns one into a count. With ``lg_k = 12``
(4,096 buckets) the standard error is about 1.6%. Nulls are not counted; a
group of only nulls estimates 0. Sketch bytes are Spark's own format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 12


def sketch_build(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``(*keys, hll)``: one sketch of the distinct non-null ``value`` per group."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, lg_k).alias("hll"))


def sketch_merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, hll)``: sketches unioned to the coarser grain ``keys``."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("hll").alias("hll"))


def sketch_estimates(sketches: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """``(*keys, out)``: merged sketches per ``keys`` turned into distinct-count estimates."""
    return sketch_merge(sketches, keys).select(*keys, F.hll_sketch_estimate("hll").alias(out))


def unique_users_on(sketches: DataFrame, day: int, day_col: str = "begindate", key: str = "media") -> DataFrame:
    """``(key, daily_unique_users)``: one day's sketches merged per ``key`` and estimated."""
    return sketch_estimates(sketches.filter(F.col(day_col) == day), [key], "daily_unique_users")


def exact_unique(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(*keys, unique_users, visits)``: exact distinct non-null ``value`` and row count per group."""
    return df.groupBy(*keys).agg(
        F.count_distinct(value).alias("unique_users"), F.count(F.lit(1)).alias("visits")
    )
