"""Resolve keys against a directory with a default for unknown keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_with_default(
    requests: DataFrame,
    directory: DataFrame,
    key: str,
    value: str,
    default: str = "null",
) -> DataFrame:
    """Add ``found`` and ``value`` to every request row by exact key match.

    Directory keys must be unique, so each request gives exactly one row. A
    null key never matches; an unknown key, or a known key with a null value,
    gives the string ``default``. The join is a left outer equi-join that
    the planner sizes at run time.
    """
    entries = directory.select(F.col(key).alias("_key"), F.col(value).alias("_value"), F.lit(True).alias("_hit"))
    joined = requests.join(entries, requests[key] == entries["_key"], "left")
    return joined.select(
        *[requests[c] for c in requests.columns if c != value],
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        F.coalesce(F.col("_value"), F.lit(default)).alias(value),
    )
