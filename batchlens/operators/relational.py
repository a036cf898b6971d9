"""Projection, filter, set-difference and DISTINCT queries over employee rows.

Table ``employees(name, year, salary)``; any column may be null. Set
operations follow SQL: ``EXCEPT`` and ``DISTINCT`` remove duplicates and treat
null as equal to null (Spark plans them as a null-safe anti join and an
aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_computed(employees: DataFrame) -> DataFrame:
    """``(year_plus_5, name, test)``: arithmetic, a column and an aliased literal."""
    return employees.select(
        (F.col("year") + 5).alias("year_plus_5"), "name", F.lit("A").alias("test")
    )


def filter_nested(employees: DataFrame, max_year: int, name: str) -> DataFrame:
    """``(name)``: rows with ``year < max_year`` and the given name, through a derived table."""
    inner = employees.filter(F.col("year") < max_year).select((F.col("year") + 5).alias("year"), "name")
    return inner.filter(F.col("name") == name).select("name")


def filter_in(employees: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is one of ``values``; null never matches."""
    return employees.filter(F.col(col).isin(list(values)))


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right``, by position, null equal to null."""
    return left.subtract(right)


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows over ``cols`` (all columns when none are given)."""
    return (df.select(*cols) if cols else df).distinct()


def shifted_pairs(employees: DataFrame, years: Sequence[int]) -> DataFrame:
    """``(year_plus_5, name)`` of the rows whose year is in ``years``."""
    return filter_in(employees, "year", years).select((F.col("year") + 5).alias("year_plus_5"), "name")


def except_distinct_ordered(employees: DataFrame, years: Sequence[int], excluded: int, name: str) -> DataFrame:
    """``(name, test)``: IN, EXCEPT, an outer name filter, DISTINCT, then ORDER BY a literal."""
    pairs = except_rows(shifted_pairs(employees, years), shifted_pairs(employees, [excluded]))
    return (
        pairs.filter(F.col("name") == name)
        .select("name", F.lit("A").alias("test"))
        .distinct()
        .orderBy("test")
    )
