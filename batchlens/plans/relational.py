"""Employee queries over the table ``employees(name, year, salary)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import relational as Q

# The employee queries stated in DuckDB SQL.
PROJECT_COMPUTED_SQL = "SELECT year + 5 AS year_plus_5, name, 'A' AS test FROM employees"
FILTER_NESTED_SQL = """
SELECT name FROM (SELECT year + 5 AS year, name FROM employees WHERE year < 30) t
WHERE name = 'Mira Solden'
"""
FILTER_IN_SQL = "SELECT * FROM employees WHERE year IN (23, 24)"
EXCEPT_ROWS_SQL = """
SELECT year + 5 AS year_plus_5, name FROM employees WHERE year IN (23, 24)
EXCEPT
SELECT year + 5, name FROM employees WHERE year = 23
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT name, year, salary FROM employees"
EXCEPT_DISTINCT_ORDERED_SQL = f"""
SELECT DISTINCT name, 'A' AS test FROM ({EXCEPT_ROWS_SQL}) t
WHERE name = 'Tomas Feld' ORDER BY test
"""


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/employees.parquet")


def project_computed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """year + 5, name and the literal 'A' for every employee row."""
    return Q.project_computed(employees(spark, tables_dir))


def filter_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees younger than 30 named Mira Solden."""
    return Q.filter_nested(employees(spark, tables_dir), 30, "Mira Solden")


def filter_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose year is 23 or 24."""
    return Q.filter_in(employees(spark, tables_dir), "year", (23, 24))


def except_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year + 5, name) pairs of years 23 and 24, minus those of year 23."""
    emp = employees(spark, tables_dir)
    return Q.except_rows(Q.shifted_pairs(emp, (23, 24)), Q.shifted_pairs(emp, (23,)))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employee rows."""
    return Q.distinct_rows(employees(spark, tables_dir))


def except_distinct_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second employee query for the name Tomas Feld."""
    return Q.except_distinct_ordered(employees(spark, tables_dir), (23, 24), 23, "Tomas Feld")
