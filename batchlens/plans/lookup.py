"""Student-number lookups: ``lookup_requests`` against ``student_directory``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.lookup import lookup_with_default as resolve

# Lookup with the string 'null' as default, in DuckDB SQL.
LOOKUP_WITH_DEFAULT_SQL = """
SELECT r.request_id, r.student_no, d.student_no IS NOT NULL AS found, coalesce(d.name, 'null') AS name
FROM lookup_requests r LEFT JOIN student_directory d ON r.student_no = d.student_no
"""

CELLS_STUDENT_NAMES_SQL = """
SELECT c.rowkey, c.value AS student_no, coalesce(d.name, 'null') AS name
FROM cells c LEFT JOIN student_directory d ON c.value = d.student_no
WHERE c.family = 'info' AND c.qualifier = 'student_id'
"""


def directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/student_directory.parquet").select("student_no", "name")


def resolve_requests(requests: DataFrame, students: DataFrame) -> DataFrame:
    """``(request_id, student_no, found, name)`` for each request row."""
    return resolve(requests.select("request_id", "student_no"), students, "student_no", "name").select(
        "request_id", "student_no", "found", "name"
    )


def lookup_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup request resolved to a name, or the string 'null'."""
    requests = spark.read.parquet(f"{tables_dir}/lookup_requests.parquet")
    return resolve_requests(requests, directory(spark, tables_dir))


def cells_student_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored info:student_id cell with the directory name of that number."""
    cells = spark.read.parquet(f"{tables_dir}/cells.parquet")
    ids = cells.filter((F.col("family") == "info") & (F.col("qualifier") == "student_id")).select(
        "rowkey", F.col("value").alias("student_no")
    )
    return resolve(ids, directory(spark, tables_dir), "student_no", "name").select("rowkey", "student_no", "name")
