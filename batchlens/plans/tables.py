"""Typed table lifecycle: create, insert literal rows, insert a query by position, scan, drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.session import fresh_path, fresh_table_name
from batchlens.sources import create_table, drop_table, insert_select, insert_values, scan_table

VISITS_SCHEMA = "userid int, media string, daytime int"
LITERAL_VISITS = [(1, "m1", 20260321), (2, "m1", 20260321), (2, "m1", 20260321)]

# The loaded table, in DuckDB SQL.
TABLE_CREATE_AND_LOAD_SQL = """
SELECT * FROM (VALUES (1, 'm1', 20260321), (2, 'm1', 20260321), (2, 'm1', 20260321)) t(userid, media, daytime)
UNION ALL SELECT userid, media, daytime FROM media_visits
"""


def table_create_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a visits table, load literal rows and media_visits by position, scan it, drop it.

    The scan is kept as Parquet below the shared folder before the drop, so
    the returned rows outlive the table.
    """
    name = fresh_table_name("visits")
    create_table(spark, name, VISITS_SCHEMA, location=fresh_path(spark, name))
    insert_values(spark, name, LITERAL_VISITS)
    source = spark.read.parquet(f"{tables_dir}/media_visits.parquet")
    renamed = source.select(
        F.col("userid").alias("v_user"), F.col("media").alias("v_media"), F.col("daytime").alias("v_day")
    )
    insert_select(renamed, name)
    kept = fresh_path(spark, f"{name}_scan")
    scan_table(spark, name).write.parquet(kept)
    drop_table(spark, name)
    return spark.read.parquet(kept)
