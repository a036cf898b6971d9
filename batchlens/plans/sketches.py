"""Visit sketches: build per (day, media), store, merge and estimate.

Input table ``media_visits(userid, media, daytime)``; the sketch table is
``(begindate int, media string, hll binary)``. Media names are exact text and
nulls form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import sketches as H
from batchlens.operators.visitors import visitor_retention as returning_visitors
from batchlens.session import fresh_path, fresh_table_name
from batchlens.sources import create_table, insert_select

SKETCH_SCHEMA = "begindate int, media string, hll binary"

# Exact distinct visitors per day and media, in DuckDB SQL.
DAILY_UNIQUE_USERS_EXACT_SQL = """
SELECT daytime, media, count(DISTINCT userid) AS unique_users, count(*) AS visits
FROM media_visits GROUP BY daytime, media
"""


# Visitors by day of first visit and days until a later one, in DuckDB SQL.
VISITOR_RETENTION_SQL = """
WITH v AS (
  SELECT DISTINCT userid, CAST(try_strptime(CAST(daytime AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM media_visits WHERE userid IS NOT NULL AND daytime BETWEEN 10000101 AND 99991231
), c AS (
  SELECT userid, day, min(day) OVER (PARTITION BY userid) AS cohort FROM v WHERE day IS NOT NULL
), n AS (
  SELECT cohort, CAST(day - cohort AS INTEGER) AS days_after, count(*) AS visitors FROM c GROUP BY ALL
)
SELECT CAST(strftime(cohort, '%Y%m%d') AS INTEGER) AS cohort_day, n.days_after, n.visitors, s.visitors AS cohort_size,
       n.visitors / s.visitors AS share
FROM n JOIN (SELECT cohort, visitors FROM n WHERE days_after = 0) s USING (cohort)
"""


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/media_visits.parquet")


def load_visit_sketches(visits_df: DataFrame, table: str, location: str | None = None, lg_k: int = H.DEFAULT_LG_K) -> DataFrame:
    """Create the sketch table if absent and append one sketch per (daytime, media).

    Rows are appended by column position. Loading again appends the same
    groups again; merged estimates stay the same, since a union of equal
    sketches is the sketch itself. Returns the table.
    """
    spark = visits_df.sparkSession
    create_table(spark, table, SKETCH_SCHEMA, location=location)
    insert_select(H.sketch_build(visits_df, ["daytime", "media"], "userid", lg_k), table)
    return spark.table(table)


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = fresh_table_name("visit_sketches")
    return load_visit_sketches(visits(spark, tables_dir), name, fresh_path(spark, name))


def visit_sketch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the daily per-media sketches; returns the stored rows."""
    return _loaded(spark, tables_dir)


def daily_unique_users(spark: SparkSession, tables_dir: str, day: int = 20260321) -> DataFrame:
    """Unique visitors per media on one day, from the stored sketches only."""
    return H.unique_users_on(_loaded(spark, tables_dir), day)


def sketch_merge_period(spark: SparkSession, tables_dir: str, store_as: str | None = None) -> DataFrame:
    """Unique visitors per media over every stored day, by merging sketches.

    With ``store_as`` the merged per-media sketches are also kept as a
    coarser sketch table of that name.
    """
    sketches = _loaded(spark, tables_dir)
    if store_as is not None:
        merged = H.sketch_merge(sketches, ["media"])
        merged.write.mode("errorifexists").option("path", fresh_path(spark, store_as)).saveAsTable(store_as)
        sketches = spark.table(store_as)
    return H.sketch_estimates(sketches, ["media"], "unique_users")


def daily_unique_users_all_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique visitors per day over all media, merging that day's sketches."""
    return H.sketch_estimates(_loaded(spark, tables_dir), ["begindate"], "unique_users")


def daily_unique_users_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors and visit counts per (daytime, media)."""
    return H.exact_unique(visits(spark, tables_dir), ["daytime", "media"], "userid")


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first visit, the visitors seen again on each later day."""
    return returning_visitors(visits(spark, tables_dir))
