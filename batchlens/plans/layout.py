"""Layout jobs over the tables ``media_visits`` and ``ratings``.

Each writes to a fresh folder or table below the shared folder and returns
one status row measured from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import layout as L
from batchlens.plans.cells import work_database
from batchlens.plans.sketches import visits
from batchlens.session import fresh_path
from batchlens.sources import create_table


def _written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def distribute_by_key(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Write media_visits routed by media into at most 16 files; one file per media value."""
    out = fresh_path(spark, "by_media")
    L.distribute_by_key(visits(spark, tables_dir), ["media"], n).write.parquet(out)
    written = _written(spark, out)
    max_files = L.files_per_value(written, "media").agg(F.max("files")).first()[0]
    stats = L.file_stats(written).agg(F.sum("rows").alias("rows_written"), F.count(F.lit(1)).alias("files"))
    return stats.select("rows_written", "files", F.lit(max_files).cast("bigint").alias("max_files_per_key"))


def distribute_random(spark: SparkSession, tables_dir: str, n: int = 16, seed: int = 42) -> DataFrame:
    """Write media_visits spread evenly over 16 files with a fixed seed."""
    out = fresh_path(spark, "spread")
    L.distribute_random(visits(spark, tables_dir), n, seed).write.parquet(out)
    return L.file_stats(_written(spark, out)).agg(
        F.sum("rows").alias("rows_written"),
        F.count(F.lit(1)).alias("files"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
    )


def write_with_shuffle_partitions(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Write the exact daily unique visitors with the shuffle width set to 8 for the write."""
    from batchlens.plans.sketches import daily_unique_users_exact

    out = fresh_path(spark, "grouped")
    L.with_shuffle_partitions(spark, n, lambda: daily_unique_users_exact(spark, tables_dir).write.parquet(out))
    return L.file_stats(_written(spark, out)).agg(
        F.sum("rows").alias("rows_written"), F.count(F.lit(1)).alias("files")
    )


def coalesce_files(spark: SparkSession, source_path: str, n: int = 4) -> DataFrame:
    """Rewrite a many-file dataset into at most ``n`` files without a shuffle."""
    out = fresh_path(spark, "coalesced")
    L.coalesce_files(spark.read.parquet(source_path), n).write.parquet(out)
    return L.file_stats(_written(spark, out)).agg(
        F.sum("rows").alias("rows_written"), F.count(F.lit(1)).alias("files")
    )


def insert_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert ratings into an empty table as one file, then overwrite it the same way."""
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    table = f"{work_database(spark)}.ratings_copy"
    create_table(spark, table, ratings.schema)
    L.insert_single_file(ratings, table, overwrite=False)
    L.insert_single_file(ratings, table, overwrite=True)
    spark.sql(f"REFRESH TABLE {table}")
    files = len(spark.table(table).inputFiles())
    return spark.table(table).agg(F.count(F.lit(1)).alias("rows_inserted")).select(
        "rows_inserted", F.lit(files).cast("bigint").alias("files_written")
    )


def plain_name(table: str) -> str:
    """A table's name without its database."""
    return table.rpartition(".")[2]


def compact_table_status(spark: SparkSession, table: str, num_files: int) -> DataFrame:
    """Compact ``table`` to ``num_files`` files and report ``(table, files_before, files_after)``."""
    before, after = L.compact_table(spark, table, num_files)
    return spark.createDataFrame([(plain_name(table), before, after)], "table string, files_before bigint, files_after bigint")


def compact_table_auto_status(spark: SparkSession, table: str, target_bytes: int = L.FILE_BYTES) -> tuple:
    """Compact ``table`` to its size over ``target_bytes`` files; ``(table, files_before, bytes_before, files_after)``."""
    size = L.data_bytes(spark.table(table))
    before, after = L.compact_table(spark, table, L.auto_file_count(size, target_bytes))
    return (plain_name(table), before, size, after)


def partition_files(spark: SparkSession, table: str, col: str) -> DataFrame:
    """``(col, files)`` for every partition of ``table``."""
    spark.sql(f"REFRESH TABLE {table}")
    return L.files_per_value(spark.table(table), col)


def compact_partition_status(spark: SparkSession, table: str, col: str, value, num_files: int) -> DataFrame:
    """Compact the partition ``col = value`` and report files before and after for every partition."""
    before = partition_files(spark, table, col).withColumnRenamed("files", "files_before")
    snapshot = fresh_path(spark, "partition_files")
    before.write.parquet(snapshot)
    L.compact_partition(spark, table, {col: value}, num_files)
    after = partition_files(spark, table, col).withColumnRenamed("files", "files_after")
    old = spark.read.parquet(snapshot)
    return old.join(after, old[col].eqNullSafe(after[col]), "full_outer").select(
        F.coalesce(old[col], after[col]).alias(col),
        F.coalesce("files_before", F.lit(0)).cast("bigint").alias("files_before"),
        F.coalesce("files_after", F.lit(0)).cast("bigint").alias("files_after"),
    )
