"""File layout: how many files a write makes, and compaction of small files.

Spark writes one file per task and partition value, so the number of files
is set by the partitioning just before the write: a key shuffle (each key in
one file), a seeded shuffle (even files whatever the skew), the shuffle width
of a grouped result, or a coalesce (fewer files, no shuffle). Compaction
rewrites a table through a staging table so the table is never read and
overwritten in the same job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.replacement import data_files as file_stats
from batchlens.sources.replacement import partition_rows, replace_rows, settle

FILE_BYTES = 128 * 1024 * 1024


def distribute_by_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Rows hash-routed by ``keys`` into ``n`` tasks: all rows of a key share one file."""
    return df.repartition(n, *keys)


def distribute_random(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Rows spread over ``n`` tasks by a seeded random number, whatever the key skew.

    Repeated rows spread too, which a hash of the row's content would not
    do. Spark treats the shuffle as indeterminate and recomputes it as a whole
    if a task is lost, so a retry never duplicates or drops rows.
    """
    return df.repartition(n, F.rand(seed))


def coalesce_files(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` tasks by merging input partitions, without a shuffle."""
    return df.coalesce(n)


def with_shuffle_partitions(spark: SparkSession, n: int, action: Callable[[], None]) -> None:
    """Run ``action`` with ``spark.sql.shuffle.partitions = n``; the old value is restored even on failure."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        action()
    finally:
        spark.conf.set(key, before)


def files_per_value(df: DataFrame, col: str) -> DataFrame:
    """``(col, files)``: how many data files hold each value of ``col`` (null included)."""
    return df.groupBy(col).agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"))


def data_bytes(df: DataFrame) -> int:
    """Summed size of the data files that hold the rows of ``df``; no column is read."""
    files = df.groupBy("_metadata.file_path").agg(F.first("_metadata.file_size").alias("bytes"))
    return int(files.agg(F.sum("bytes")).first()[0] or 0)


def auto_file_count(total_bytes: int, target_bytes: int = FILE_BYTES) -> int:
    """Files for a table of ``total_bytes``: the size over the target, rounded down, at least 1."""
    return max(1, total_bytes // target_bytes)


def compact_table(spark: SparkSession, table: str, num_files: int) -> tuple[int, int]:
    """Rewrite ``table`` into ``num_files`` files (per partition, if partitioned).

    Its rows, name, format, schema, partitioning and properties stay. If the run is
    stopped at any point, the next one finishes it or starts again; see
    :mod:`batchlens.sources.replacement`. Returns ``(files_before, files_after)``.
    """
    return _compact(spark, table, num_files, None)


def compact_partition(spark: SparkSession, table: str, partition: Mapping[str, object], num_files: int) -> tuple[int, int]:
    """Rewrite one partition into ``num_files`` files; its siblings are not touched."""
    return _compact(spark, table, num_files, partition)


def _compact(spark: SparkSession, table: str, num_files: int, partition: Mapping[str, object] | None) -> tuple[int, int]:
    def arrange(rows: DataFrame) -> DataFrame:
        return rows.repartition(num_files)

    settle(spark, table, arrange, partition)
    rows = partition_rows(spark, table, partition)
    before = file_stats(rows).agg(F.count("*").alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")).first()
    replace_rows(spark, table, rows, arrange, partition, expected=before.rows)
    return before.files, file_stats(partition_rows(spark, table, partition)).count()


def insert_single_file(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` through one output task, so one new file."""
    df.repartition(1).write.insertInto(table, overwrite=overwrite)
