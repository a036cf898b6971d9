"""Distributed row numbering in a sort order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order_col: str, out_col: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 0, 1, 2 ... in ascending order of ``order_col``.

    Rows are range-partitioned and sorted, the sorted rows are checkpointed so
    both uses below see the same partitions, each partition's row count gives
    its first number (a running sum over one row per partition), and a join
    on the partition id adds it to the position within the partition. No task
    holds more than one range partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, order_col)
        .sortWithinPartitions(order_col)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_rid"))
        .checkpoint()
    )
    counts = ranged.groupBy("_part").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_base") + F.col("_rid") - F.col("_first")).cast("int"))
        .drop("_part", "_rid", "_first", "_base")
    )
