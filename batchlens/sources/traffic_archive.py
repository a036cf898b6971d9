"""A stored archive of traffic events, partitioned by day, that is filled load by load.

The archive is a table ``(line, phone, upflow, downflow, day)`` next to a table of
the lines that were refused. An event is its whole log line, so a line delivered
again, in the same or another file, is stored once. A load adds files only to the
days of its new events. It compares with what is stored, so a stopped load is
finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions import checked_sum
from batchlens.operators.layout import auto_file_count, compact_partition, data_bytes
from batchlens.operators.traffic import EVENT_TIMES, classify_lines, is_valid_line, traffic_parse
from batchlens.session import stored
from batchlens.sources.replacement import settle
from batchlens.sources.tables import create_table

#: A day that a load leaves with more files than this is rewritten into full-sized ones.
MOST_FILES = 16
DAY_MILLIS = 86_400_000


def create_archive(spark: SparkSession, name: str) -> bool:
    """Create an empty archive; no-op if it exists."""
    create_table(spark, f"{name}__rejects", "log_file string, byte_offset bigint, reason string, line string")
    return create_table(spark, name, "line string, phone string, upflow bigint, downflow bigint, day date", partition_by=["day"])


def event_day(line: Column) -> Column:
    """The UTC day of a line's event time, unsigned epoch milliseconds in field 0; null if that is no such number or beyond the year 9999."""
    field = F.substring_index(line, "\t", 1)
    millis = F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))
    return F.date_from_unix_date(F.floor(F.when(millis <= EVENT_TIMES[1], millis) / DAY_MILLIS).cast("int"))


def load_traffic(spark: SparkSession, name: str, lines: DataFrame) -> int:
    """Add log lines (``log_file``, ``byte_offset``, ``line``) to the archive; returns the number of new events.

    Lines that are malformed or have no usable time go to the table of refused lines,
    once for each place, with the reason: that of
    :func:`batchlens.operators.traffic.classify_lines`, or ``time``.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        # a stopped load may have left days that the catalog does not list yet
        spark.catalog.recoverPartitions(name)
    day, usable = event_day(F.col("line")), F.coalesce(is_valid_line(F.col("line")), F.lit(False))
    refused = classify_lines(lines.where(~usable | day.isNull())).withColumn("reason", F.coalesce("reason", F.lit("time")))
    refused = refused.select("log_file", "byte_offset", "reason", "line").distinct()
    known = spark.table(f"{name}__rejects")
    stored(refused.join(known, ["log_file", "byte_offset", "line"], "left_anti").select(known.columns), "refused_lines").write.insertInto(f"{name}__rejects")

    events = traffic_parse(lines.where(day.isNotNull()), ["line"]).withColumn("day", day).distinct()
    events = stored(events, "delivered_events")
    # as many as the partitions that the write itself has to name
    days = [row.day for row in events.select("day").distinct().collect()]
    for found in days:
        settle(spark, name, lambda rows: rows, {"day": found})
    held = spark.table(name).where(F.col("day").isin(days)).select("day", "line")
    new = stored(events.join(held, ["day", "line"], "left_anti").select(spark.table(name).columns), "new_events")
    count = new.count()
    if count:
        # evens out the sizes of files: small days get one, large days several
        new.hint("rebalance", "day").write.insertInto(name)
        _merge_files(spark, name, [row.day for row in new.select("day").distinct().collect()])
    return count


def _merge_files(spark: SparkSession, name: str, days: list) -> None:
    spark.sql(f"REFRESH TABLE {name}")
    rows = spark.table(name).where(F.col("day").isin(days))
    files = rows.groupBy("day").agg(F.count_distinct("_metadata.file_path").alias("files"))
    for row in files.where(F.col("files") > MOST_FILES).collect():
        wanted = auto_file_count(data_bytes(rows.where(F.col("day") == row.day)))
        if wanted < row.files:
            compact_partition(spark, name, {"day": row.day}, wanted)


def daily_traffic(events: DataFrame) -> DataFrame:
    """``(day, events, phones, upflow, downflow)`` for each day of the archive."""
    return events.groupBy("day").agg(
        F.count("*").alias("events"),
        F.count_distinct("phone").alias("phones"),
        checked_sum(F.col("upflow"), "upflow").alias("upflow"),
        checked_sum(F.col("downflow"), "downflow").alias("downflow"),
    )
