"""Visitors who come back, counted exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Per day of first visit, how many visitors were seen again on each later day.

    ``visits`` has ``userid`` and ``daytime``, a date as the number yyyyMMdd; rows
    without a user or a real date are left out. Returns ``(cohort_day, days_after,
    visitors, cohort_size, share)``. Visits are combined to one row per user, whose
    list has no more entries than there are days.
    """
    day = F.when(F.col("daytime").between(10000101, 99991231), F.expr("try_to_date(cast(daytime AS string), 'yyyyMMdd')"))
    dated = visits.select("userid", day.alias("day")).filter("userid is not null and day is not null")
    users = dated.groupBy("userid").agg(F.collect_set("day").alias("days"))
    seen = users.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counts = seen.groupBy("cohort", F.date_diff("day", "cohort").alias("days_after")).agg(F.count("*").alias("visitors"))
    # every visitor of a cohort was there on its first day
    size = F.max("visitors").over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_format("cohort", "yyyyMMdd").cast("int").alias("cohort_day"), "days_after", "visitors",
        size.alias("cohort_size"), (F.col("visitors") / size).alias("share"),
    )
