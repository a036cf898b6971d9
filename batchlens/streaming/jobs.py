"""Streaming jobs: traffic totals, hourly traffic, rating stats, visit sketches, lookups.

Each function starts a streaming query on a given stream and returns it.
The caller picks the trigger (``available_now`` processes what is there and
stops) and owns the checkpoint folder; restarting with the same checkpoint
resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from batchlens.operators import traffic as T
from batchlens.operators.lookup import lookup_with_default
from batchlens.streaming.sinks import BATCH_COL, keyed_writer, read_batches, simple_schema, write_batch

TOTALS_SCHEMA = simple_schema("phone string, upflow bigint, downflow bigint, sumflow bigint")
HOURLY_SUMS_SCHEMA = simple_schema("window_start timestamp, window_end timestamp, phone string")
HOURLY_SUMS_SCHEMA = HOURLY_SUMS_SCHEMA.add("upflow", DecimalType(38, 0)).add("downflow", DecimalType(38, 0))
LEFT_OUT_SCHEMA = simple_schema("log_file string, byte_offset bigint, reason string, line string")
NEWEST_SCHEMA = simple_schema("newest bigint")
RATING_STATS_SCHEMA = simple_schema("movie_id bigint, n_ratings bigint, sum_rating bigint, avg_rating double")
VISIT_SKETCH_SCHEMA = simple_schema("daytime int, media string, hll binary, unique_users bigint")
LINE_KEYS = ["log_file", "byte_offset"]


def _start(df: DataFrame, checkpoint: str, available_now: bool, name: str, sink=None, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quarantine_lines(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append invalid log lines ``(log_file, byte_offset, reason, line)`` to a Parquet sink, exactly once."""
    bad = T.traffic_bad_lines(lines, LINE_KEYS)
    writer = (
        bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .outputMode("append").queryName("traffic_quarantine")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def traffic_totals(lines: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running per-phone totals of the valid lines, upserted into ``result`` each micro-batch.

    The sums live in the state store, so a restart neither loses nor
    re-counts a line; each micro-batch writes the new totals of the phones it
    changed (read them back with ``read_latest`` keyed by phone).
    """
    totals = T.traffic_by_phone(T.traffic_parse(lines, LINE_KEYS))
    return _start(totals, checkpoint, available_now, "traffic_totals", keyed_writer(result, TOTALS_SCHEMA, ["phone"]))


def traffic_hourly(
    lines: DataFrame, result: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Per phone and event-time hour, the summed traffic of valid lines.

    Event time is field 0 in epoch milliseconds. Lines arriving more than
    ``lateness`` behind the newest event time of earlier micro-batches are not
    summed but kept apart, as are lines without a usable time: read them with
    :func:`left_out_lines`, and the sums with :func:`hourly_totals`. A time in the
    future never moves the limit.

    Each micro-batch writes its own sums below ``result``, so there is no state to
    keep, and a repeated micro-batch replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(batch.sparkSession, f"{result}/newest", NEWEST_SCHEMA).filter(F.col(BATCH_COL) < batch_id)
        limit = F.timestamp_micros(F.lit(earlier.agg(F.max("newest")).first()[0]).cast("bigint")) - F.expr(f"INTERVAL {lateness}")
        time = F.col("event_time")
        reason = F.when(time.isNull(), "time").when(time < limit, "late")
        timed = T.traffic_parse(batch, LINE_KEYS + ["line"]).withColumn("event_time", T.event_time(F.col("line")))
        judged = timed.withColumn("reason", reason).persist()
        try:
            sums = T.by_hour(judged.filter("reason is null")).groupBy(*T.HOUR_KEYS).agg(
                *[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("upflow", "downflow")]
            )
            write_batch(sums, batch_id, f"{result}/sums")
            write_batch(judged.filter("reason is not null").select(*LEFT_OUT_SCHEMA.names), batch_id, f"{result}/left_out")
            newest = F.max(F.when(time <= F.current_timestamp(), F.unix_micros(time)))
            write_batch(judged.agg(newest.alias("newest")), batch_id, f"{result}/newest")
        finally:
            judged.unpersist()

    return _start(lines, checkpoint, available_now, "traffic_hourly", write, mode="append")


def hourly_totals(spark: SparkSession, result: str) -> DataFrame:
    """The sums of :func:`traffic_hourly` over all micro-batches so far."""
    return T.sum_hours(read_batches(spark, f"{result}/sums", HOURLY_SUMS_SCHEMA))


def left_out_lines(spark: SparkSession, result: str) -> DataFrame:
    """Valid lines that :func:`traffic_hourly` did not sum, with the reason: ``late`` or ``time``."""
    return read_batches(spark, f"{result}/left_out", LEFT_OUT_SCHEMA).drop(BATCH_COL)


def rating_stats(ratings: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per film, the running count, sum and mean of non-null ratings; no lateness limit."""
    stats = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").cast("bigint").alias("sum_rating"))
        .withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))
    )
    return _start(stats, checkpoint, available_now, "rating_stats", keyed_writer(result, RATING_STATS_SCHEMA, ["movie_id"]))


def visit_sketches(visits: DataFrame, result: str, checkpoint: str, lg_k: int = 12, available_now: bool = True) -> StreamingQuery:
    """Per (daytime, media), a distinct-visitor sketch kept as state and its estimate.

    Sketch unions are idempotent, so repeated visits never raise a figure.
    """
    sketches = (
        visits.groupBy("daytime", "media")
        .agg(F.hll_sketch_agg("userid", lg_k).alias("hll"))
        .withColumn("unique_users", F.hll_sketch_estimate("hll"))
    )
    sink = keyed_writer(result, VISIT_SKETCH_SCHEMA, ["daytime", "media"])
    return _start(sketches, checkpoint, available_now, "visit_sketches", sink)


def lookups(requests: DataFrame, directory: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Resolve each arriving request against a static directory; answers appended exactly once.

    A stream-static left join: the directory is read afresh by each
    micro-batch, and the file sink's commit log keeps each answer once.
    """
    answers = lookup_with_default(
        requests.select("request_id", "student_no"), directory.select("student_no", "name"), "student_no", "name"
    ).select("request_id", "student_no", "found", "name")
    writer = (
        answers.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .outputMode("append").queryName("lookups")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
