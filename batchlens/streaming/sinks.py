"""Replay-safe sinks and readers for streaming results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"

_SIMPLE_TYPES = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "boolean": BooleanType(), "binary": BinaryType(), "timestamp": TimestampType(),
}


def simple_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."`` without a running session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[kind]))
    return StructType(fields)


def parquet_stream(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All micro-batch folders under ``path`` with their ``batch_id``; empty if none exist."""
    full = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


SNAPSHOTS = "_snapshots"
SNAPSHOT_COL = "upto"


def keyed_writer(path: str, schema: StructType, keys: Sequence[str], snapshot_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for an upserted table keyed by ``keys``.

    Each micro-batch writes its changed rows with :func:`write_batch`. Every
    ``snapshot_every`` batches the newest row per key is also written to a
    hidden snapshot folder, so readers start from it and never aggregate
    more than ``snapshot_every`` batch folders on top.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            latest = read_latest(df.sparkSession, path, schema, keys, upto=batch_id)
            latest.write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/{SNAPSHOT_COL}={batch_id}")

    return run


def latest_snapshot(spark: SparkSession, path: str, upto: int | None = None) -> int | None:
    """The batch id of the newest snapshot at or before ``upto``, or None."""
    try:
        ids = spark.read.parquet(f"{path}/{SNAPSHOTS}").select(SNAPSHOT_COL)
    except AnalysisException:
        return None
    if upto is not None:
        ids = ids.filter(F.col(SNAPSHOT_COL) <= upto)
    return ids.agg(F.max(SNAPSHOT_COL)).first()[0]


def read_latest(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], upto: int | None = None
) -> DataFrame:
    """The upserted table: for each key, its row from the latest micro-batch that wrote it.

    Each micro-batch writes only the keys it changed, with their new whole
    values, so writes stay as small as the batch; a read takes the newest
    snapshot (if any) and the batch folders after it, and keeps the newest
    row per key (one aggregate with partial aggregation).
    """
    rows = read_batches(spark, path, schema)
    if upto is not None:
        rows = rows.filter(F.col(BATCH_COL) <= upto)
    snap = latest_snapshot(spark, path, upto)
    if snap is not None:
        base = spark.read.schema(schema).parquet(f"{path}/{SNAPSHOTS}/{SNAPSHOT_COL}={snap}")
        rows = rows.filter(F.col(BATCH_COL) > snap).unionByName(base.withColumn(BATCH_COL, F.lit(snap).cast("bigint")))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
