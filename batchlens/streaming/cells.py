"""Apply a stream of cell changes to the stored cells.

Each micro-batch adds its changes to the store (:mod:`batchlens.sources.cell_store`),
so it writes in proportion to its own size. For every cell the change with the
largest ``seq`` decides, however late it arrives, so a micro-batch that runs
again after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators import cells as C
from batchlens.sources.cell_store import MEASURED_BATCHES, declared_families, fold_if_large, write_changes
from batchlens.streaming.sinks import read_batches, simple_schema, write_batch

REJECT_SCHEMA = simple_schema(
    "seq bigint, op string, rowkey string, family string, qualifier string, value string, reason string"
)


def read_rejected(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined changes, one row per seq."""
    return read_batches(spark, quarantine, REJECT_SCHEMA).drop("batch_id").dropDuplicates(["seq"])


def apply_stream(
    changes: DataFrame, name: str, quarantine: str, checkpoint: str, available_now: bool = True, measure_every: int = MEASURED_BATCHES
) -> StreamingQuery:
    """Start merging the change stream into the store ``name``; invalid changes go to ``quarantine``.

    Every ``measure_every`` micro-batches the changes are folded into the store's own
    files if they have grown large.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = C.classify_changes(batch, declared_families(spark, name)).persist()
        write_batch(classified.where(F.col("reason").isNotNull()), batch_id, quarantine)
        write_changes(spark, name, classified.where(F.col("reason").isNull()), own_order=True)
        classified.unpersist()
        if (batch_id + 1) % measure_every == 0:
            fold_if_large(spark, name)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).queryName("cells_stream_apply")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
