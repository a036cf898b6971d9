"""Session helpers: where a job may keep its intermediate and output files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Jobs keep staging tables, stream checkpoints and result tables below it, so
    that every executor sees them and they survive the loss of an executor.
    A checkpoint folder set on the context counts too. Only a local-mode
    session, where the machine is the whole cluster, may go without one: it
    gets a fresh temporary folder as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder that every "
                "executor can reach (HDFS, object store or a shared mount)"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="batchlens-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/batchlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written below the shared folder and read back, so that it is worked out once."""
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def fresh_table_name(prefix: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
