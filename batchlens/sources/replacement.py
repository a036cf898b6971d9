"""Overwrite a table, or one of its partitions, so that a stopped run loses no row and brings none back.

Spark deletes the old files of a table before the new ones are in place. The new
rows are therefore kept in a table of their own first, the stage, next to a list
of the files that they replace, and the new files bear a name of their own. With
these a later run can tell how far a stopped one came: whether the old files are
still there, whether the new ones are complete, or whether the write has to be
run again. What it cannot tell, because the table was changed since, it reports.

A table takes one such run at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from batchlens.session import fresh_table_name
from batchlens.sources.tables import create_table

#: Property of a complete stage whose rows are being written: how the names of the new files begin.
WRITES = "replacement.writes"
#: Set beside it if the write failed after old files had gone.
FAILED = "replacement.failed"

Partition = Mapping[str, object]


def stage_name(table: str, partition: Partition | None = None) -> str:
    """The stage of ``table`` or of one partition: always the same, so that a later run finds it."""
    values = [(k, None if v is None else str(v)) for k, v in (partition or {}).items()]
    return f"{table}__stage" + (f"_{hashlib.sha256(repr(values).encode()).hexdigest()[:16]}" if partition else "")


def partition_rows(spark: SparkSession, table: str, partition: Partition | None = None) -> DataFrame:
    """The rows of a table or of one partition, without the partition's own columns."""
    spark.sql(f"REFRESH TABLE {table}")
    rows = spark.table(table)
    for column, value in (partition or {}).items():
        rows = rows.where(F.col(column).eqNullSafe(F.lit(value)))
    return rows.drop(*(partition or {}))


def data_files(rows: DataFrame) -> DataFrame:
    """``file`` and ``rows`` of each data file that holds some of ``rows``."""
    return rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def staged(spark: SparkSession, table: str, partition: Partition | None = None) -> DataFrame | None:
    """The new rows while they are being written or if that was stopped, else None."""
    stage = stage_name(table, partition)
    if spark.catalog.tableExists(stage) and WRITES in table_properties(spark, stage):
        return spark.table(stage)
    return None


def replace_rows(
    spark: SparkSession, table: str, rows: DataFrame, layout: Callable[[DataFrame], DataFrame],
    partition: Partition | None = None, expected: int | None = None,
) -> None:
    """Replace all rows of ``table``, or of one partition, by ``rows``, which may come from it.

    ``layout`` arranges the staged rows in files. If ``expected`` is given and the
    stage has another number of rows, the table stays as it is and an error is raised.
    """
    settle(spark, table, layout, partition)
    stage_rows(spark, table, rows, partition, expected)
    try:
        write_staged(spark, table, layout, partition)
    except BaseException:
        stage = stage_name(table, partition)
        if _old_files_left(spark, table, partition):
            _drop(spark, stage)
        else:
            _set(spark, stage, FAILED, "true")
        raise
    _drop(spark, stage_name(table, partition))


def stage_rows(spark: SparkSession, table: str, rows: DataFrame, partition: Partition | None, expected: int | None) -> None:
    """Store the new rows and the list of old files, and mark the stage as ready to be written."""
    stage = stage_name(table, partition)
    # a table that exists before its rows do can be dropped whenever the run stops
    create_table(spark, stage, rows.schema)
    rows.write.insertInto(stage)
    if expected is not None and spark.table(stage).count() != expected:
        _drop(spark, stage)
        raise RuntimeError(f"{stage} did not get all rows; {table} was left as it is")
    files = data_files(partition_rows(spark, table, partition)).select("file")
    spark.sql(f"DROP TABLE IF EXISTS {stage}_files")
    create_table(spark, f"{stage}_files", files.schema)
    files.write.insertInto(f"{stage}_files")
    _set(spark, stage, WRITES, f"replaced-{uuid.uuid4().hex[:12]}")


def settle(spark: SparkSession, table: str, layout: Callable[[DataFrame], DataFrame], partition: Partition | None = None) -> None:
    """Bring a replacement that was stopped to an end, if there is one.

    Raises an error if the old rows are gone and other rows have come since: only
    their owner knows whether the staged rows are still wanted.
    """
    stage = stage_name(table, partition)
    if not spark.catalog.tableExists(stage):
        return
    properties = table_properties(spark, stage)
    if WRITES in properties and not _old_files_left(spark, table, partition):
        name = F.element_at(F.split("file", "/"), -1)
        files = data_files(partition_rows(spark, table, partition)).join(spark.table(f"{stage}_files"), "file", "left_anti")
        new = {row.ours: row.rows for row in files.groupBy(name.startswith(properties[WRITES]).alias("ours")).agg(F.sum("rows").alias("rows")).collect()}
        if (FAILED in properties or _write_was_killed(spark, table)) and False not in new:
            write_staged(spark, table, layout, partition)
        elif new.get(True, 0) != spark.table(stage).count():
            raise RuntimeError(
                f"{table} was changed after an overwrite of it had been stopped. If the rows in {stage} are missing, insert them; then drop that table"
            )
    _drop(spark, stage)


def forget(spark: SparkSession, table: str, partition: Partition | None = None) -> None:
    """Drop what a stopped replacement left of a table or partition that is no longer wanted."""
    _drop(spark, stage_name(table, partition))


def _old_files_left(spark: SparkSession, table: str, partition: Partition | None) -> bool:
    """Whether every file that was to be replaced is still there."""
    now = data_files(partition_rows(spark, table, partition))
    return spark.table(f"{stage_name(table, partition)}_files").join(now, "file", "left_anti").isEmpty()


def _write_was_killed(spark: SparkSession, table: str) -> bool:
    """Whether the table's folder has the work folder that Spark removes when a write ends."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    try:
        spark.read.text(f"{location}/_temporary")
    except AnalysisException:
        return False
    return True


def write_staged(spark: SparkSession, table: str, layout: Callable[[DataFrame], DataFrame], partition: Partition | None) -> None:
    """Overwrite the table or partition with the staged rows."""
    stage, view = stage_name(table, partition), fresh_table_name("staged")
    rows = layout(spark.table(stage))
    rows.createOrReplaceTempView(view)
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    # a static PARTITION clause replaces that partition only, whatever the session's overwrite mode
    where = f"PARTITION ({', '.join(f'`{k}` = {literal(v)}' for k, v in partition.items())})" if partition else ""
    basename = "mapreduce.output.basename"
    before = spark.conf.get(basename, None)
    spark.conf.set(basename, table_properties(spark, stage)[WRITES])
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} {where} SELECT {columns} FROM {view}")
    finally:
        spark.conf.unset(basename) if before is None else spark.conf.set(basename, before)
        spark.catalog.dropTempView(view)
        spark.sql(f"REFRESH TABLE {table}")


def literal(value: object) -> str:
    """A partition value in SQL; Spark casts it to the column's type."""
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _set(spark: SparkSession, stage: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {stage} SET TBLPROPERTIES ('{key}' = '{value}')")


def _drop(spark: SparkSession, stage: str) -> None:
    # the stage goes first: a list of files without a stage is never read
    spark.sql(f"DROP TABLE IF EXISTS {stage}")
    spark.sql(f"DROP TABLE IF EXISTS {stage}_files")
