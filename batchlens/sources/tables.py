"""Catalog tables stored as Parquet: create, load, scan, replace and drop.

Every helper works with the session's own catalog; none needs Hive. A
``location`` makes the table external, with its files at that path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchlens.session import fresh_table_name


def _ddl(schema: StructType | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    location: str | None = None,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> bool:
    """Create an empty Parquet table unless one of that name exists.

    Returns True when the table was created, False when it already existed
    (an existing table is left untouched).
    """
    if spark.catalog.tableExists(name):
        return False
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        sql += f" LOCATION {_quote(location)}"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items()) + ")"
    spark.sql(sql)
    return True


def insert_values(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> None:
    """Append literal rows to ``table``, typed by the table's schema."""
    schema = spark.table(table).schema
    spark.createDataFrame(list(rows), schema).write.insertInto(table)


def insert_select(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite with) a query result, matching columns by position."""
    df.write.insertInto(table, overwrite=overwrite)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a table."""
    return spark.table(name)


def overwrite_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Create or replace ``name`` from ``df``, whatever the old table's schema.

    The rows are first written to a table of their own, which then takes the name,
    so a query that fails leaves the old table as it was. ``location`` is a path
    without files.
    """
    spark, fresh = df.sparkSession, fresh_table_name(name)
    writer = df.write.mode("errorifexists").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table if it exists; returns whether it existed."""
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def table_files(spark: SparkSession, name: str) -> list[str]:
    """The data files of a table, from the file listing (no data is read)."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).inputFiles()
