"""A stored table of cells that takes changes in proportion to their number.

The store is a Parquet table ``(rowkey, qualifier, value, family)`` partitioned by
``family``, whose files are clustered and sorted by row key, so a key-range scan
skips files and row groups by their statistics. Changes go to a table beside it,
one partition per batch, and reading merges them into the cells. A batch counts
once its number stands in the store's properties, so a stopped one leaves no trace.
Changes that have grown beyond a share of the store are folded into its files.

A store takes one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import cells as C
from batchlens.session import fresh_table_name, stored
from batchlens.sources import replacement as R
from batchlens.sources.tables import create_table, drop_table

FAMILIES_PROPERTY = "cells.families"
#: The table of changes, its last complete batch, the last one folded into the store, and the last one that a fold wrote.
CHANGES, WRITTEN, FOLDED, KEPT = "cells.changes", "cells.written", "cells.folded", "cells.kept"
STORED_COLUMNS = ["rowkey", "qualifier", "value", "family"]
CHANGE_COLUMNS = ["rowkey", "family", "qualifier", "epoch", "seq", "op", "value"]

#: Changes are folded into the store once they are more than this share of its cells.
FOLD_SHARE = 0.1
#: Small changes are measured against the store after so many batches.
MEASURED_BATCHES = 50


def create_cells_table(spark: SparkSession, name: str, families: Iterable[str] = C.DEFAULT_FAMILIES) -> bool:
    """Create the store partitioned by family, with its families declared; no-op if it exists."""
    if spark.catalog.tableExists(name):
        return False
    families = list(families)
    for partition in (None, *({"family": f} for f in families)):
        R.forget(spark, name, partition)  # left by a store of this name that was dropped
    changes = fresh_table_name(f"{name}__changes")
    create_table(spark, changes, "rowkey string, family string, qualifier string, epoch bigint, seq bigint, op string, value string, batch bigint", partition_by=["batch"])
    properties = {FAMILIES_PROPERTY: ",".join(families), CHANGES: changes, WRITTEN: "0", FOLDED: "0", KEPT: "0"}
    return create_table(spark, name, "rowkey string, qualifier string, value string, family string", partition_by=["family"], properties=properties)


def drop_cells_table(spark: SparkSession, name: str) -> bool:
    """Drop the store with its changes; returns whether it existed."""
    if spark.catalog.tableExists(name):
        properties = R.table_properties(spark, name)
        for partition in (None, *({"family": f} for f in _families(properties))):
            R.forget(spark, name, partition)
        drop_table(spark, properties[CHANGES])
    return drop_table(spark, name)


def _families(properties: dict[str, str]) -> list[str]:
    return [f for f in properties[FAMILIES_PROPERTY].split(",") if f]


def declared_families(spark: SparkSession, name: str) -> list[str]:
    return _families(R.table_properties(spark, name))


def read_cells(spark: SparkSession, name: str) -> DataFrame:
    """The cells as ``(rowkey, family, qualifier, value)``, with all changes applied."""
    properties = R.table_properties(spark, name)
    families = _families(properties)
    cells = _folded_cells(spark, name, families)
    if properties[WRITTEN] == properties[FOLDED]:
        return cells
    return C.resolve_touched(cells, newest_changes(spark, properties)).where(F.col("family").isin(families))


def _folded_cells(spark: SparkSession, name: str, families: list[str]) -> DataFrame:
    """The store's own cells; those being rewritten, or left so by a stopped run, come from their stage."""
    whole = R.staged(spark, name)
    if whole is not None:
        return whole.select(C.CELL_COLUMNS)
    cells = spark.table(name).select(C.CELL_COLUMNS)
    for family in families:
        rows = R.staged(spark, name, {"family": family})
        if rows is not None:
            cells = cells.where(F.col("family") != family).unionByName(rows.withColumn("family", F.lit(family)))
    return cells


def newest_changes(spark: SparkSession, properties: dict[str, str]) -> DataFrame:
    """The newest change of each target; ``seq`` orders them by epoch first."""
    counted = (F.col("batch") > int(properties[FOLDED])) & (F.col("batch") <= int(properties[WRITTEN]))
    changes = spark.table(properties[CHANGES]).where(counted)
    return C.latest_events(changes.withColumn("seq", F.struct("epoch", "seq")))


def write_changes(spark: SparkSession, name: str, changes: DataFrame, own_order: bool = False) -> None:
    """Add a batch of valid changes (``seq``, ``op``, ``rowkey``, ``family``, ``qualifier``, ``value``).

    The batch is newer than all before it. With ``own_order`` it is part of a log
    whose ``seq`` alone tells which change is newer, whenever it arrives; such
    changes count as older than those of batches without it.
    """
    properties = R.table_properties(spark, name)
    batch = int(properties[WRITTEN]) + 1
    events = C.latest_events(changes).withColumn("epoch", F.lit(0 if own_order else batch).cast("long"))
    _write_batch(spark, properties, events, batch)
    _set(spark, name, {WRITTEN: batch})


def _write_batch(spark: SparkSession, properties: dict[str, str], events: DataFrame, batch: int) -> None:
    view = fresh_table_name("changes")
    events.select(CHANGE_COLUMNS).orderBy("rowkey").createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {properties[CHANGES]} PARTITION (batch = {batch}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def _set(spark: SparkSession, name: str, values: dict[str, object]) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f'{k!r} = {str(v)!r}' for k, v in values.items())})")


def clustered(cells: DataFrame) -> DataFrame:
    """Cells in files that each hold a range of row keys of a family, in order."""
    keys = [c for c in ("family", "rowkey") if c in cells.columns]
    return cells.repartitionByRange(*keys).sortWithinPartitions(*keys)


def store_cells(spark: SparkSession, name: str, cells: DataFrame) -> None:
    """Load cells into the store; every family must be declared."""
    properties = R.table_properties(spark, name)
    checked = C.require_valid_puts(cells.withColumns({"seq": F.lit(0), "op": F.lit("put")}), _families(properties))
    if properties[WRITTEN] == "0":
        clustered(checked.select(STORED_COLUMNS)).write.insertInto(name)
    else:
        write_changes(spark, name, checked)


def fold_if_large(spark: SparkSession, name: str) -> bool:
    """Fold the changes into the store if they have grown beyond ``FOLD_SHARE`` of it."""
    properties = R.table_properties(spark, name)
    new = spark.table(properties[CHANGES]).where((F.col("batch") > int(properties[KEPT])) & (F.col("batch") <= int(properties[WRITTEN]))).count()
    large = new > FOLD_SHARE * spark.table(name).count()
    if large:
        fold_changes(spark, name)
    return large


def _rewrite_touched(spark: SparkSession, name: str, families: list[str], changes: DataFrame) -> None:
    """Apply the newest changes to the store's own cells and rewrite the families that they touch."""
    for partition in (None, *({"family": f} for f in families)):
        R.settle(spark, name, clustered, partition)
    cells = spark.table(name).select(C.CELL_COLUMNS)
    # one row for each declared family at most, and one for deleted rows
    touched = {row.family for row in changes.select("family").distinct().collect()}
    if None in touched and not touched.issuperset(families):
        rows = changes.where("family is null").select("rowkey")
        touched |= {row.family for row in cells.join(rows, "rowkey", "left_semi").select("family").distinct().collect()}
    if touched.issuperset(families):
        R.replace_rows(spark, name, C.resolve_touched(cells, changes).select(STORED_COLUMNS), clustered)
        return
    for family in touched.intersection(families):
        of_family = C.resolve_touched(cells.where(F.col("family") == family), changes.where(F.coalesce("family", F.lit(family)) == family))
        R.replace_rows(spark, name, of_family.select("rowkey", "qualifier", "value"), clustered, {"family": family})


def fold_changes(spark: SparkSession, name: str) -> None:
    """Rewrite the families that changes touch, then drop the changes.

    A stopped fold loses nothing: the changes count until all families are written,
    and applying them to cells that have them already changes nothing. In a store fed
    by a log with its own order, the newest change of each target is kept, since
    older ones may still arrive.
    """
    properties = R.table_properties(spark, name)
    if properties[WRITTEN] == properties[FOLDED]:
        return
    newest, written = stored(newest_changes(spark, properties), "newest_changes"), int(properties[WRITTEN])
    _rewrite_touched(spark, name, _families(properties), newest)
    kept = written
    if not newest.where("seq.epoch = 0").isEmpty():
        kept = written + 1
        _write_batch(spark, properties, newest.withColumns({"epoch": F.col("seq.epoch"), "seq": F.col("seq.seq")}), kept)
    _set(spark, name, {FOLDED: written, WRITTEN: kept, KEPT: kept})
    batches = [int(row.partition.split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {properties[CHANGES]}").collect()]
    old = ", ".join(f"PARTITION (batch = {n})" for n in batches if n <= written)
    if old:
        spark.sql(f"ALTER TABLE {properties[CHANGES]} DROP IF EXISTS {old}")


def change_and_read(spark: SparkSession, name: str, changes: DataFrame) -> DataFrame:
    """Add a small batch of valid changes and return the cells after it."""
    write_changes(spark, name, changes)
    properties = R.table_properties(spark, name)
    if int(properties[WRITTEN]) - int(properties[KEPT]) >= MEASURED_BATCHES:
        fold_if_large(spark, name)
    return read_cells(spark, name)


def put_stored(spark: SparkSession, name: str, rowkey: str, family: str, qualifier: str, value: str) -> DataFrame:
    """Insert or replace one cell of the store."""
    put = spark.createDataFrame([(0, "put", rowkey, family, qualifier, value)], "seq long, op string, rowkey string, family string, qualifier string, value string")
    return change_and_read(spark, name, C.require_valid_puts(put, declared_families(spark, name)))


def delete_rows_stored(spark: SparkSession, name: str, keys: DataFrame) -> DataFrame:
    """Delete the rows that ``keys`` names by ``rowkey``; absent ones are no error."""
    none = F.lit(None).cast("string")
    rows = keys.select("rowkey").where("rowkey is not null").distinct()
    deletes = rows.select(F.lit(0).cast("long").alias("seq"), F.lit("delete_row").alias("op"), "rowkey", none.alias("family"), none.alias("qualifier"), none.alias("value"))
    return change_and_read(spark, name, deletes)


def delete_family_stored(spark: SparkSession, name: str, family: str) -> DataFrame:
    """Undeclare a family and drop its partition; other partitions stay as they are."""
    families = [f for f in declared_families(spark, name) if f != family]
    R.settle(spark, name, clustered)
    _set(spark, name, {FAMILIES_PROPERTY: ",".join(families)})
    R.forget(spark, name, {"family": family})
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (family = {R.literal(family)})")
    return read_cells(spark, name)


def apply_cell_changes(spark: SparkSession, name: str, changes: DataFrame, quarantine: str) -> DataFrame:
    """Apply a batch of logged changes; invalid ones go to ``quarantine`` with a reason.

    Applying the same batch again leaves the cells unchanged.
    """
    properties = R.table_properties(spark, name)
    classified = stored(C.classify_changes(changes, _families(properties)), "classified_changes")
    classified.where("reason is not null").write.mode("append").parquet(quarantine)
    valid = classified.where("reason is null")
    if properties[WRITTEN] == properties[FOLDED] and valid.count() > FOLD_SHARE * spark.table(name).count():
        # nothing else waits to be folded, and most of the store's files would change anyway
        _rewrite_touched(spark, name, _families(properties), C.latest_events(valid))
    else:
        write_changes(spark, name, valid)
        fold_if_large(spark, name)
    return read_cells(spark, name)
