"""Queries over the tables ``cells`` and ``cell_changes``, some of them through a store.

The store is that of :mod:`batchlens.sources.cell_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions import integer_at_least
from batchlens.operators import cells as C
from batchlens.session import fresh_path, fresh_table_name
from batchlens.sources.cell_store import (
    apply_cell_changes,
    create_cells_table,
    declared_families,
    delete_family_stored,
    delete_rows_stored,
    drop_cells_table,
    put_stored,
    store_cells,
)

_PIVOT = """
SELECT rowkey,
  max(CASE WHEN family = 'name' AND qualifier = 'name' THEN value END) AS name,
  max(CASE WHEN family = 'info' AND qualifier = 'student_id' THEN value END) AS student_id,
  max(CASE WHEN family = 'info' AND qualifier = 'class' THEN value END) AS class,
  max(CASE WHEN family = 'score' AND qualifier = 'understanding' THEN value END) AS understanding,
  max(CASE WHEN family = 'score' AND qualifier = 'programming' THEN value END) AS programming
FROM cells {where} GROUP BY rowkey
"""

# Row views of the store, in DuckDB SQL.
CELLS_SCAN_SQL = _PIVOT.format(where="") + " ORDER BY rowkey"
CELLS_SCAN_RANGE_SQL = _PIVOT.format(where="WHERE rowkey >= '2' AND rowkey < '4'") + " ORDER BY rowkey"
CELLS_SCAN_FILTER_SQL = f"""
SELECT * FROM ({CELLS_SCAN_RANGE_SQL}) t
WHERE regexp_full_match(programming, '[+]?[0-9]+')
  AND (length(ltrim(programming, '+0')) > 2 OR (length(ltrim(programming, '+0')) = 2 AND ltrim(programming, '+0') >= '60'))
ORDER BY rowkey
"""
CELLS_GET_COLUMNS_SQL = _PIVOT.format(where="WHERE rowkey IN (SELECT rowkey FROM cell_changes)")
CELLS_DELETE_ROWS_SQL = """
SELECT * FROM cells WHERE rowkey NOT IN (SELECT rowkey FROM cell_changes WHERE op = 'delete_row')
"""
CELLS_DELETE_FAMILY_SQL = "SELECT * FROM cells WHERE family <> 'score'"
CELLS_DELETE_QUALIFIER_SQL = """
SELECT c.* FROM cells c ANTI JOIN (SELECT DISTINCT rowkey, family, qualifier FROM cell_changes
                                   WHERE op = 'delete_cell') d USING (rowkey, family, qualifier)
"""
CELLS_PUT_SQL = """
SELECT * FROM cells WHERE NOT (rowkey = '5' AND family = 'score' AND qualifier = 'programming')
UNION ALL SELECT '5', 'score', 'programming', '90'
"""
CELLS_REJECTED_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM cell_changes), r AS (
SELECT *, CASE
  WHEN op IS NULL OR op NOT IN ('put', 'delete_cell', 'delete_family', 'delete_row') THEN 'op'
  WHEN (op = 'put' AND (family IS NULL OR qualifier IS NULL OR value IS NULL))
    OR (op = 'delete_cell' AND (family IS NULL OR qualifier IS NULL))
    OR (op = 'delete_family' AND family IS NULL) THEN 'missing'
  WHEN family IS NOT NULL AND family NOT IN ('name', 'info', 'score') THEN 'family'
END AS reason
FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""
_VALID_CHANGES = """
  SELECT DISTINCT * FROM cell_changes
  WHERE op IN ('put', 'delete_cell', 'delete_family', 'delete_row')
    AND NOT (op = 'put' AND (family IS NULL OR qualifier IS NULL OR value IS NULL))
    AND NOT (op = 'delete_cell' AND (family IS NULL OR qualifier IS NULL))
    AND NOT (op = 'delete_family' AND family IS NULL)
    AND (family IS NULL OR family IN ('name', 'info', 'score'))
"""
CELLS_APPLY_CHANGES_SQL = f"""
WITH v AS ({_VALID_CHANGES}), cand AS (
  SELECT rowkey, family, qualifier FROM cells
  UNION SELECT rowkey, family, qualifier FROM v WHERE op = 'put'
), touch AS (
  SELECT c.rowkey, c.family, c.qualifier, v.seq, v.op, v.value
  FROM cand c JOIN v ON v.rowkey = c.rowkey AND (
       (v.op IN ('put', 'delete_cell') AND v.family = c.family AND v.qualifier = c.qualifier)
    OR (v.op = 'delete_family' AND v.family = c.family)
    OR v.op = 'delete_row')
), last AS (
  SELECT rowkey, family, qualifier, arg_max(op, seq) AS op, arg_max(value, seq) AS value
  FROM touch GROUP BY rowkey, family, qualifier
)
SELECT c.rowkey, c.family, c.qualifier, c.value FROM cells c
  ANTI JOIN last USING (rowkey, family, qualifier)
UNION ALL SELECT rowkey, family, qualifier, value FROM last WHERE op = 'put'
"""
CELLS_HISTORY_SQL = f"""
WITH v AS ({_VALID_CHANGES}), held AS (
  SELECT rowkey, family, qualifier, value, NULL::BIGINT AS from_seq FROM cells
  UNION ALL SELECT rowkey, family, qualifier, value, seq FROM v WHERE op = 'put'
)
SELECT h.rowkey, h.family, h.qualifier, h.value, h.from_seq, min(v.seq) AS to_seq
FROM held h LEFT JOIN v ON v.rowkey = h.rowkey AND (h.from_seq IS NULL OR v.seq > h.from_seq) AND (
     v.op = 'delete_row' OR (v.op = 'delete_family' AND v.family = h.family)
  OR (v.op IN ('put', 'delete_cell') AND v.family = h.family AND v.qualifier = h.qualifier))
GROUP BY ALL
"""


def cells_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/cells.parquet").select(*C.CELL_COLUMNS)


def changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/cell_changes.parquet")


def work_database(spark: SparkSession) -> str:
    """A new database whose managed tables live below the shared folder."""
    name = fresh_table_name("batchlens")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_path(spark, name)}'")
    return name


def _stored(spark: SparkSession, tables_dir: str) -> str:
    name = f"{work_database(spark)}.cells"
    create_cells_table(spark, name)
    store_cells(spark, name, cells_table(spark, tables_dir))
    return name


# Queries over the tables ``cells`` and ``cell_changes``.


def cells_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after applying the whole change log."""
    name = _stored(spark, tables_dir)
    return apply_cell_changes(spark, name, changes_table(spark, tables_dir), fresh_path(spark, "cell_rejects"))


def cells_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each cell ever held, with the changes that began and ended it."""
    return C.cell_history(cells_table(spark, tables_dir), changes_table(spark, tables_dir))


def cells_rejected_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change that cannot be applied, with its reason."""
    return C.rejected_changes(changes_table(spark, tables_dir))


def cells_get_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows asked by key (a fixed few plus every changed row) as cell maps."""
    fixed = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in ["1", "2", "5", "10", "99999999999"]])).alias("rowkey"))
    keys = fixed.unionByName(changes_table(spark, tables_dir).select("rowkey"))
    return C.cells_get(cells_table(spark, tables_dir), keys)


def cells_get_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed row shown as the five student columns."""
    return C.cells_get_columns(cells_table(spark, tables_dir), changes_table(spark, tables_dir))


def cells_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row as the five student columns, in key order."""
    return C.cells_scan(cells_table(spark, tables_dir))


def cells_scan_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with '2' <= rowkey < '4'."""
    return C.cells_scan_range(cells_table(spark, tables_dir), "2", "4")


def cells_scan_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with '2' <= rowkey < '4' whose programming score is at least 60."""
    return C.cells_scan_range(cells_table(spark, tables_dir), "2", "4", predicate=integer_at_least(F.col("programming"), 60))


def cells_delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after deleting every row named by a delete_row change."""
    name = _stored(spark, tables_dir)
    keys = changes_table(spark, tables_dir).filter(F.col("op") == "delete_row")
    return delete_rows_stored(spark, name, keys)


def cells_delete_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after dropping the family 'score'."""
    return delete_family_stored(spark, _stored(spark, tables_dir), "score")


def cells_delete_qualifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells minus those named by delete_cell changes."""
    doomed = changes_table(spark, tables_dir).filter(F.col("op") == "delete_cell")
    return C.cells_delete_qualifier(cells_table(spark, tables_dir), doomed)


def cells_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after putting score:programming = '90' on row '5'."""
    return put_stored(spark, _stored(spark, tables_dir), "5", "score", "programming", "90")


def cells_create_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the store if absent, load the cells and count them per declared family."""
    name = f"{work_database(spark)}.cells"
    create_cells_table(spark, name)
    create_cells_table(spark, name)
    store_cells(spark, name, cells_table(spark, tables_dir))
    families = spark.createDataFrame([(f,) for f in declared_families(spark, name)], "family string")
    counts = spark.table(name).groupBy("family").agg(F.count(F.lit(1)).alias("cells"))
    return families.join(counts, "family", "left").select("family", F.coalesce("cells", F.lit(0)).alias("cells"))


def cells_drop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cells, then drop the table twice; one status row per call."""
    name = _stored(spark, tables_dir)
    calls = []
    for call in (1, 2):
        existed = drop_cells_table(spark, name)
        calls.append((call, existed, spark.catalog.tableExists(name)))
    return spark.createDataFrame(calls, "call int, existed_before boolean, exists_after boolean")
