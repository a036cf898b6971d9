"""Sparse wide-column data as a long table of cells.

A cell is ``(rowkey, family, qualifier, value)``, all strings, one value per
cell and no history. Row keys compare as text (``"10" < "2"``). A row is
shown as a ``family:qualifier`` map or pivoted into named columns.

Changes arrive as a log ``(seq, op, rowkey, family, qualifier, value)`` with
``op`` one of ``put``, ``delete_cell``, ``delete_family`` and ``delete_row``.
For every cell the change with the largest ``seq`` touching it decides, so
the result does not depend on arrival order; stored cells are older than
every change. Resolution uses only per-key maxima, which combine in any
order and make re-applying a batch harmless.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["rowkey", "family", "qualifier"]
CELL_COLUMNS = [*CELL_KEY, "value"]
CHANGE_COLUMNS = ["seq", "op", "rowkey", "family", "qualifier", "value"]
DEFAULT_FAMILIES = ("name", "info", "score")

# The five columns shown by row views: output name -> (family, qualifier).
STUDENT_COLUMNS: Mapping[str, tuple[str, str]] = {
    "name": ("name", "name"),
    "student_id": ("info", "student_id"),
    "class": ("info", "class"),
    "understanding": ("score", "understanding"),
    "programming": ("score", "programming"),
}


def _key(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    return rows.select(*cols).distinct()


def cells_get(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """``(rowkey, cells)``: every cell of each asked row as a ``family:qualifier`` map.

    Absent keys give no row.
    """
    hit = cells.join(_key(keys, ["rowkey"]), "rowkey", "left_semi")
    return hit.groupBy("rowkey").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier"), F.col("value")))
        ).alias("cells")
    )


def pivot_rows(cells: DataFrame, columns: Mapping[str, tuple[str, str]] = STUDENT_COLUMNS) -> DataFrame:
    """``(rowkey, *columns)``: one row per row key, null where a cell is absent."""
    picks = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    return cells.groupBy("rowkey").agg(*picks)


def cells_get_columns(
    cells: DataFrame, keys: DataFrame, columns: Mapping[str, tuple[str, str]] = STUDENT_COLUMNS
) -> DataFrame:
    """Asked rows pivoted into ``columns``; a row with none of them still appears, all null."""
    return pivot_rows(cells.join(_key(keys, ["rowkey"]), "rowkey", "left_semi"), columns)


def key_range(start: str | None, stop: str | None) -> Column:
    """``start <= rowkey < stop`` in text order; a None or empty bound is open."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("rowkey") >= start)
    if stop:
        cond = cond & (F.col("rowkey") < stop)
    return cond


def cells_scan(cells: DataFrame, columns: Mapping[str, tuple[str, str]] = STUDENT_COLUMNS) -> DataFrame:
    """Every row pivoted into ``columns``, in row-key order."""
    return pivot_rows(cells, columns).orderBy("rowkey")


def cells_scan_range(
    cells: DataFrame,
    start: str | None,
    stop: str | None,
    columns: Mapping[str, tuple[str, str]] = STUDENT_COLUMNS,
    predicate: Column | None = None,
) -> DataFrame:
    """Rows with ``start <= rowkey < stop``, pivoted and in key order.

    The key range is a plain filter on the cells, so it reaches the Parquet
    scan. ``predicate`` filters the pivoted rows; without it the range scan
    is returned as is.
    """
    rows = pivot_rows(cells.filter(key_range(start, stop)), columns)
    if predicate is not None:
        rows = rows.filter(predicate)
    return rows.orderBy("rowkey")


def cells_delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells whose row key is not among ``keys``."""
    return cells.join(_key(keys, ["rowkey"]), "rowkey", "left_anti").select(*CELL_COLUMNS)


def cells_delete_family(cells: DataFrame, family: str) -> DataFrame:
    """Cells of every family but ``family``."""
    return cells.filter(F.col("family") != family)


def cells_delete_qualifier(cells: DataFrame, cell_keys: DataFrame) -> DataFrame:
    """Cells not named by ``cell_keys`` (rowkey, family, qualifier)."""
    return cells.join(_key(cell_keys, CELL_KEY), CELL_KEY, "left_anti").select(*CELL_COLUMNS)


def require_valid_puts(puts: DataFrame, families: Iterable[str]) -> DataFrame:
    """Fail evaluation on a put with a null field or an undeclared family."""
    declared = list(families)
    ok = (
        F.col("rowkey").isNotNull() & F.col("family").isNotNull() & F.col("qualifier").isNotNull()
        & F.col("value").isNotNull() & F.col("family").isin(declared)
    )
    check = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid put (null field or undeclared family): "), F.to_json(F.struct("*"))))
    )
    return puts.filter(check)


def cells_put_batch(cells: DataFrame, puts: DataFrame, families: Iterable[str] = DEFAULT_FAMILIES) -> DataFrame:
    """Insert or replace many cells; within the batch the largest ``seq`` of a cell wins."""
    latest = (
        require_valid_puts(puts, families)
        .groupBy(*CELL_KEY)
        .agg(F.max_by("value", "seq").alias("value"))
    )
    return cells.join(latest.select(*CELL_KEY), CELL_KEY, "left_anti").select(*CELL_COLUMNS).unionByName(latest)


def cells_put(
    cells: DataFrame, rowkey: str, family: str, qualifier: str, value: str | None,
    families: Iterable[str] = DEFAULT_FAMILIES,
) -> DataFrame:
    """Insert or replace one cell."""
    put = cells.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("seq"),
        F.lit(rowkey).cast("string").alias("rowkey"),
        F.lit(family).cast("string").alias("family"),
        F.lit(qualifier).cast("string").alias("qualifier"),
        F.lit(value).cast("string").alias("value"),
    )
    return cells_put_batch(cells, put, families)


def change_reason(families: Iterable[str]) -> Column:
    """Why a change cannot be applied: ``op``, ``missing`` or ``family``; null when valid."""
    declared = list(families)
    op, fam, qual, val = (F.col(c) for c in ("op", "family", "qualifier", "value"))
    missing = (
        ((op == "put") & (fam.isNull() | qual.isNull() | val.isNull()))
        | ((op == "delete_cell") & (fam.isNull() | qual.isNull()))
        | ((op == "delete_family") & fam.isNull())
        | F.col("rowkey").isNull()
    )
    return (
        F.when(op.isNull() | ~op.isin("put", "delete_cell", "delete_family", "delete_row"), F.lit("op"))
        .when(missing, F.lit("missing"))
        .when(fam.isNotNull() & ~fam.isin(declared), F.lit("family"))
    )


def classify_changes(changes: DataFrame, families: Iterable[str] = DEFAULT_FAMILIES) -> DataFrame:
    """One row per distinct ``seq`` with ``reason`` (null when the change is valid)."""
    return changes.select(*CHANGE_COLUMNS).dropDuplicates(["seq"]).withColumn("reason", change_reason(families))


def rejected_changes(changes: DataFrame, families: Iterable[str] = DEFAULT_FAMILIES) -> DataFrame:
    """Changes that cannot be applied, with their reason."""
    return classify_changes(changes, families).filter(F.col("reason").isNotNull())


def latest_events(valid: DataFrame) -> DataFrame:
    """The newest change per target: a cell, a (row, family) or a row.

    ``(rowkey, family, qualifier, seq, op, value)``; family and qualifier are
    null for coarser targets. Only a maximum per key is kept, so events can be
    folded in any order and batch.
    """
    target_family = F.when(F.col("op") == "delete_row", F.lit(None).cast("string")).otherwise(F.col("family"))
    target_qualifier = F.when(F.col("op").isin("put", "delete_cell"), F.col("qualifier")).otherwise(
        F.lit(None).cast("string")
    )
    targeted = valid.select(
        "rowkey",
        target_family.alias("family"),
        target_qualifier.alias("qualifier"),
        F.struct("seq", "op", "value").alias("ev"),
    )
    return targeted.groupBy(*CELL_KEY).agg(F.max_by("ev", "ev.seq").alias("ev")).select(*CELL_KEY, "ev.*")


def resolve_cells(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the newest events to stored cells: the surviving cells with their values.

    A cell's fate is its newest cell event (put or delete_cell) compared with
    the newest delete of its (row, family) and of its row. Stored cells with
    no event survive unless a family or row delete touches them.
    """
    cell_ev = events.filter(F.col("qualifier").isNotNull()).select(
        *CELL_KEY, F.col("seq").alias("cell_seq"), "op", F.col("value").alias("new_value")
    )
    fam_del = events.filter(F.col("family").isNotNull() & F.col("qualifier").isNull()).select(
        "rowkey", "family", F.col("seq").alias("fam_seq")
    )
    row_del = events.filter(F.col("family").isNull()).select("rowkey", F.col("seq").alias("row_seq"))
    merged = (
        cells.select(*CELL_KEY, F.col("value").alias("old_value"))
        .join(cell_ev, CELL_KEY, "full_outer")
        .join(fam_del, ["rowkey", "family"], "left")
        .join(row_del, "rowkey", "left")
    )
    kill = F.greatest("fam_seq", "row_seq")
    put_wins = (F.col("op") == "put") & (kill.isNull() | (F.col("cell_seq") > kill))
    untouched = F.col("cell_seq").isNull() & kill.isNull()
    return merged.filter(put_wins | untouched).select(
        *CELL_KEY, F.when(put_wins, F.col("new_value")).otherwise(F.col("old_value")).alias("value")
    )


def apply_changes(
    cells: DataFrame, changes: DataFrame, families: Iterable[str] = DEFAULT_FAMILIES
) -> tuple[DataFrame, DataFrame]:
    """``(new_cells, rejected)``: the cells after a change batch, and the changes refused."""
    classified = classify_changes(changes, families)
    valid = classified.filter(F.col("reason").isNull()).drop("reason")
    rejected = classified.filter(F.col("reason").isNotNull())
    return resolve_touched(cells, latest_events(valid)), rejected


def cell_history(cells: DataFrame, changes: DataFrame, families: Iterable[str] = DEFAULT_FAMILIES) -> DataFrame:
    """Every value that a cell ever held: ``(*CELL_KEY, value, from_seq, to_seq)``.

    ``from_seq`` is the put that began a value, null for one stored before all changes;
    ``to_seq`` is the next change of the cell, its family or its row, null if there is
    none. Changes that cannot be applied are passed over. A row's changes are walked
    once from the newest to the oldest; rows without changes take no part in that.
    """
    valid = classify_changes(changes, families).filter(F.col("reason").isNull()).select(*CHANGE_COLUMNS)
    touched = valid.select("rowkey").distinct()
    before = cells.select(F.lit(None).cast("bigint").alias("seq"), F.lit("put").alias("op"), *CELL_COLUMNS)
    events = before.join(touched, "rowkey", "left_semi").unionByName(valid)

    def next_seq(keys: list[str], *ops: str) -> Column:
        # stored cells come last, where all changes are behind them
        newer = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("seq")).rowsBetween(Window.unboundedPreceding, -1)
        return F.min(F.when(F.col("op").isin(*ops), F.col("seq"))).over(newer)

    ends = F.least(next_seq(["rowkey"], "delete_row"), next_seq(["rowkey", "family"], "delete_family"), next_seq(CELL_KEY, "put", "delete_cell"))
    columns = [*CELL_COLUMNS, F.col("seq").alias("from_seq"), "to_seq"]
    changed = events.withColumn("to_seq", ends).filter(F.col("op") == "put").select(*columns)
    untouched = before.join(touched, "rowkey", "left_anti").withColumn("to_seq", F.lit(None).cast("bigint")).select(*columns)
    return changed.unionByName(untouched)


def resolve_touched(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Like :func:`resolve_cells`, but only rows named by an event go through the resolution.

    The store is split by a semi and an anti join on the touched row keys
    (a set the size of the change batch, which adaptive execution can
    broadcast), so rows no change names pass through without the full
    outer join.
    """
    touched = events.select("rowkey").distinct()
    affected = cells.join(touched, "rowkey", "left_semi")
    untouched = cells.join(touched, "rowkey", "left_anti").select(*CELL_COLUMNS)
    return resolve_cells(affected, events).unionByName(untouched)
