import pytest

from batchlens.operators import cells as C
from batchlens.plans import cells as P
from batchlens.sources import cell_store as S
from batchlens.sources import drop_table
from batchlens.sources import replacement as R
from tests.conftest import rows, write_tables

CELLS = "rowkey string, family string, qualifier string, value string"
CHANGES = "seq bigint, op string, rowkey string, family string, qualifier string, value string"

# Made-up people: row key, name, id, group and two scores.
PEOPLE = """
1   Odile   K-40  red    12  44
2   Bram    K-41  blue   33  91
21  Yusra   K-07  blue   58  59
3   Pelle   K-93  green   9  60
4   Noor    K-55  red    71  17
5   Fintan  K-62  grey   26  38
8   Zelda   K-18  green  47  99
"""


def _cells():
    out = []
    for key, name, sid, cls, und, prog in map(str.split, PEOPLE.split("\n")[1:-1]):
        out += [(key, "name", "name", name), (key, "info", "student_id", sid), (key, "info", "class", cls),
                (key, "score", "understanding", und), (key, "score", "programming", prog)]
    return out + [("10", "info", "note", "x"), ("39", "score", "programming", "n/a")]


CHANGE_LOG = [
    (5, "put", "1", "score", "programming", "90"),
    (3, "put", "1", "score", "programming", "10"),      # older put loses
    (7, "delete_row", "2", None, None, None),
    (6, "put", "2", "name", "name", "new"),            # before the row delete: gone
    (9, "put", "2", "info", "class", "9"),             # after the row delete: stays
    (8, "delete_family", "3", "score", None, None),
    (4, "put", "3", "score", "design", "1"),           # before the family delete: gone
    (10, "delete_cell", "4", "info", "class", None),
    (11, "put", "6", "score", "design", "77"),         # a new row
    (11, "put", "6", "score", "design", "77"),         # a copy of the same change
    (12, "put", "5", "extra", "x", "1"),               # undeclared family
    (13, "put", "5", "info", "class", None),           # null value
    (14, "upsert", "5", "info", "class", "1"),         # unknown op
    (15, "delete_cell", "5", "info", None, None),      # missing qualifier
]


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, {"cells": (_cells(), CELLS), "cell_changes": (CHANGE_LOG, CHANGES)})


def test_views(spark, tables):
    scan = P.cells_scan(spark, tables).collect()
    assert [r.rowkey for r in scan] == ["1", "10", "2", "21", "3", "39", "4", "5", "8"]
    assert scan[1].asDict() == {"rowkey": "10", "name": None, "student_id": None, "class": None,
                                "understanding": None, "programming": None}
    assert [r.rowkey for r in P.cells_scan_range(spark, tables).collect()] == ["2", "21", "3", "39"]
    assert [r.rowkey for r in P.cells_scan_filter(spark, tables).collect()] == ["2", "3"]
    got = {r.rowkey: dict(r.cells) for r in P.cells_get_rows(spark, tables).collect()}
    assert set(got) == {"1", "2", "3", "4", "5", "10"}
    assert got["1"]["score:programming"] == "44"
    cols = {r.rowkey for r in P.cells_get_columns(spark, tables).collect()}
    assert cols == {"1", "2", "3", "4", "5"}


def test_apply_changes_last_write_wins(spark, tables):
    after = {(r.rowkey, r.family, r.qualifier): r.value for r in P.cells_apply_changes(spark, tables).collect()}
    assert after[("1", "score", "programming")] == "90"
    assert [k for k in after if k[0] == "2"] == [("2", "info", "class")]
    assert after[("2", "info", "class")] == "9"
    assert not [k for k in after if k[0] == "3" and k[1] == "score"]
    assert ("3", "name", "name") in after
    assert ("4", "info", "class") not in after and ("4", "info", "student_id") in after
    assert after[("6", "score", "design")] == "77"
    assert after[("5", "info", "class")] == "grey"
    assert len(after) == 37 - 5 + 1 - 2 - 1 + 1
    rejected = {r.seq: r.reason for r in P.cells_rejected_changes(spark, tables).collect()}
    assert rejected == {12: "family", 13: "missing", 14: "op", 15: "missing"}


def _store(spark, tables):
    name = f"{P.work_database(spark)}.cells"
    S.create_cells_table(spark, name)
    S.store_cells(spark, name, P.cells_table(spark, tables))
    return name


def test_apply_twice_is_stable(spark, tables, tmp_dir):
    name, changes = _store(spark, tables), P.changes_table(spark, tables)
    first = rows(S.apply_cell_changes(spark, name, changes, f"{tmp_dir}/rejects"))
    assert rows(S.apply_cell_changes(spark, name, changes, f"{tmp_dir}/rejects")) == first
    S.fold_changes(spark, name)
    assert rows(S.read_cells(spark, name)) == rows(spark.table(name).select(C.CELL_COLUMNS)) == first


def test_stored_deletes_and_put(spark, tables):
    deleted = rows(P.cells_delete_rows(spark, tables))
    assert not [r for r in deleted if r[0] == "2"] and len(deleted) == 32
    no_score = P.cells_delete_family(spark, tables)
    assert {r.family for r in no_score.collect()} == {"name", "info"}
    put = {(r.rowkey, r.family, r.qualifier): r.value for r in P.cells_put(spark, tables).collect()}
    assert put[("5", "score", "programming")] == "90" and len(put) == 37
    drops = [tuple(r) for r in P.cells_drop_table(spark, tables).collect()]
    assert drops == [(1, True, False), (2, False, False)]
    created = {r.family: r.cells for r in P.cells_create_table(spark, tables).collect()}
    assert created == {"name": 7, "info": 15, "score": 15}


def test_put_rejects_bad_input(spark):
    cells = spark.createDataFrame(_cells(), CELLS)
    with pytest.raises(Exception, match="invalid put"):
        C.cells_put(cells, "1", "extra", "q", "v").collect()
    with pytest.raises(Exception, match="invalid put"):
        C.cells_put(cells, "1", "info", "q", None).collect()
    twice = C.cells_put(C.cells_put(cells, "1", "info", "q", "v"), "1", "info", "q", "v")
    assert twice.count() == len(_cells()) + 1


def test_a_small_change_leaves_all_other_files(spark, tables):
    name = _store(spark, tables)
    files = set(spark.table(name).inputFiles())
    after = {tuple(r)[:3]: r.value for r in S.put_stored(spark, name, "5", "score", "programming", "1").collect()}
    assert after["5", "score", "programming"] == "1" and len(after) == 37
    left = S.delete_rows_stored(spark, name, spark.createDataFrame([("5",), ("none",), (None,)], "rowkey string"))
    assert len(rows(left)) == 32 and not left.where("rowkey = '5'").count()
    assert S.put_stored(spark, name, "5", "name", "name", "back").where("rowkey = '5'").count() == 1
    assert set(spark.table(name).inputFiles()) == files
    changes = spark.table(R.table_properties(spark, name)[S.CHANGES])
    assert changes.count() == 4


def test_folding_rewrites_touched_families_in_row_key_order(spark):
    name = f"{P.work_database(spark)}.cells"
    S.create_cells_table(spark, name)
    S.store_cells(spark, name, spark.createDataFrame([("1", "name", "name", "x")], CELLS))
    names = spark.table(name).inputFiles()
    many = spark.range(3000).selectExpr("cast(id * 7919 % 3000 as string) rowkey", "'info' family", "'note' qualifier", "'x' value", "id seq", "'put' op")
    S.write_changes(spark, name, many)
    before = rows(S.read_cells(spark, name))
    assert S.fold_if_large(spark, name) and not S.fold_if_large(spark, name)
    assert rows(spark.table(name).select(C.CELL_COLUMNS)) == before and len(before) == 3001
    files = spark.table(name).inputFiles()
    assert set(names) < set(files)
    for file in files:
        keys = [r.rowkey for r in spark.read.parquet(file).select("rowkey").collect()]
        assert keys == sorted(keys)
    assert spark.table(R.table_properties(spark, name)[S.CHANGES]).isEmpty()


@pytest.mark.parametrize("when", ["in", "after"])
@pytest.mark.parametrize("whole", [True, False])
def test_a_stopped_fold_loses_no_cell(spark, tables, monkeypatch, when, whole):
    name = _store(spark, tables)
    S.write_changes(spark, name, spark.createDataFrame([(1, "put", "5", f, "q", "new") for f in (["name", "info", "score"] if whole else ["score"])], CHANGES))
    before, write = rows(S.read_cells(spark, name)), R.write_staged

    def stop(spark, table, layout, partition):
        if when == "after":
            write(spark, table, layout, partition)
        else:
            spark.sql(f"TRUNCATE TABLE {table}" + ("" if whole else " PARTITION (family = 'score')"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(R, "write_staged", stop)
        with pytest.raises(KeyboardInterrupt):
            S.fold_changes(spark, name)
    assert rows(S.read_cells(spark, name)) == before
    after = rows(S.put_stored(spark, name, "77", "score", "design", "5"))
    assert sorted([*before, ("77", "score", "design", "5")], key=repr) == after
    S.fold_changes(spark, name)
    assert rows(S.read_cells(spark, name)) == rows(spark.table(name).select(C.CELL_COLUMNS)) == after


def test_a_batch_counts_only_when_it_is_complete(spark, tables, monkeypatch):
    name = _store(spark, tables)
    before = rows(S.read_cells(spark, name))
    with monkeypatch.context() as patch:
        patch.setattr(S, "_set", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            S.put_stored(spark, name, "5", "info", "class", "lost")
    assert rows(S.read_cells(spark, name)) == before
    assert ("5", "info", "class", "kept") in rows(S.put_stored(spark, name, "5", "info", "class", "kept"))


@pytest.mark.parametrize("drop", [S.drop_cells_table, drop_table])
def test_no_cell_of_a_dropped_store_returns(spark, tables, monkeypatch, drop):
    name = _store(spark, tables)
    S.put_stored(spark, name, "5", "info", "class", "old")
    with monkeypatch.context() as patch:
        patch.setattr(R, "write_staged", lambda *_: spark.sql(f"TRUNCATE TABLE {name}") and 1 / 0)
        with pytest.raises(ZeroDivisionError):
            S.fold_changes(spark, name)
    assert drop(spark, name)
    S.create_cells_table(spark, name)
    assert rows(S.put_stored(spark, name, "1", "info", "class", "new")) == [("1", "info", "class", "new")]


def test_deleted_family_stays_away(spark, tables):
    name = _store(spark, tables)
    S.put_stored(spark, name, "5", "score", "programming", "1")
    assert S.delete_family_stored(spark, name, "score").where("family = 'score'").isEmpty()
    assert S.put_stored(spark, name, "5", "info", "class", "1").where("family = 'score'").isEmpty()
    with pytest.raises(Exception, match="invalid put"):
        S.put_stored(spark, name, "5", "score", "programming", "1").collect()


def test_history_ends_in_the_present(spark):
    cells = spark.createDataFrame([("1", "name", "name", "old"), ("2", "score", "x", "7"), ("3", "info", "class", "c")], CELLS)
    changes = [
        (9, "put", "1", "name", "name", "newest"), (4, "put", "1", "name", "name", "new"), (4, "put", "1", "name", "name", "new"),
        (6, "delete_row", "1", None, None, None), (5, "delete_family", "2", "score", None, None), (7, "put", "2", "score", "x", "7"),
        (8, "delete_cell", "2", "score", "y", None), (2, "put", "2", "extra", "x", "refused"), (3, "put", "2", "info", "class", None),
    ]
    log = spark.createDataFrame(changes, CHANGES)
    history = C.cell_history(cells, log)
    assert rows(history) == sorted([
        ("1", "name", "name", "old", None, 4), ("1", "name", "name", "new", 4, 6), ("1", "name", "name", "newest", 9, None),
        ("2", "score", "x", "7", None, 5), ("2", "score", "x", "7", 7, None), ("3", "info", "class", "c", None, None),
    ], key=repr)
    assert rows(history.where("to_seq is null"), *C.CELL_COLUMNS) == rows(C.apply_changes(cells, log)[0], *C.CELL_COLUMNS)
