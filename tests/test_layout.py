import os

import pytest
from pyspark.sql import functions as F

from batchlens.operators import layout as L
from batchlens.plans import layout as P
from batchlens.plans.cells import work_database
from batchlens.session import fresh_table_name, stored
from batchlens.sources import replacement as R
from tests.conftest import write_tables

VISITS = "userid int, media string, daytime int"


@pytest.fixture(scope="module")
def tables(spark):
    # a skewed media value, a null media and repeated rows
    visits = [(i % 50, "hot" if i % 3 else f"m{i % 7}", 20260301 + i % 5) for i in range(3000)]
    visits += [(1, None, None)] * 30 + [(2, "m1", 20260303)] * 40
    ratings = [(i % 40, i % 90, i % 5 + 1) for i in range(2000)]
    return write_tables(spark, {"media_visits": (visits, VISITS), "ratings": (ratings, "user_id bigint, movie_id bigint, rating int")})


def test_distribute(spark, tables):
    by_key = P.distribute_by_key(spark, tables).first()
    assert by_key.rows_written == 3070 and 1 <= by_key.files <= 16 and by_key.max_files_per_key == 1
    spread = P.distribute_random(spark, tables).first()
    assert spread.files == 16 and spread.rows_written == 3070
    assert 3070 / 32 <= spread.min_rows <= spread.max_rows <= 3070 / 8


def test_shuffle_width_restored(spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = P.write_with_shuffle_partitions(spark, tables, 3).first()
    assert got.files <= 3 and spark.conf.get("spark.sql.shuffle.partitions") == before
    with pytest.raises(ZeroDivisionError):
        L.with_shuffle_partitions(spark, 2, lambda: 1 / 0)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_compact_keeps_rows(spark, tables):
    name = f"{work_database(spark)}.r"
    ratings = spark.read.parquet(f"{tables}/ratings.parquet")
    ratings.repartition(20).write.format("parquet").saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('purpose' = 'test')")
    status = P.compact_table_status(spark, name, 3).first()
    assert (status.files_before, status.files_after) == (20, 3)
    assert spark.table(name).exceptAll(ratings).count() == 0 and ratings.exceptAll(spark.table(name)).count() == 0
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props.get("purpose") == "test"
    auto = P.compact_table_auto_status(spark, name)
    assert auto[1] == 3 and auto[3] == 1 and auto[2] > 0
    assert L.auto_file_count(2**20) == 1 and L.auto_file_count(255 * 2**20) == 1 and L.auto_file_count(256 * 2**20) == 2


def test_compact_partition_leaves_siblings(spark, tables):
    name = f"{work_database(spark)}.v"
    visits = spark.read.parquet(f"{tables}/media_visits.parquet")
    visits.repartition(6).write.format("parquet").partitionBy("daytime").saveAsTable(name)
    files_before = set(spark.table(name).filter(F.col("daytime") != 20260302).inputFiles())
    status = {r.daytime: (r.files_before, r.files_after) for r in P.compact_partition_status(spark, name, "daytime", 20260302, 1).collect()}
    assert status[20260302][1] == 1
    assert all(b == a for d, (b, a) in status.items() if d != 20260302)
    assert None in status
    spark.sql(f"REFRESH TABLE {name}")
    assert files_before == set(spark.table(name).filter(F.col("daytime") != 20260302).inputFiles())
    assert spark.table(name).exceptAll(visits.select(*spark.table(name).columns)).count() == 0
    assert spark.table(name).count() == visits.count()


def test_insert_single_file_and_coalesce(spark, tables, tmp_dir):
    got = P.insert_single_file(spark, tables).first()
    assert (got.rows_inserted, got.files_written) == (2000, 1)
    spark.read.parquet(f"{tables}/ratings.parquet").repartition(12).write.parquet(f"{tmp_dir}/r12")
    merged = P.coalesce_files(spark, f"{tmp_dir}/r12", 4).first()
    assert merged.rows_written == 2000 and 1 <= merged.files <= 4


def _as_is(rows):
    return rows


def _stopped(spark, name, when, partition=None):
    """Leave a table as a compaction does that is killed before, in or after the overwrite of its files."""
    rows = R.partition_rows(spark, name, partition)
    R.stage_rows(spark, name, rows, partition, None)
    folder = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type.removeprefix("file:")
    if when == "in":
        R.write_staged(spark, name, lambda rows: rows.repartition(4), partition)
        files = [f.removeprefix("file://") for f in R.partition_rows(spark, name, partition).inputFiles()]
        for file in files[:2]:
            os.remove(file)
        os.makedirs(f"{folder}/_temporary/0")
    elif when == "after":
        R.write_staged(spark, name, _as_is, partition)


def _same_rows(spark, name, expected):
    spark.sql(f"REFRESH TABLE {name}")
    now = spark.table(name).select(expected.columns)
    return now.exceptAll(expected).isEmpty() and expected.exceptAll(now).isEmpty()


@pytest.fixture()
def numbers(spark):
    """A table of 100 rows in ten files, in two partitions of one day each."""
    name = f"{work_database(spark)}.{fresh_table_name('numbers')}"
    rows = spark.range(100).selectExpr("id", "cast(id % 7 as string) word", "date'2026-03-02' + cast(id % 2 as int) day")
    rows.repartition(5).write.format("parquet").partitionBy("day").saveAsTable(name)
    return name


@pytest.mark.parametrize("when", ["before", "in", "after"])
@pytest.mark.parametrize("partition", [None, {"day": "2026-03-02"}])
def test_a_killed_compaction_is_finished_by_the_next(spark, numbers, when, partition):
    expected = stored(spark.table(numbers), "expected")
    _stopped(spark, numbers, when, partition)
    L._compact(spark, numbers, 1, partition)
    assert _same_rows(spark, numbers, expected)
    assert not spark.catalog.tableExists(R.stage_name(numbers, partition))


@pytest.mark.parametrize("when", ["before", "after"])
def test_rows_added_after_a_killed_compaction_stay(spark, numbers, when):
    _stopped(spark, numbers, when)
    spark.sql(f"INSERT INTO {numbers} VALUES (500, 'new', date'2026-03-02')")
    expected = stored(spark.table(numbers), "expected")
    L.compact_table(spark, numbers, 1)
    assert expected.count() == 101 and _same_rows(spark, numbers, expected)


@pytest.mark.parametrize("when", ["before", "in", "after"])
@pytest.mark.parametrize("change", ["update", "delete", "add"])
def test_no_row_returns_or_is_lost_if_the_table_changed(spark, numbers, when, change):
    """Where nobody can tell what happened, compaction stops with an error and keeps both."""
    _stopped(spark, numbers, when)
    spark.sql(f"REFRESH TABLE {numbers}")
    if change == "add":
        spark.sql(f"INSERT INTO {numbers} VALUES (500, 'new', date'2026-03-02')")
    else:
        changed = stored(spark.table(numbers).selectExpr("id + 1000 id", "word", "day").where("true" if change == "update" else "false"), "changed")
        spark.sql(f"TRUNCATE TABLE {numbers}")
        changed.write.insertInto(numbers)
    expected = stored(spark.table(numbers), "expected")
    try:
        L.compact_table(spark, numbers, 1)
    except RuntimeError as error:
        assert "was changed after" in str(error)
        assert spark.table(R.stage_name(numbers)).count() == 100
    else:
        assert (when, change) in {("before", "add"), ("after", "add")}
    assert _same_rows(spark, numbers, expected)


@pytest.mark.parametrize("old_files_gone", [False, True])
def test_a_failed_overwrite_can_be_repeated(spark, numbers, monkeypatch, old_files_gone):
    expected = stored(spark.table(numbers), "expected")

    def fail(*_):
        if old_files_gone:
            spark.sql(f"TRUNCATE TABLE {numbers}")
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(R, "write_staged", fail)
        with pytest.raises(OSError, match="disk full"):
            L.compact_table(spark, numbers, 1)
    assert spark.catalog.tableExists(R.stage_name(numbers)) == old_files_gone
    L.compact_table(spark, numbers, 1)
    assert _same_rows(spark, numbers, expected)


def test_partitions_have_stages_of_their_own(spark):
    name = f"{work_database(spark)}.named"
    spark.sql(f"CREATE TABLE {name} (id INT, k STRING) USING parquet PARTITIONED BY (k)")
    spark.sql(f"INSERT INTO {name} VALUES (1, 'a-b'), (2, 'a_b'), (3, NULL), (4, 'it\\'s')")
    expected = stored(spark.table(name), "expected")
    _stopped(spark, name, "before", {"k": "a-b"})
    for value in ("a_b", None, "it's", "a-b"):
        assert L.compact_partition(spark, name, {"k": value}, 1) == (1, 1)
        assert _same_rows(spark, name, expected)


def test_random_spread_is_even_with_one_hot_key(spark):
    rows = [(i % 7, "hot", 20260321) for i in range(4000)]
    df = spark.createDataFrame(rows, VISITS)
    sizes = [r["count"] for r in L.distribute_random(df, 16, 7).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 16 and sum(sizes) == 4000
    assert 4000 / 32 <= min(sizes) <= max(sizes) <= 4000 / 8
