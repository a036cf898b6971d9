import datetime

import pytest

from batchlens.plans.cells import work_database
from batchlens.sources import traffic_archive as A
from tests.conftest import rows

DAY = 86_400_000


def _line(time, phone, up, down):
    return f"{time}\t{phone}\tmac\tip\t\t\t1\t{up}\t{down}\t200"


FIRST = [_line(5, "a", 1, 2), _line(DAY - 1, "", 3, 4), _line(DAY, "a", 5, 6), "short\tline"]
# delivered again, late for the first day, and without a usable time
SECOND = [FIRST[0], _line(7, "b", 10, 20), _line(-5, "a", 1, 1), _line(253402300800000, "a", 1, 1), _line("+5", "a", 1, 1), _line(3 * DAY, "a", "x", 1)]


def _lines(spark, file, lines):
    return spark.createDataFrame([(file, 10 * k, line) for k, line in enumerate(lines)], "log_file string, byte_offset bigint, line string")


@pytest.fixture()
def archive(spark):
    name = f"{work_database(spark)}.traffic"
    assert A.create_archive(spark, name) and not A.create_archive(spark, name)
    return name


def _files(spark, name, condition="true"):
    spark.sql(f"REFRESH TABLE {name}")
    return set(spark.table(name).where(condition).inputFiles())


def test_each_event_is_stored_once_on_its_day(spark, archive):
    assert A.load_traffic(spark, archive, _lines(spark, "one", FIRST)) == 3
    next_day = _files(spark, archive, "day = '1970-01-02'")
    assert A.load_traffic(spark, archive, _lines(spark, "two", SECOND)) == 1
    assert _files(spark, archive, "day = '1970-01-02'") == next_day
    stored = _files(spark, archive) | _files(spark, f"{archive}__rejects")
    for file, lines in (("two", SECOND), ("one", FIRST)):
        assert A.load_traffic(spark, archive, _lines(spark, file, lines)) == 0
    assert _files(spark, archive) == {f for f in stored if "__rejects" not in f}
    want = [(datetime.date(1970, 1, 1), 3, 3, 14, 26), (datetime.date(1970, 1, 2), 1, 1, 5, 6)]
    assert rows(A.daily_traffic(spark.table(archive))) == want
    refused = [("one", 30, "short"), ("two", 20, "time"), ("two", 30, "time"), ("two", 40, "time"), ("two", 50, "upflow")]
    assert rows(spark.table(f"{archive}__rejects"), "log_file", "byte_offset", "reason") == refused


def test_many_small_loads_leave_few_files(spark, archive, monkeypatch):
    monkeypatch.setattr(A, "MOST_FILES", 2)
    for k in range(4):
        A.load_traffic(spark, archive, _lines(spark, f"log {k}", [_line(k, "a", 1, 1)]))
        assert len(_files(spark, archive)) <= 2
    assert rows(A.daily_traffic(spark.table(archive))) == [(datetime.date(1970, 1, 1), 4, 1, 4, 4)]


def test_empty_load(spark, archive):
    assert A.load_traffic(spark, archive, _lines(spark, "none", FIRST).limit(0)) == 0
    assert A.daily_traffic(spark.table(archive)).count() == 0
