import os

import pytest
from tests.conftest import rows, write_tables

SCHEMA = "log_file string, byte_offset bigint, line string"


def _line(phone, up, down, extra=("200",)):
    return "\t".join(["1772409605431", phone, "mac", "ip", "", "", "1", up, down, *extra])


# Made-up log lines for the test, including malformed ones.
LINES = [
    ("a.log", 0, _line("0100", "10", "20")),
    ("a.log", 50, _line("0100", "1", "2")),
    ("a.log", 99, _line("0200", "0", "5")),
    ("b.log", 0, _line("0200", "+5", "-5", ("200", "x", "y"))),
    ("b.log", 40, _line("", "3", "4")),
    ("b.log", 80, "\t".join(["t", "p", "m", "i", "", "", "1", "7"])),
    ("b.log", 90, _line("0300", "", "1")),
    ("b.log", 95, _line("0300", " 5", "1")),
    ("b.log", 97, _line("0300", "1", "5.0")),
    ("b.log", 98, _line("0300", "1", "99999999999999999999")),
    ("b.log", 99, _line("0300", "1", "4488\r")),
    ("b.log", 100, _line("0400", "1", "2", ())),
]


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, {"flow_log": (LINES, SCHEMA)})


def test_failed_query_leaves_the_old_table(spark):
    from pyspark.sql import functions as F

    from batchlens.session import fresh_table_name
    from batchlens.sources import overwrite_table

    name = fresh_table_name("kept")
    overwrite_table(spark.range(3), name)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        overwrite_table(failing, name)
    assert spark.table(name).count() == 3
    overwrite_table(spark.range(2).withColumnRenamed("id", "n"), name)
    assert spark.table(name).columns == ["n"] and spark.table(name).count() == 2
