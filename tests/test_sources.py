import os
from batchlens.sources.tables import create_table, drop_table, insert_select, insert_values, scan_table


def test_table_lifecycle(spark):
    name = "lifecycle_case"
    drop_table(spark, name)
    assert create_table(spark, name, "userid int, media string, daytime int")
    assert not create_table(spark, name, "x int")
    insert_values(spark, name, [(1, "m1", 20260321)])
    insert_select(spark.createDataFrame([(2, "m2", 5)], "a int, b string, c int"), name)
    assert sorted(tuple(r) for r in scan_table(spark, name).collect()) == [(1, "m1", 20260321), (2, "m2", 5)]
    assert drop_table(spark, name) and not drop_table(spark, name)
