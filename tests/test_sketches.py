from batchlens.operators import sketches as H
from batchlens.plans import sketches as P
from batchlens.session import fresh_path, fresh_table_name

VISITS = "userid int, media string, daytime int"
# By rule: on day d of the month, visitors d, d + 1 and 2 * d come, each of them twice.
DAYS = range(1, 9)
VISITORS = {20270100 + day: {day, day + 1, 2 * day} for day in DAYS}


def test_load_merge_and_reload(spark):
    visits = [(user, "north", day) for day, users in VISITORS.items() for user in users] * 2
    visits = spark.createDataFrame([*visits, (None, "north", 20270103), (None, "south", None), (50, "North ", 20270103)], VISITS)
    name = fresh_table_name("sk")
    table = P.load_visit_sketches(visits, name, fresh_path(spark, name))
    assert table.count() == len(DAYS) + 2
    day = {r.media: r.daily_unique_users for r in H.unique_users_on(table, 20270103).collect()}
    assert day == {"north": len(VISITORS[20270103]), "North ": 1}
    period = {r.media: r.unique_users for r in H.sketch_estimates(table, ["media"], "unique_users").collect()}
    assert period == {"north": len(set().union(*VISITORS.values())), "North ": 1, "south": 0}
    again = P.load_visit_sketches(visits, name)
    assert again.count() == 2 * (len(DAYS) + 2)
    assert {r.media: r.unique_users for r in H.sketch_estimates(again, ["media"], "unique_users").collect()} == period


def test_estimates_close_to_exact(spark, data_dir):
    from pyspark.sql import functions as F

    tables = f"{data_dir}/sf0.01"
    exact = {(r.daytime, r.media): r.unique_users for r in P.daily_unique_users_exact(spark, tables).collect()}
    sketched = {(r.begindate, r.media) for r in P.visit_sketch_load(spark, tables).collect()}
    assert sketched == set(exact)
    visits = spark.read.parquet(f"{tables}/media_visits.parquet")
    truth = {r.media: r.n for r in visits.groupBy("media").agg(F.count_distinct("userid").alias("n")).collect()}
    merged = {r.media: r.unique_users for r in P.sketch_merge_period(spark, tables).collect()}
    assert set(merged) == set(truth)
    for media, n in truth.items():
        assert abs(merged[media] - n) <= max(2, 0.1 * n)
    daily = {r.media: r.daily_unique_users for r in P.daily_unique_users(spark, tables).collect()}
    assert daily
    for media, n in daily.items():
        want = exact[(20260321, media)]
        assert abs(n - want) <= max(2, 0.1 * want)


def test_merged_sketches_can_be_stored_coarser(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    plain = {r.media: r.unique_users for r in P.sketch_merge_period(spark, tables).collect()}
    name = fresh_table_name("media_sketches")
    stored = {r.media: r.unique_users for r in P.sketch_merge_period(spark, tables, store_as=name).collect()}
    assert stored == plain
    assert spark.table(name).columns == ["media", "hll"]
    assert spark.table(name).count() == len(plain)
