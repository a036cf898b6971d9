import os

import pytest

from batchlens.operators import cells as C
from batchlens.plans.cells import work_database
from batchlens.sources import cell_store as S
from batchlens.streaming import cells as SC
from batchlens.streaming import jobs as J
from batchlens.streaming.sinks import parquet_stream, read_latest

LOG = "log_file string, byte_offset bigint, line string"


def _line(ms, phone, up, down):
    return "\t".join([str(ms), phone, "mac", "ip", "", "", "1", up, down, "200"])


def _arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_traffic_totals_survive_restart_and_quarantine(spark, tmp_dir):
    src, out, bad = (os.path.join(tmp_dir, n) for n in ("src", "out", "bad"))
    ck1, ck2 = os.path.join(tmp_dir, "ck1"), os.path.join(tmp_dir, "ck2")
    hour = 3_600_000
    first = [("a", 0, _line(0, "p1", "1", "2")), ("a", 1, _line(0, "p2", "5", "5")), ("a", 2, "short\tline")]
    second = [("b", 0, _line(hour, "p1", "10", "20")), ("b", 1, _line(hour, "p1", "x", "1"))]
    for rows in (first, second):
        _arrive(spark, src, rows, LOG)
        stream = parquet_stream(spark, src, LOG, files_per_batch=1)
        _run([J.traffic_totals(stream, out, ck1), J.quarantine_lines(stream, bad, ck2)])
    # a third start with nothing new changes nothing
    _run([J.traffic_totals(parquet_stream(spark, src, LOG), out, ck1)])
    totals = {r.phone: (r.upflow, r.downflow, r.sumflow) for r in read_latest(spark, out, J.TOTALS_SCHEMA, ["phone"]).collect()}
    assert totals == {"p1": (11, 22, 33), "p2": (5, 5, 10)}
    assert sorted((r.log_file, r.byte_offset, r.reason) for r in spark.read.parquet(bad).collect()) == [
        ("a", 2, "short"), ("b", 1, "upflow")]


def test_hourly_keeps_lines_beyond_lateness_apart(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    hour = 3_600_000
    _arrive(spark, src, [("a", 0, _line(10 * hour, "p", "1", "0"))], LOG)
    _run([J.traffic_hourly(parquet_stream(spark, src, LOG), out, ck, "1 hour")])
    # the watermark is now 9h; a line at 9h30 is still on time, one at 2h is too late
    _arrive(spark, src, [("b", 0, _line(9 * hour + hour // 2, "p", "2", "0")), ("b", 1, _line(2 * hour, "p", "4", "0")),
                        ("b", 2, _line("9" * 18, "p", "8", "0")), ("b", 3, _line(2**47, "q", "16", "0"))], LOG)
    _run([J.traffic_hourly(parquet_stream(spark, src, LOG), out, ck, "1 hour")])
    # a line from the far future is summed, but makes no later line late
    _arrive(spark, src, [("c", 0, _line(10 * hour, "p", "32", "0"))], LOG)
    _run([J.traffic_hourly(parquet_stream(spark, src, LOG), out, ck, "1 hour")])
    assert sorted(r.upflow for r in J.hourly_totals(spark, out).collect()) == [2, 16, 33]
    assert sorted((r.byte_offset, r.reason) for r in J.left_out_lines(spark, out).collect()) == [(1, "late"), (2, "time")]


def test_rating_stats_and_lookups_exactly_once(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    schema = "user_id bigint, movie_id bigint, rating int"
    _arrive(spark, src, [(1, 7, 5), (2, 7, None), (1, 7, 5)], schema)
    _run([J.rating_stats(parquet_stream(spark, src, schema), out, ck)])
    _arrive(spark, src, [(3, 7, 2), (3, 8, 4)], schema)
    _run([J.rating_stats(parquet_stream(spark, src, schema), out, ck)])
    stats = {r.movie_id: (r.n_ratings, r.sum_rating, r.avg_rating) for r in read_latest(spark, out, J.RATING_STATS_SCHEMA, ["movie_id"]).collect()}
    assert stats == {7: (3, 12, 4.0), 8: (1, 4, 4.0)}
    req_src, answers, ck2 = (os.path.join(tmp_dir, n) for n in ("req", "answers", "ck2"))
    directory = spark.createDataFrame([("S1", "Ann"), ("S2", None)], "student_no string, name string")
    rs = "request_id bigint, student_no string"
    for rows in ([(1, "S1"), (2, "S2")], [(3, "s1"), (4, None)]):
        _arrive(spark, req_src, rows, rs)
        _run([J.lookups(parquet_stream(spark, req_src, rs), directory, answers, ck2)])
    got = sorted(tuple(r) for r in spark.read.parquet(answers).collect())
    assert got == [(1, "S1", True, "Ann"), (2, "S2", True, "null"), (3, "s1", False, "null"), (4, None, False, "null")]


def test_visit_sketches_never_grow_on_repeats(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    schema = "userid int, media string, daytime int"
    for _ in range(2):
        _arrive(spark, src, [(1, "m", 1), (2, "m", 1), (None, None, None)], schema)
        _run([J.visit_sketches(parquet_stream(spark, src, schema), out, ck)])
    got = {(r.daytime, r.media): r.unique_users for r in read_latest(spark, out, J.VISIT_SKETCH_SCHEMA, ["daytime", "media"]).collect()}
    assert got == {(1, "m"): 2, (None, None): 0}


@pytest.mark.parametrize("measure_every", [1, 50])
def test_cell_changes_out_of_order(spark, tmp_dir, measure_every):
    src, rejects, ck = (os.path.join(tmp_dir, n) for n in ("src", "rejects", "ck"))
    name = f"{work_database(spark)}.cells"
    schema = "seq bigint, op string, rowkey string, family string, qualifier string, value string"
    cells = spark.createDataFrame(
        [("1", "info", "class", "1"), ("1", "name", "name", "a"), ("2", "info", "class", "2")],
        "rowkey string, family string, qualifier string, value string",
    )
    S.create_cells_table(spark, name)
    S.store_cells(spark, name, cells)
    # newer changes arrive first; the older ones must not win afterwards
    batches = [
        [(20, "delete_row", "1", None, None, None), (21, "put", "2", "info", "class", "9")],
        [(10, "put", "1", "info", "class", "7"), (15, "put", "2", "info", "class", "8"), (30, "put", "3", "score", "x", "1")],
        [(40, "delete_cell", "3", "score", "x", None), (41, "put", "4", "extra", "q", "1")],
    ]
    changes = []
    for rows in batches:
        changes += rows
        _arrive(spark, src, rows, schema)
        stream = parquet_stream(spark, src, schema, files_per_batch=1)
        _run([SC.apply_stream(stream, name, rejects, ck, measure_every=measure_every)])
    got = sorted(tuple(r) for r in S.read_cells(spark, name).collect())
    batch, _ = C.apply_changes(cells, spark.createDataFrame(changes, schema))
    assert got == sorted(tuple(r) for r in batch.collect()) == [("2", "info", "class", "9")]
    assert [r.seq for r in SC.read_rejected(spark, rejects).collect()] == [41]


def test_snapshots_bound_what_reads_aggregate(spark, tmp_dir):
    from batchlens.streaming.sinks import keyed_writer, latest_snapshot

    out = os.path.join(tmp_dir, "keyed")
    write = keyed_writer(out, J.RATING_STATS_SCHEMA, ["movie_id"], snapshot_every=2)
    schema = "movie_id bigint, n_ratings bigint, sum_rating bigint, avg_rating double"
    batches = [[(1, 1, 5, 5.0)], [(2, 1, 3, 3.0)], [(1, 2, 9, 4.5)], [(3, 1, 1, 1.0)], [(2, 2, 5, 2.5)]]
    for batch_id, rows in enumerate(batches):
        write(spark.createDataFrame(rows, schema), batch_id)
    write(spark.createDataFrame(batches[2], schema), 2)  # a replayed batch
    assert latest_snapshot(spark, out) == 4
    got = {r.movie_id: (r.n_ratings, r.sum_rating) for r in read_latest(spark, out, J.RATING_STATS_SCHEMA, ["movie_id"]).collect()}
    assert got == {1: (2, 9), 2: (2, 5), 3: (1, 1)}
    early = {r.movie_id: r.n_ratings for r in read_latest(spark, out, J.RATING_STATS_SCHEMA, ["movie_id"], upto=1).collect()}
    assert early == {1: 1, 2: 1}
