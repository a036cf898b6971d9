"""Each query with reference SQL gives the same rows as DuckDB over the odd tables."""

import math
import os

import duckdb
import pytest

from batchlens.plans import cells, ratings, sketches, tables, text_index

TABLES = ["corpus_files", "flow_log", "media_visits", "viewers", "movies", "ratings", "cells", "cell_changes",
          "student_directory", "lookup_requests", "tree_entries", "employees"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_nested_index_flattens_to_term_counts(spark, odd):
    from pyspark.sql import functions as F

    folder, con = odd
    want = sorted(con.execute(text_index.TERM_FREQUENCIES_SQL).fetchall(), key=repr)
    nested = text_index.inverted_index(spark, folder)
    flat = nested.select("word", F.inline("postings")).select("word", "doc", "tf")
    assert sorted((tuple(r) for r in flat.collect()), key=repr) == want
    assert nested.filter(F.size("postings") != F.col("df")).count() == 0
    assert nested.filter(F.col("postings") != F.sort_array("postings")).count() == 0
    mapped = text_index.inverted_index_map(spark, folder).select("word", F.explode("counts").alias("doc", "tf"))
    assert sorted((tuple(r) for r in mapped.collect()), key=repr) == want


def test_word_lookup_matches_term_counts(spark, odd):
    from pyspark.sql import functions as F

    folder, con = odd
    got = text_index.index_word_lookup(spark, folder)
    flat = got.select("word", F.inline("postings")).select("word", "doc", "tf")
    words = [r.word for r in got.collect()]
    assert "zzzabsent" in words and len(words) == len(set(words))
    want = [r for r in con.execute(text_index.TERM_FREQUENCIES_SQL).fetchall() if r[0] in set(words)]
    assert sorted((tuple(r) for r in flat.collect()), key=repr) == sorted(want, key=repr)


def test_row_maps_match_cells(spark, odd):
    from pyspark.sql import functions as F

    folder, con = odd
    got = cells.cells_get_rows(spark, folder).select("rowkey", F.explode("cells").alias("k", "value"))
    want = con.execute("""
        SELECT rowkey, family || ':' || qualifier, value FROM cells
        WHERE rowkey IN ('1', '2', '5', '10', '99999999999') OR rowkey IN (SELECT rowkey FROM cell_changes)
    """).fetchall()
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_all_media_daily_estimates(spark, odd):
    folder, con = odd
    exact = dict(con.execute("SELECT daytime, count(DISTINCT userid) FROM media_visits GROUP BY daytime").fetchall())
    got = {r.begindate: r.unique_users for r in sketches.daily_unique_users_all_media(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= max(2, 0.1 * n) for d, n in exact.items())
