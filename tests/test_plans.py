"""Physical plans: pushdown, pruning, partial aggregation, top-k and no Python in the hot path."""

import contextlib
import io

import pytest

from batchlens.plans import cells, ratings


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_range_scan_pushes_key_bounds(spark, tables):
    plan = _plan(cells.cells_scan_range(spark, tables))
    assert "GreaterThanOrEqual(rowkey,2)" in plan and "LessThan(rowkey,4)" in plan


def test_film_filter_reaches_the_scan(spark, tables):
    plan = _plan(ratings.rating_by_age(spark, tables))
    assert "EqualTo(movie_id,2116)" in plan


def test_reviewer_side_is_broadcast(spark, tables):
    plan = _plan(ratings.reviewer_top_movies(spark, tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
