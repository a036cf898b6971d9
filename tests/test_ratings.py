import pytest

from batchlens.plans import ratings as P
from tests.conftest import write_tables

VIEWERS = "user_id bigint, gender string, age int"
MOVIES = "movie_id bigint, title string"
RATINGS = "user_id bigint, movie_id bigint, rating int"


@pytest.fixture(scope="module")
def tables(spark):
    viewers = [(1, "M", 18), (2, " m", 25), (3, "F", 25), (4, "F", None), (5, None, 35), (6, "f ", 18)]
    movies = [(2116, "Same Title"), (10, "Same Title"), (11, "B"), (12, "C")]
    ratings = []
    # film 10: 51 ratings by men (kept), film 11: exactly 50 by men (dropped)
    ratings += [(1, 10, 4)] * 26 + [(2, 10, 3)] * 25
    ratings += [(1, 11, 5)] * 50
    # film 12: 60 ratings by men but absent from nothing; 13 not in movies
    ratings += [(2, 12, 4)] * 60 + [(1, 13, 5)] * 60
    ratings += [(1, 2116, 4), (3, 2116, 2), (4, 2116, 5), (99, 2116, 1), (3, 2116, None)]
    # women: 3 and 6 tie on count; 3 has the smaller id
    ratings += [(3, 20 + i, i % 5 + 1) for i in range(12)] + [(6, 40 + i, 5) for i in range(13)]
    ratings += [(3, 40, 1)]
    return write_tables(spark, {"viewers": (viewers, VIEWERS), "movies": (movies, MOVIES), "ratings": (ratings, RATINGS)})


def test_rating_by_age(spark, tables):
    got = {r.age: (r.avg_rating, r.n_ratings) for r in P.rating_by_age(spark, tables).collect()}
    assert got == {18: (4.0, 1), 25: (2.0, 1), None: (5.0, 1)}


def test_top_movies_threshold_and_catalogue(spark, tables):
    got = [(r.movie_id, r.title, r.n_ratings) for r in P.top_movies_by_gender(spark, tables).collect()]
    assert got == [(12, "C", 60), (10, "Same Title", 51)]


def test_most_active_reviewer_and_favourites(spark, tables):
    top = P.most_active_reviewer(spark, tables).collect()
    assert [(r.user_id, r.n_ratings) for r in top] == [(3, 14)]
    picks = [(r.rank, r.movie_id, r.rating) for r in P.reviewer_top_movies(spark, tables).collect()]
    assert [p[0] for p in picks] == list(range(1, 11))
    assert picks[0] == (1, 24, 5) and picks[1] == (2, 29, 5)
    fav = {r.movie_id: (r.avg_rating, r.n_ratings) for r in P.reviewer_favorites_average(spark, tables).collect()}
    # only film 2116 of her ten exists in the catalogue; all four raters count
    assert fav == {2116: (3.0, 4)}
