"""Film rating questions over ``ratings``, ``viewers`` and ``movies``.

Tables: ``ratings(user_id, movie_id, rating, ...)`` with one row per rating
event (repeats and re-ratings all count), ``viewers(user_id, gender, age,
...)`` with unique ``user_id`` and ``movies(movie_id, title, ...)`` with unique
``movie_id``. A rating with a null value is ignored. Films are grouped by id,
never by title; ties break by ascending id; nothing is rounded.

No side of a join is forced to broadcast unless its size is fixed by a
limit; the others are left to the planner and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gender_is(gender: str) -> Column:
    """Viewers whose gender, trimmed and upper-cased, equals ``gender``."""
    return F.upper(F.trim(F.col("gender"))) == gender


def rated(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating").isNotNull())


def rating_by_age(ratings: DataFrame, viewers: DataFrame, movie_id: int = 2116) -> DataFrame:
    """``(age, avg_rating, n_ratings)``: one film's ratings by known viewers, per age band."""
    film = rated(ratings).filter(F.col("movie_id") == movie_id).select("user_id", "rating")
    return (
        film.join(viewers.select("user_id", "age"), "user_id")
        .groupBy("age")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
    )


def rating_by_film_and_age(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """``(movie_id, age, avg_rating, n_ratings)``: every film's ratings by known viewers, per age band."""
    return (
        rated(ratings).select("user_id", "movie_id", "rating")
        .join(viewers.select("user_id", "age"), "user_id")
        .groupBy("movie_id", "age")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
    )


def top_movies_by_gender(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    gender: str = "M",
    more_than: int = 50,
    k: int = 10,
) -> DataFrame:
    """``(movie_id, title, avg_rating, n_ratings)``: the k films rated highest by one gender.

    Both the mean and the count cover that gender's ratings only; a film needs
    strictly more than ``more_than`` of them and must exist in ``movies``.
    """
    raters = viewers.filter(gender_is(gender)).select("user_id")
    stats = (
        rated(ratings)
        .select("user_id", "movie_id", "rating")
        .join(raters, "user_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
        .filter(F.col("n_ratings") > more_than)
    )
    return (
        stats.join(movies.select("movie_id", "title"), "movie_id")
        .orderBy(F.col("avg_rating").desc(), F.col("movie_id").asc())
        .limit(k)
        .select("movie_id", "title", "avg_rating", "n_ratings")
    )


def most_active_reviewer(ratings: DataFrame, viewers: DataFrame, gender: str = "F") -> DataFrame:
    """``(user_id, n_ratings)``: the viewer of ``gender`` with the most ratings, ties by smallest id."""
    raters = viewers.filter(gender_is(gender)).select("user_id")
    return (
        rated(ratings)
        .select("user_id")
        .join(raters, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .orderBy(F.col("n_ratings").desc(), F.col("user_id").asc())
        .limit(1)
    )


def reviewer_top_movies(ratings: DataFrame, reviewer: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, movie_id, rating)``: the reviewer's k best-rated films by her highest rating of each.

    ``reviewer`` holds at most one row (a limit), so broadcasting it is safe.
    """
    best = (
        rated(ratings)
        .join(F.broadcast(reviewer.select("user_id")), "user_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.max("rating").alias("rating"))
    )
    order = [F.col("rating").desc(), F.col("movie_id").asc()]
    top = best.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id", "rating")


def films_average(ratings: DataFrame, movies: DataFrame, films: DataFrame) -> DataFrame:
    """``(movie_id, title, avg_rating, n_ratings)`` over all raters, for a small set of films.

    ``films`` comes from a top-k, so it is broadcast; the semi join keeps only
    those films' ratings before the grouping.
    """
    chosen = F.broadcast(films.select("movie_id"))
    stats = (
        rated(ratings)
        .select("movie_id", "rating")
        .join(chosen, "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
    )
    return stats.join(movies.select("movie_id", "title"), "movie_id").select("movie_id", "title", "avg_rating", "n_ratings")


def reviewer_favorites_average(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Question 3 as one lazy plan: the most active woman's top ten films, averaged over everyone."""
    reviewer = most_active_reviewer(ratings, viewers, "F")
    return films_average(ratings, movies, reviewer_top_movies(ratings, reviewer, 10))
