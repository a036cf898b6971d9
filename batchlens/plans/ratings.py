"""Rating questions over the tables ``ratings``, ``viewers`` and ``movies``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import ratings as R
from batchlens.operators.recommendations import recommend_films
from batchlens.operators.recommendations import similar_films as find_similar

log = logging.getLogger(__name__)

_MEN = "upper(trim(gender)) = 'M'"
_WOMEN = "upper(trim(gender)) = 'F'"

# The rating questions stated in DuckDB SQL over the same tables.
RATING_BY_AGE_SQL = """
SELECT v.age, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN viewers v USING (user_id)
WHERE r.movie_id = 2116 AND r.rating IS NOT NULL
GROUP BY v.age
"""

RATING_BY_FILM_AND_AGE_SQL = """
SELECT r.movie_id, v.age, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN viewers v USING (user_id)
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, v.age
"""

TOP_MOVIES_BY_GENDER_SQL = f"""
WITH s AS (
  SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
  FROM ratings WHERE rating IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE {_MEN})
  GROUP BY movie_id HAVING count(*) > 50
)
SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
FROM s JOIN movies m USING (movie_id)
ORDER BY s.avg_rating DESC, s.movie_id LIMIT 10
"""

MOST_ACTIVE_REVIEWER_SQL = f"""
SELECT user_id, count(*) AS n_ratings FROM ratings
WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM viewers WHERE {_WOMEN})
GROUP BY user_id ORDER BY n_ratings DESC, user_id LIMIT 1
"""

REVIEWER_TOP_MOVIES_SQL = f"""
WITH b AS (
  SELECT movie_id, max(rating) AS rating FROM ratings
  WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM ({MOST_ACTIVE_REVIEWER_SQL}))
  GROUP BY movie_id
)
SELECT CAST(row_number() OVER (ORDER BY rating DESC, movie_id) AS INTEGER) AS rank, movie_id, rating
FROM b ORDER BY rating DESC, movie_id LIMIT 10
"""

REVIEWER_FAVORITES_AVERAGE_SQL = f"""
SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN movies m USING (movie_id)
WHERE r.rating IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM ({REVIEWER_TOP_MOVIES_SQL}))
GROUP BY r.movie_id, m.title
"""

SIMILAR_FILMS_SQL = """
WITH l AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4),
n AS (SELECT movie_id, count(*) AS n FROM l GROUP BY movie_id),
p AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
s AS (SELECT p.*, common / (x.n + y.n - common) AS similarity
      FROM p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = p.similar_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, common, similarity
FROM s QUALIFY rank <= 10
"""


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{tables_dir}/{name}.parquet")

    return read("ratings"), read("viewers"), read("movies")


def rating_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film 2116's mean rating per age band of its known raters."""
    ratings, viewers, _ = _tables(spark, tables_dir)
    return R.rating_by_age(ratings, viewers, 2116)


def rating_by_film_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film's mean rating per age band of its known raters."""
    ratings, viewers, _ = _tables(spark, tables_dir)
    return R.rating_by_film_and_age(ratings, viewers)


def top_movies_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films men rate highest among films men rated more than 50 times."""
    ratings, viewers, movies = _tables(spark, tables_dir)
    return R.top_movies_by_gender(ratings, viewers, movies, "M", 50, 10)


def most_active_reviewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The woman with the most ratings."""
    ratings, viewers, _ = _tables(spark, tables_dir)
    return R.most_active_reviewer(ratings, viewers, "F")


def reviewer_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films the most active woman rated highest."""
    ratings, viewers, _ = _tables(spark, tables_dir)
    return R.reviewer_top_movies(ratings, R.most_active_reviewer(ratings, viewers, "F"), 10)


def reviewer_favorites_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone's mean rating of the most active woman's ten favourite films."""
    ratings, viewers, movies = _tables(spark, tables_dir)
    return R.reviewer_favorites_average(ratings, viewers, movies)


def film_recommendations(ratings: DataFrame) -> DataFrame:
    """Ten unrated films for every viewer; the error on held-back ratings goes to the log."""
    films, error = recommend_films(ratings)
    log.info("root mean square error on held-back ratings: %s", "too few ratings" if error is None else f"{error:.3f}")
    return films


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every film, the ten films that share most of its admirers."""
    return find_similar(_tables(spark, tables_dir)[0])
