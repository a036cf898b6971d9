"""Film recommendations from viewers' ratings, by matrix factorisation.

Every viewer and film gets a few numbers, learned by alternating least squares,
whose product is the rating to expect. The best unrated films of a viewer are
found by holding blocks of viewers against blocks of films. Films are similar if
they share most of the viewers who like them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.ordinals import number_in_order
from batchlens.session import stored

#: Viewers and films that a task holds against each other at once.
BLOCK_VIEWERS, BLOCK_FILMS = 10_000, 5_000
#: Viewers whose liked films are counted at once, and films that are held against all others at once.
LIKING_VIEWERS, LIKED_FILMS = 2_000, 1_000
#: One rating in so many is held back to measure the error.
HELD_BACK = 10


def numbered(ratings: DataFrame) -> DataFrame:
    """``viewer``, ``film`` and ``rating`` for each pair with a rating, repeated ones averaged, and the ``mean`` of all.

    The factorisation takes small whole numbers, so ids are replaced by numbers in
    their order; ``user_id`` and ``movie_id`` stay.
    """
    once = ratings.where("rating is not null").groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    once = once.withColumn("mean", F.lit(once.agg(F.avg("rating")).first()[0]))
    viewers = number_in_order(once.select("user_id").distinct(), "user_id", "viewer")
    films = number_in_order(once.select("movie_id").distinct(), "movie_id", "film")
    return once.join(viewers, "user_id").join(films, "movie_id").withColumns({c: F.col(c).cast("int") for c in ("viewer", "film")})


def learn_tastes(ratings: DataFrame, rank: int = 4, rounds: int = 12, regularization: float = 0.1) -> ALSModel:
    """Factors of every viewer and film in ``ratings``, whose products are distances from the mean rating."""
    als = ALS(rank=rank, maxIter=rounds, regParam=regularization, userCol="viewer", itemCol="film", ratingCol="above", coldStartStrategy="drop", seed=7)
    return als.fit(ratings.withColumn("above", F.col("rating") - F.col("mean")))


def held_back_error(ratings: DataFrame) -> float | None:
    """The root mean square error on ratings that were not learned from; None if there are too few."""
    held = F.pmod(F.xxhash64("viewer", "film"), F.lit(HELD_BACK)) == 0
    known, unknown = ratings.where(~held), ratings.where(held)
    if known.isEmpty() or unknown.isEmpty():
        return None
    judged = learn_tastes(known).transform(unknown).withColumn("prediction", F.col("prediction") + F.col("mean"))
    # viewers and films without any other rating cannot be judged
    return None if judged.isEmpty() else RegressionEvaluator(labelCol="rating").evaluate(judged)


def best_unrated(model: ALSModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """``viewer``, ``rank``, ``film`` and ``predicted``: the ``k`` films that each viewer would rate highest of those not rated yet."""
    viewers, films = model.userFactors, model.itemFactors
    parts, blocks = viewers.count() // BLOCK_VIEWERS + 1, films.count() // BLOCK_FILMS + 1
    part, block = F.pmod(F.hash("viewer"), F.lit(parts)).alias("part"), F.pmod(F.hash("film"), F.lit(blocks)).alias("block")
    seen = ratings.select("viewer", "film", block).groupBy("viewer", "block").agg(F.collect_list("film").alias("seen"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    left = viewers.select(F.col("id").alias("viewer"), "features", every_block).join(seen, ["viewer", "block"], "left").select("*", part)
    right = films.withColumnRenamed("id", "film").select("film", "features", block, every_part)

    def best(viewers: pd.DataFrame, films: pd.DataFrame) -> pd.DataFrame:
        films = films.sort_values("film")
        ids, out = films["film"].to_numpy(), []
        factors = np.stack(films["features"]).astype(float) if len(films) else np.zeros((0, 1))
        for viewer, taste, seen in zip(viewers["viewer"], viewers["features"], viewers["seen"], strict=True):
            if not len(ids):
                break
            score = mean + factors @ np.asarray(taste, float)
            if seen is not None:
                score[np.searchsorted(ids, seen)] = -np.inf
            order = np.argsort(-score, kind="stable")[:k]
            order = order[score[order] > -np.inf]
            out.append(pd.DataFrame({"viewer": viewer, "film": ids[order], "predicted": score[order]}))
        return pd.concat(out) if out else pd.DataFrame({"viewer": [], "film": [], "predicted": []})

    mean = ratings.agg(F.first("mean")).first()[0]
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(best, "viewer int, film int, predicted double")
    order = Window.partitionBy("viewer").orderBy(F.desc("predicted"), "film")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend_films(ratings: DataFrame, k: int = 10) -> tuple[DataFrame, float | None]:
    """``k`` films for every viewer in ``ratings`` (``user_id``, ``movie_id``, ``rating``), and the error to expect.

    Returns ``user_id``, ``rank``, ``movie_id`` and ``predicted``. Recommended are only
    films that somebody rated and the viewer did not; viewers who rated nearly all
    of them get fewer.
    """
    known = stored(numbered(ratings), "numbered_ratings")
    if known.isEmpty():
        return ratings.sparkSession.createDataFrame([], "user_id long, rank int, movie_id long, predicted double"), None
    error = held_back_error(known)
    best = best_unrated(learn_tastes(known), known, k)
    viewers, films = known.select("viewer", "user_id").distinct(), known.select("film", "movie_id").distinct()
    return best.join(viewers, "viewer").join(films, "film").select("user_id", "rank", "movie_id", "predicted"), error


def shared_admirers(likes: DataFrame) -> DataFrame:
    """``film``, ``other`` and ``common``: how many viewers like both, for every two films that share one.

    ``likes`` holds each ``user_id`` and ``movie_id`` once. Viewers are counted in blocks, as
    a product of matrices, so a block passes on one row for two films however many viewers share them.
    """

    def count(batches):
        for batch in batches:
            for first in range(0, len(batch), LIKING_VIEWERS):
                lists = batch["films"].iloc[first : first + LIKING_VIEWERS]
                films, places = np.unique(np.concatenate(lists.to_list()), return_inverse=True)
                liked = np.zeros((len(lists), len(films)), "float32")
                liked[np.repeat(np.arange(len(lists)), lists.map(len)), places] = 1
                for start in range(0, len(films), LIKED_FILMS):
                    common = liked[:, start : start + LIKED_FILMS].T @ liked[:, start:]
                    film, other = np.nonzero(np.triu(common, 1))
                    yield pd.DataFrame({"film": films[start + film], "other": films[start + other], "common": common[film, other].astype("int64")})

    films = likes.groupBy("user_id").agg(F.collect_list("movie_id").alias("films"))
    blocks = films.select("films").mapInPandas(count, "film long, other long, common long")
    return blocks.groupBy("film", "other").agg(F.sum("common").alias("common"))


def similar_films(ratings: DataFrame, k: int = 10, liked: int = 4) -> DataFrame:
    """``movie_id``, ``rank``, ``similar_id``, ``common`` and ``similarity``: the ``k`` films that share most of a film's admirers.

    A viewer likes a film if their highest rating of it is at least ``liked``. ``similarity`` is the
    share of viewers liking both among those liking at least one; ties go to the smaller id.
    """
    likes = stored(ratings.where(F.col("rating") >= liked).select("user_id", "movie_id").distinct(), "liked_films")
    admirers = likes.groupBy("movie_id").agg(F.count("*").alias("admirers"))
    pairs = (
        shared_admirers(likes)
        .join(admirers.toDF("film", "of_film"), "film")
        .join(admirers.toDF("other", "of_other"), "other")
        .withColumn("similarity", F.col("common") / (F.col("of_film") + F.col("of_other") - F.col("common")))
    )
    ways = [F.struct(F.col(a).alias("movie_id"), F.col(b).alias("similar_id")) for a, b in (("film", "other"), ("other", "film"))]
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_id")
    ranked = pairs.select("common", "similarity", F.inline(F.array(*ways))).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("movie_id", "rank", "similar_id", "common", "similarity")
