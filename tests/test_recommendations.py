import random

from pyspark.sql import functions as F

from batchlens.operators import recommendations as R

RATINGS = "user_id long, movie_id long, rating int"


def test_viewers_get_unrated_films_of_their_taste(spark, monkeypatch):
    draw = random.Random(2)
    # two tastes; ids are large and have gaps; some pairs are rated twice
    pairs = [(10**12 + 3 * v, 7 * f) for v in range(40) for f in range(30) if draw.random() < 0.4]
    rows = [(v, f, 5 if v % 2 == f % 2 else 1) for v, f in pairs]
    ratings = spark.createDataFrame([*rows, *rows[:50], (1, 2, None)], RATINGS)
    monkeypatch.setattr(R, "BLOCK_VIEWERS", 11)
    monkeypatch.setattr(R, "BLOCK_FILMS", 8)
    films, error = R.recommend_films(ratings, k=5)
    got = films.orderBy("user_id", "rank").collect()
    assert [(r.user_id, r["rank"]) for r in got] == [(v, k) for v in sorted({v for v, _ in pairs}) for k in range(1, 6)]
    assert not {(r.user_id, r.movie_id) for r in got} & set(pairs) and len({(r.user_id, r.movie_id) for r in got}) == len(got)
    assert all(a.predicted >= b.predicted for a, b in zip(got, got[1:], strict=False) if a.user_id == b.user_id)
    assert sum(r.user_id % 2 == r.movie_id % 2 for r in got) >= 0.9 * len(got)
    assert error < 1


def test_all_films_rated_or_no_rating_at_all(spark):
    films, _ = R.recommend_films(spark.createDataFrame([(1, 1, 5), (1, 2, 4), (2, 1, 5)], RATINGS))
    assert [(r.user_id, r.movie_id) for r in films.collect()] == [(2, 2)]
    films, error = R.recommend_films(spark.createDataFrame([(1, 1, None)], RATINGS))
    assert films.isEmpty() and error is None


def test_blocks_find_the_same_films_as_all_products(spark):
    rows = [(v, f, (v * f) % 5 + 1) for v in range(12) for f in range(20) if (v + f) % 3]
    known = R.numbered(spark.createDataFrame(rows, RATINGS)).cache()
    model = R.learn_tastes(known)
    tastes, films = ({r.id: r.features for r in side.collect()} for side in (model.userFactors, model.itemFactors))
    seen = {(r.viewer, r.film) for r in known.collect()}
    for viewer, group in R.best_unrated(model, known, 4).groupBy("viewer").agg(F.sort_array(F.collect_list(F.struct("rank", "film")))).collect():
        scores = {f: sum(a * b for a, b in zip(tastes[viewer], x, strict=True)) for f, x in films.items() if (viewer, f) not in seen}
        assert [g.film for g in group] == sorted(scores, key=lambda f: -scores[f])[:4]


def test_similar_films_share_their_admirers(spark, monkeypatch):
    monkeypatch.setattr(R, "LIKING_VIEWERS", 3)
    monkeypatch.setattr(R, "LIKED_FILMS", 2)
    draw = random.Random(5)
    rows = [(v, 10**10 + f, draw.choice([1, 3, 4, 5, None])) for v in range(30) for f in range(9) for _ in range(draw.choice([0, 1, 2]))]
    likes = {}
    for viewer, film, rating in rows:
        if rating and rating >= 4:
            likes.setdefault(film, set()).add(viewer)
    want = []
    for film in sorted(likes):
        scores = [(-len(likes[film] & likes[o]) / len(likes[film] | likes[o]), o) for o in likes if o != film and likes[film] & likes[o]]
        want += [(film, k, o, len(likes[film] & likes[o]), -score) for k, (score, o) in enumerate(sorted(scores)[:4], 1)]
    got = R.similar_films(spark.createDataFrame(rows, RATINGS), k=4)
    assert [tuple(r) for r in got.orderBy("movie_id", "rank").collect()] == want
    assert R.similar_films(spark.createDataFrame([(1, 1, 5), (1, 2, 3)], RATINGS)).count() == 0
