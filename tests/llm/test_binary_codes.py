"""Vector search against the distances of all pairs."""

import math

import numpy as np
import pytest

from batchlens.llm.binary_codes import SubstringIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def _nearest(vectors, queries, k):
    """The ``k`` nearest others of each query by brute force, ties to the smaller id."""
    out = {}
    for query in queries:
        apart = [(math.dist(vectors[query], v), other) for other, v in vectors.items() if other != query]
        out[query] = sorted(apart)[:k]
    return out


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in rows], SCHEMA)


def _found(frame):
    found = {}
    for row in sorted(frame.collect()):
        found.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(found[row.query_id])
    return found


def test_index_finds_every_code_within_the_radius():
    draw = np.random.default_rng(4)
    codes = draw.integers(0, 1 << 16, (3000, 4), dtype=np.uint16)
    codes[:500] = codes[0] ^ (1 << draw.integers(0, 16, (500, 4))).astype(np.uint16)
    index = SubstringIndex(codes)
    apart = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    for radius in [0, 1, 4, 7, 8, 20, 33, 64]:
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_small_tables_are_searched_exactly(spark):
    draw = np.random.default_rng(5)
    vectors = {k: v for k, v in enumerate(draw.normal(size=(400, 12)).astype(np.float32).tolist())}
    vectors |= {k: vectors[100] for k in range(1000, 1030)}
    odd = [(2000, None), (2100, [0] * 12), (2200, [float("nan")] + [1] * 11), (2300, [None] + [1] * 11), (2400, [float("inf")] * 12), (2500, [1, 2]), (None, [1] * 12), (2600, [])]
    got = _found(nearest_vectors(_table(spark, [*vectors.items(), *odd, (100, vectors[100])]), k=7))
    want = _nearest(vectors, [k for k in vectors if k % 100 == 0], 7)
    assert got.keys() == want.keys()
    for query, near in want.items():
        assert [i for _, i in got[query]] == [i for _, i in near]
        assert [s for s, _ in got[query]] == pytest.approx([s for s, _ in near], abs=1e-12)


def test_recall_where_the_sample_is_a_part(spark):
    draw = np.random.default_rng(6)
    spread = draw.normal(size=(6000, 32))
    spread[3000:] = spread[draw.integers(0, 50, 3000)] + 0.1 * draw.normal(size=(3000, 32))  # dense groups
    vectors = dict(enumerate(spread.astype(np.float32).tolist()))
    got = _found(nearest_vectors(_table(spark, vectors.items()), sample_rows=1000))
    want = _nearest(vectors, range(0, 6000, 100), 10)
    hits = [len({i for _, i in got[q]} & {i for _, i in near}) / 10 for q, near in want.items()]
    assert np.mean(hits) >= 0.9


def test_few_or_no_vectors(spark):
    assert nearest_vectors(_table(spark, [])).isEmpty()
    assert nearest_vectors(_table(spark, [(0, [1, 2])])).isEmpty()
    assert _found(nearest_vectors(_table(spark, [(0, [3, 4]), (7, [3, 0])]))) == {0: [(4.0, 7)]}
