"""Nearest vectors by multi-index hashing of learned binary codes.

A vector's code has one bit for the sign of each coordinate after rotations that
are learned from a sample, so near vectors have codes that differ in few bits.
Codes are cut into substrings, each with an index of its own. Two codes within a
radius agree nearly in at least one substring, so looking up all values near the
query's own finds every code within the radius; the vectors found are then
ranked by their true distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import stored

#: Bits of a substring, and the values that one of them can have.
PART_BITS = 16
VALUES = 1 << PART_BITS
#: Vectors, and queries, that a task holds at once.
SHARD_ROWS, BLOCK_QUERIES = 100_000, 20_000

#: All differences of two substrings, those of fewest bits first, and where those of each number of bits end.
_FLIPS = np.argsort(np.bitwise_count(np.arange(VALUES)), kind="stable").astype(np.int64)
_FLIPS_WITHIN = np.cumsum(np.bincount(np.bitwise_count(np.arange(VALUES))))


@dataclass(frozen=True)
class BinaryCodes:
    """Learned codes, with the sample that they were learned from."""

    mean: np.ndarray
    rotation: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's code as a row of substrings."""
        bits = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % PART_BITS))), axis=1).view(np.uint16)

    def radii(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
        """For each vector the largest code distance to its ``k`` nearest others in the sample.

        The whole table holds vectors as near as these or nearer, whose codes
        rarely differ in more bits.
        """
        codes, sample_codes = self.encode(vectors), self.encode(self.sample)
        out = np.full(len(vectors), codes.shape[1] * PART_BITS)
        for row, (vec_id, vector) in enumerate(zip(ids, vectors, strict=True)):
            others = np.flatnonzero(self.sample_ids != vec_id)
            if len(others) >= k:
                apart = np.square(self.sample[others] - vector).sum(axis=1)
                # ties count as near too
                near = others[apart <= np.partition(apart, k - 1)[k - 1]]
                out[row] = np.bitwise_count(sample_codes[near] ^ codes[row]).sum(axis=1).max()
        return out


def learn_codes(ids: np.ndarray, sample: np.ndarray, bits: int = 256, rounds: int = 20) -> BinaryCodes:
    """Rotations under which the sample's coordinates lie as near as can be to their signs.

    Each rotation starts at random and is fitted by turns to the signs that it
    gives. Wide vectors are first cut to their ``bits`` main directions.
    """
    mean = sample.mean(axis=0)
    directions = np.linalg.svd((sample - mean).T @ (sample - mean))[0][:, :bits]
    flat, draw, rotations = (sample - mean) @ directions, np.random.default_rng(3), []
    for _ in range(max(1, bits // directions.shape[1])):
        rotation = np.linalg.qr(draw.normal(size=(flat.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ rotation))
            rotation = left @ right
        rotations.append(directions @ rotation)
    return BinaryCodes(mean, np.concatenate(rotations, axis=1), ids, sample)


class SubstringIndex:
    """Codes sorted by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.cumsum(np.bincount(part.astype(np.int64) + 1, minlength=VALUES + 1)) for part in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        If every substring differed in more bits than looked up here, the whole
        code would differ in more than ``radius``.
        """
        each, more = divmod(int(radius), len(code))
        found = np.zeros(len(self.codes), bool)
        for part, value in enumerate(code.tolist()):
            bits = min(each - (part > more), PART_BITS)
            if bits >= 0:
                near = _FLIPS[: _FLIPS_WITHIN[bits]] ^ value
                starts, sizes = self.starts[part][near], self.starts[part][near + 1] - self.starts[part][near]
                starts, sizes = starts[sizes > 0], sizes[sizes > 0]
                places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found[self.rows[places, part]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared, one row per id.

    Vectors that are null or zero, or that hold null or non-finite numbers, take no
    part, nor do rows without an id. Of rows that share an id, the one with the
    smallest vector counts.
    """
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select(F.col(vec_id).alias("vec_id"), numbers.alias("vector")).where("vec_id is not null").where(finite & F.exists(numbers, lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_vectors(table: DataFrame, every: int = 100, k: int = 10, sample_rows: int = 16_384, bits: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row whose id is divisible by ``every``.

    Codes are learned from ``sample_rows`` rows at most; all rows are indexed.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance;
    ties go to the smaller id. Rows that take no part are those of
    :func:`usable_vectors` and vectors of another length than most of the sample.
    If there are no more than ``sample_rows`` rows the result is exact, else nearly
    so: a near vector is missed if its code differs in unusually many bits.
    """
    spark = table.sparkSession
    vectors = stored(usable_vectors(table, vec_id, vector), "vectors")
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    columns = "query_id long, rank int, vec_id long, score double"
    if drawn.empty:
        return spark.createDataFrame([], columns)
    width = int(drawn["vector"].map(len).mode().max())
    drawn = drawn[drawn["vector"].map(len) == width]
    model = spark.sparkContext.broadcast(learn_codes(drawn["vec_id"].to_numpy(), np.stack(drawn["vector"]), bits))
    vectors = vectors.where(F.size("vector") == width)

    rows = vectors.count()
    shards = max(4 * spark.sparkContext.defaultParallelism, rows // SHARD_ROWS + 1)
    blocks = rows // every // BLOCK_QUERIES + 1

    def search(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, found = others["vec_id"].to_numpy(), []
        matrix = np.stack(others["vector"])
        index = SubstringIndex(model.value.encode(matrix))
        asked = np.stack(queries["vector"])
        codes = model.value.encode(asked)
        for query_id, query, code, radius in zip(queries["vec_id"], asked, codes, queries["radius"], strict=True):
            near = index.within(code, radius)
            near = near[ids[near] != query_id]
            score = np.sqrt(np.square(matrix[near] - query).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found)

    @F.pandas_udf("int")
    def radius(ids: pd.Series, asked: pd.Series) -> pd.Series:
        return pd.Series(model.value.radii(ids.to_numpy(), np.stack(asked), k))

    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")
    numbers = [F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")).alias(name) for n, name in ((shards, "shard"), (blocks, "block"))]
    queries = vectors.where(F.col("vec_id") % every == 0).withColumn("radius", radius("vec_id", "vector"))
    # every block of queries meets every shard of the index
    asked = queries.select("*", block, numbers[0]).groupBy("shard", "block")
    near = asked.cogroup(vectors.select("*", dealt, numbers[1]).groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
