"""Documents packed into training sequences of a fixed number of tokens.

Only lengths matter for packing, and there are no more of them than a sequence
has tokens. So the driver plans with a count of documents for each length, and
Spark gives each document its place by its rank among those of its length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.word_tokens import encoder
from batchlens.session import stored

#: Documents of one length are ranked in groups of about so many rows.
RANKED_ROWS = 50_000


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` documents of each length, in few sequences.

    Of documents above a third of the capacity two fit a sequence at most: the
    longest takes the longest partner that fits. Shorter ones go, longest first,
    where they leave the least room. Returns (length, first rank, how many,
    first sequence, offset): documents of these ranks go one each to the
    sequences from the first on.
    """
    places: list[tuple[int, int, int, int, int]] = []
    ranks: dict[int, int] = defaultdict(int)
    left = {length: count for length, count in counts.items() if length > 0 and count > 0}
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    rooms: list[int] = []
    opened = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, ranks[length], count, sequence, offset))
        ranks[length] += count
        left[length] -= count

    def leave(size: int, sequence: int, count: int) -> None:
        if size and count:
            if not room[size]:
                insort(rooms, size)
            room[size].append((sequence, count))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            partners = (p for p in reversed(large[: bisect_right(large, min(length, capacity - length))]) if left[p] > (p == length))
            partner = next(partners, 0)
            count = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, count, opened, 0)
            if partner:
                place(partner, count, opened, length)
            leave(capacity - length - partner, opened, count)
            opened += count

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                # no room anywhere: new sequences take as many as fit, the last one what remains
                fit = min(capacity // length, left[length])
                leave(capacity, opened, max(1, left[length] // fit))
                opened += max(1, left[length] // fit)
                continue
            size = rooms[k]
            sequence, count = room[size].pop()
            if not room[size]:
                rooms.pop(k)
            used = min(count, left[length])
            place(length, used, sequence, capacity - size)
            leave(size - length, sequence, used)
            leave(size, sequence + used, count - used)
    return places


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and cut those longer than ``capacity``.

    ``end_id`` ends each document; a null text has nothing else. The first piece of
    a cut document takes the odd rest, so that all others are full. Returns
    ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``
    and ``ids``, little-endian unsigned 32-bit integers.
    """
    spec, end = documents.sparkSession.sparkContext.broadcast(tokenizer), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = encoder(spec.value).packed
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = packed(text) + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length``, more) with ``sequence_id`` and ``offset``.

    No length exceeds ``capacity``. Pieces are stored once below the cluster's
    shared folder, since they are read to count lengths, to rank and to place.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    columns = "length long, first long, many long, sequence long, offset long"
    places = spark.createDataFrame(pd.DataFrame(plan_sequences(counts, capacity), columns=["length", "first", "many", "sequence", "offset"]), columns)

    groups = sum(counts.values()) // RANKED_ROWS + 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    ranked = grouped.withColumn("_within", within).join(sizes, ["length", "_group"]).withColumn("_rank", F.col("_before") + F.col("_within") - 1)
    # the plan has a few places for each length, however many documents there are
    there = (F.col("_rank") >= F.col("p.first")) & (F.col("_rank") < F.col("p.first") + F.col("p.many"))
    placed = ranked.alias("r").join(F.broadcast(places.alias("p")), (F.col("r.length") == F.col("p.length")) & there)
    sequence = F.col("p.sequence") + F.col("_rank") - F.col("p.first")
    return placed.select(*[F.col(f"r.{c}") for c in pieces.columns], sequence.alias("sequence_id"), F.col("p.offset").alias("offset"))
