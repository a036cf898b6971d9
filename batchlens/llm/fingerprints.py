"""Document fingerprints: MinHash signatures of five-word shingles.

A signature keeps, for each of many universal hash functions, the smallest
value over a text's shingles. Two signatures agree in about as many places as
their texts' shingle sets overlap (Jaccard similarity), so signatures can stand
in for texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.ngram_join import BLOCK_SHINGLES, connect
from batchlens.llm.shingles import BLOCK_BYTES, shingle_sets, shingles
from batchlens.session import stored

PERMUTATIONS = 128
#: Neighbouring signature places that form one band; 32 bands of 4 find a pair
#: of similarity 0.75 with a chance of 0.99999.
BAND = 4

_SEEDS = np.random.default_rng(11).integers(1, 2**64, (2, PERMUTATIONS), dtype=np.uint64)


def signatures(texts: Iterable[str | None]) -> np.ndarray:
    """One row of 16-bit places per text; a text without words has the largest value everywhere."""
    rows, waiting, size = [], [], 0
    for found in shingles(texts):
        waiting.append(found)
        size += len(found)
        if size > BLOCK_BYTES // 8:
            rows.append(_smallest(waiting))
            waiting, size = [], 0
    rows.append(_smallest(waiting))
    return np.concatenate(rows)


def _smallest(sets: list[np.ndarray]) -> np.ndarray:
    out = np.full((len(sets), PERMUTATIONS), 0xFFFF, np.uint16)
    full = [k for k, found in enumerate(sets) if len(found)]
    if full:
        values = np.concatenate([sets[k] for k in full])
        starts = np.cumsum([0] + [len(sets[k]) for k in full[:-1]])
        for place, (factor, shift) in enumerate(zip(*(_SEEDS | np.uint64(1)), strict=True)):
            smallest = np.minimum.reduceat(values * factor + shift, starts)
            # the top bits of a minimum are nearly all zero, so its low bits are kept
            out[full, place] = (smallest >> np.uint64(24)).astype(np.uint16)
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of places in which signatures agree, row by row."""
    return (left == right).mean(axis=1)


def fingerprint(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a column ``fingerprint``: the signature as hexadecimal text.

    A null text counts as empty; equal texts have equal fingerprints.
    """

    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes().hex() for row in signatures(column)])

    return documents.withColumn("fingerprint", of(text))


def similar_documents(documents: DataFrame, threshold: float = 0.75, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Linked pairs of documents, verified on their whole shingle sets.

    ``documents`` has ``doc_id`` and ``text``. Exact copies are linked to the one of
    the smallest id, which stands for them in all other pairs. Texts without words
    link with nothing. Texts that share a band are compared in blocks of
    about ``block_shingles``, and blocks with one another, however many texts a band
    has. The pairs connect all texts that are alike, directly or through others,
    without listing every pair of a group. Returns ``left_id``, ``right_id`` and
    ``similarity``.
    """
    named = documents.where("doc_id is not null").select("doc_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("copy", F.sha2("text", 256))
    firsts = named.groupBy("copy").agg(F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("doc_id"))
    copies = named.select("copy", F.col("doc_id").alias("right_id")).join(firsts.select("copy", F.col("doc_id").alias("left_id")), "copy")
    texts = fingerprint(firsts)
    width = BAND * 4
    places = F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND - 1))
    bands = texts.select("doc_id", F.explode(F.transform(places, lambda k: F.xxhash64(k, F.substring("fingerprint", k * width + 1, F.lit(width))))).alias("band"))
    shared = bands.withColumn("texts", F.count("*").over(Window.partitionBy("band"))).where("texts > 1")
    meeting = shared.groupBy("doc_id").agg(F.collect_set("band").alias("rarest"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": pd.Series(map(len, found), dtype="int64"), "shingles": pd.Series(found, dtype=object), "rarest": batch["rarest"]})

    held = texts.select("doc_id", "text").join(meeting, "doc_id").mapInPandas(sets, "doc_id long, n long, shingles array<long>, rarest array<long>")
    links = connect(stored(held.where("n > 0"), "banded"), block_shingles, round(100 * threshold, 9)).where("left <> right")
    near = links.select(F.least("left", "right").alias("left_id"), F.greatest("left", "right").alias("right_id"), "similarity")
    return near.union(copies.where("left_id < right_id").select("left_id", "right_id", F.lit(1.0)).distinct())


def with_next_document(documents: DataFrame) -> DataFrame:
    """Sort ``documents`` (``doc_id``, ``text``) by descending id so that neighbours meet in a task.

    Ids are cut into ranges of about equal size; each range also gets the first
    document of the range below it (the lowest range gets the highest document),
    marked ``borrowed``. Texts are shuffled once. A null id counts as the lowest,
    rows of one id come in the order of their texts.
    """
    spark = documents.sparkSession
    lowest = -(2**63)
    rows = documents.select(F.coalesce("doc_id", F.lit(lowest)).alias("position"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("position", [k / parts for k in range(1, parts)], 20 * parts)).first()[0]
    limits = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def range_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, position.to_numpy(), "left").astype("int32"))

    ranged = rows.withColumn("part", range_of("position"))
    # one row for each range: at most ``parts``
    firsts = sorted(tuple(row) for row in rows.select("position").withColumn("part", range_of("position")).groupBy("part").agg(F.max("position")).collect())
    heads = spark.createDataFrame([(part, firsts[k - 1][1]) for k, (part, _) in enumerate(firsts)], "part int, position long")
    borrowed = rows.join(F.broadcast(heads), "position").select("position", "doc_id", "text", "part", F.lit(True).alias("borrowed"))
    together = ranged.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    return together.repartition("part").sortWithinPartitions("part", "borrowed", F.desc("position"), "text")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    ``documents`` has ``doc_id`` and ``text``. The edited form replaces the last
    half of the characters (rounded down) by as many from the start of the next
    document in descending id order, or by all of it if it is shorter. Returns
    for each document its length, the SHA-256 of the edited text, both
    fingerprints, and the likeness of the document's fingerprint to that of the
    edited text and to that of the next document. A null text counts as empty.
    """

    def compare(ids: list, texts: list[str]) -> pd.DataFrame:
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
        own, changed = signatures(texts), signatures(edited)
        return pd.DataFrame(
            {
                "doc_id": pd.array(ids[:-1], dtype="Int64"),
                "n_chars": [len(a) for a in texts[:-1]],
                "edited_sha256": [hashlib.sha256(a.encode("utf-8", "surrogatepass")).hexdigest() for a in edited],
                "fingerprint": [row.tobytes().hex() for row in own[:-1]],
                "edited_fingerprint": [row.tobytes().hex() for row in changed],
                "near_edited": likeness(own[:-1], changed),
                "near_next": likeness(own[:-1], own[1:]),
            }
        )

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of documents that end with a neighbour to look at; the next run starts with it, unless it was borrowed."""
        ids, texts, size, done = [], [], 0, None
        for batch in batches:
            for doc_id, text, part, borrowed in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["part"], batch["borrowed"], strict=True):
                if part == done:
                    continue  # rows that share the borrowed document's id
                ids.append(None if doc_id is pd.NA else doc_id)
                texts.append(text)
                size += len(text)
                if borrowed or size > BLOCK_BYTES:
                    if len(texts) > 1:
                        yield compare(ids, texts)
                    ids, texts = ([], []) if borrowed else (ids[-1:], texts[-1:])
                    size, done = 0, part if borrowed else done

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_document(documents).mapInPandas(neighbours, schema)
