"""What each filter of a chain removes, whatever the order of the filters.

Documents are counted by the set of filters that they fail, so 2**n counts for n
filters tell everything: how many documents any coalition of filters removes,
and by differences what each step of any order removes. A filter's Shapley
value, its mean share over all orders, comes from the potential of the removal
game (Hart and Mas-Colell): the potential of all filters minus that without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space between words.
_SPACES = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
COUNTS = ("documents", "good", "toxic")


def removed_by(counts: np.ndarray) -> np.ndarray:
    """For each coalition, a bit mask of filters, how many documents it removes.

    ``counts[mask]`` documents fail exactly the filters of ``mask``.
    """
    failing_within = counts.copy()  # documents that fail nothing outside the coalition
    for bit in range(len(counts).bit_length() - 1):
        with_bit = np.flatnonzero(np.arange(len(counts)) >> bit & 1)
        failing_within[with_bit] += failing_within[with_bit ^ (1 << bit)]
    return counts.sum(axis=0) - failing_within[::-1]


def potentials(removed: np.ndarray) -> list[int]:
    """The potential of each coalition's removal game, times the factorial of the number of filters.

    A coalition's potential is what it removes plus the potentials of it without
    each of its filters, divided by the number of its filters.
    """
    scale = factorial(len(removed).bit_length() - 1)
    out = [0] * len(removed)
    for mask in range(1, len(removed)):
        members = [1 << bit for bit in range(mask.bit_length()) if mask >> bit & 1]
        out[mask] = (scale * int(removed[mask]) + sum(out[mask ^ member] for member in members)) // len(members)
    return out


def audit_orders(counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """One row per order of the filters and step.

    ``counts`` has a row for each set of failed filters and the columns of ``COUNTS``.
    """
    removed = removed_by(counts)
    potential, everyone = potentials(removed[:, 0]), len(counts) - 1
    total, failing = int(counts[:, 0].sum()), removed[[1 << k for k in range(len(filters))], 0]
    rows = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[k] for k in order), 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            here, good, toxic = (removed[after] - removed[before]).tolist()
            alone = removed[everyone, 0] - removed[everyone ^ 1 << k, 0]
            rows.append((name, step, total - removed[after, 0], here, failing[k] - here, alone, good, toxic, potential[everyone] - potential[everyone ^ 1 << k]))
            before = after
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES), "")


def failed_filters(documents: DataFrame) -> DataFrame:
    """``documents`` with ``failed``: the bit mask of the filters A to D that a text fails on its own.

    A: fewer than 100 words. B: under 80 % of the words are different. C: over 10 %
    of the characters are among A-Z. D: one of the signs ``#$%&*|`` occurs.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.withColumn("_words", _words(text))
    words = F.size("_words")
    fails = [
        words < 100,
        100 * F.size(F.array_distinct("_words")) < 80 * words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return counted.withColumn("failed", sum(F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails))).drop("_words")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order of five filters over ``documents`` (``doc_id``, ``text``, ``lang``), by language.

    Filters A to D are those of :func:`failed_filters`; E removes a text that a
    document with a smaller id has too, anywhere in the table. ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. For each language (``part``, empty if
    null), order and step: the documents ``kept`` after it and ``removed`` by it,
    those failing its filter that were gone before (``redundant``) or that fail no
    other (``unique_fails``), the good and toxic ones among the removed, and
    ``shapley``, what the filter removes summed over all orders.

    A null text counts as empty. Of rows that share a text and the smallest id,
    one counts as the first. A document labelled twice is good or toxic if one of
    the labels says so. An empty table gives no rows.
    """
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = failed_filters(documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")))
    judged = judged.select("doc_id", "part", "failed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    kinds = ["part", "failed", "good", "toxic"]
    # copies are added up before they meet, so a text of many copies is a few rows
    copies = (
        judged.join(marked, "doc_id", "left").na.fill(0, ["good", "toxic"])
        .groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    )
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *kinds)) == 1
    patterns = copies.withColumn("firsts", first.cast("long")).groupBy(*kinds).agg(F.sum("n").alias("n"), F.sum("firsts").alias("firsts"))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
        for failed, good, toxic, n, firsts in rows[["failed", "good", "toxic", "n", "firsts"]].itertuples(index=False):
            kind = np.array([1, good, toxic])
            counts[failed] += firsts * kind
            counts[failed | 1 << FILTERS.index("E")] += (n - firsts) * kind
        return audit_orders(counts).assign(part=rows["part"].iat[0])

    columns = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return patterns.groupBy("part").applyInPandas(audit, columns)
