"""How the words of each source differ from its language and from its other sources.

Each task sorts pointers to the words of its texts, where they lie in the Arrow
buffers, eight bytes at a time; runs of equal words then give the occurrences of
a word in each source and the documents that hold it. Spark adds these up and
compares the sources.

A null text, language or source counts as an empty one. Shares are whole
billionths, so every result is exact and the same in any order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import stored

#: Bytes of text whose words are sorted at once; a longer text is sorted alone.
BLOCK_BYTES = 1 << 24
#: Words of more bytes are told apart by a dictionary.
LONG_WORD = 64
#: Sources and words that one task compares at once.
COMPARED_SOURCES, COMPARED_TERMS = 256, 2000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are runs of ASCII letters and of all characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[97:123] = _IN_WORD[128:] = True
#: The first ``k`` of eight bytes.
_FIRST_BYTES = np.array([(1 << 64) - (1 << 64 - 8 * k) for k in range(9)], np.uint64)


def word_slices(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of lower-cased ``data`` start and end; no word crosses the start of a text."""
    inside = _IN_WORD[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[text_starts] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    return np.flatnonzero(after & (~before | new_text)), np.flatnonzero(before & (~after | new_text))


def number_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words and for no others.

    Sorts the words by their first eight bytes, then the runs that are still equal
    by the next eight, and so on; a word alone in its run is done.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), ">u8", padded, strides=(1,))
    lengths = ends - starts
    numbers = np.zeros(len(starts), np.int64)
    used, at = 0, 0
    left, long = np.flatnonzero(lengths <= LONG_WORD), np.flatnonzero(lengths > LONG_WORD)
    while len(left):
        rest = lengths[left] - at
        keys = eights[starts[left] + at].astype(np.uint64) & _FIRST_BYTES[np.minimum(rest, 8)]
        order = np.lexsort((keys, numbers[left])) if at else np.argsort(keys)
        left, keys = left[order], keys[order]
        earlier = numbers[left]
        starts_run = np.concatenate([[True], (keys[1:] != keys[:-1]) | (earlier[1:] != earlier[:-1])])
        runs = np.cumsum(starts_run) - 1
        numbers[left] = used + runs
        used += int(runs[-1]) + 1
        at += 8
        left = left[(np.bincount(runs)[runs] > 1) & (lengths[left] > at)]
    seen: dict[bytes, int] = {}
    for k in long.tolist():
        numbers[k] = used + seen.setdefault(data[starts[k] : ends[k]].tobytes(), len(seen))
    return numbers


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of about ``BLOCK_BYTES`` of text, with their bytes and the end of each text in them."""
    for batch in (b for b in batches if b.num_rows):
        texts = batch.column("text").fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
            size = int(offsets[last] - offsets[first])
            data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[first])) if size else np.zeros(0, np.uint8)
            yield batch.slice(first, last - first), data, offsets[first : last + 1] - offsets[first]
            first = last


def _count_block(rows: pa.RecordBatch, data: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    data = _LOWER[data]
    starts, ends = word_slices(data, edges)
    groups = pd.MultiIndex.from_arrays([rows.column(c).fill_null("").to_pandas() for c in ("lang", "source")])
    of_text, names = pd.factorize(groups)
    by_group = np.argsort(of_text, kind="stable")
    place = np.empty(len(by_group), np.int64)
    place[by_group] = np.arange(len(by_group))

    numbers = number_words(data, starts, ends)
    example = np.zeros(int(numbers.max(initial=-1)) + 1, np.int64)
    example[numbers] = np.arange(len(numbers))
    texts = np.searchsorted(edges, starts, "right") - 1
    # texts of one group lie side by side, so a word's occurrences in a source are one run
    found, times = np.unique(numbers * len(rows) + place[texts], return_counts=True)
    word, group = found // len(rows), of_text[by_group[found % len(rows)]]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(found), 1), bool), (word[1:] != word[:-1]) | (group[1:] != group[:-1])]))
    shown = example[word[new]]
    lengths = ends[shown] - starts[shown]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.repeat(starts[shown] - offsets[:-1], lengths) + np.arange(offsets[-1])]
    columns = [
        *[pa.array(names.get_level_values(k).to_numpy(object)[group[new]], pa.string()) for k in (0, 1)],
        pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)]),
        pa.array(np.add.reduceat(times, new) if len(new) else times, pa.int64()),
        pa.array(np.diff(np.append(new, len(found))), pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "times", "documents"])


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``times`` and ``documents``: how often each word occurs, and in how many texts.

    ``documents`` has ``text``, ``lang`` and ``source``. Only A-Z are lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _text_blocks(batches):
            yield _count_block(*block)

    counted = documents.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term binary, times long, documents long")
    return (
        counted.withColumn("term", F.col("term").cast("string"))
        .groupBy("lang", "source", "term")
        .agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    )


def _share(times: Column | str, total: str, terms: str) -> Column:
    """One more than the billionths of all occurrences, with five added to every word's."""
    exact = [(F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)") for c in (times, total, terms)]
    return F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (exact[0] + 5), F.nullif(exact[1] + 5 * exact[2], F.lit(0))) + 1


def source_divergence(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """The distance of each source to every other of its language, and the words that mark it.

    Compared are the words that at least ``least_documents`` texts of the language
    hold. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has each other source and the summed differences of the words'
    shares; part ``term`` has the ``top`` words whose share in the source lies
    farthest above that in the language. A source without such words is compared
    too; in a language without any, all distances are 0.
    """
    counts = stored(count_terms(documents), "term_counts")
    of_language = counts.groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("documents").alias("documents"))
    kept = of_language.where(F.col("documents") >= least_documents).drop("documents")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    used = stored(counts.drop("documents").join(kept, ["lang", "term"]), "used_terms")

    totals = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    present = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (
        present.join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("unused", F.coalesce(_share(F.lit(0), "total", "terms"), F.lit(0)))
        .withColumn("number", number)
    )
    sources = stored(sources, "sources")
    shares = used.join(sources, ["lang", "source"]).withColumn("share", _share("times", "total", "terms"))

    above = shares.withColumn("value", F.col("share") - _share("lang_times", "lang_total", "terms")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    marks = marks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    one, other = (sources.select("lang", *[F.col(c).alias(f"{c}_{k}") for c in ("source", "number", "unused")], "terms") for k in "ab")
    apart = (
        one.join(other.drop("terms"), "lang").where("number_a != number_b")
        .join(_differences(shares, sources), ["lang", "number_a", "number_b"], "left")
        .withColumn("value", F.abs(F.col("unused_a") - F.col("unused_b")) * F.col("terms") + F.coalesce("more", F.lit(0)))
    )
    pairs = apart.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), "value")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(marks)


def _differences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """How much farther apart two sources are than if neither had any of the words.

    Sources are compared in blocks, for some of the words at a time, so a task
    holds a table of bounded size however many sources a language has.
    """
    block = F.floor(F.col("number") / COMPARED_SOURCES).cast("int")
    parts = F.floor(F.col("terms") / COMPARED_TERMS).cast("int") + 1
    blocks = sources.groupBy("lang").agg((F.max(block) + 1).alias("blocks"))
    columns = ["lang", "number", "unused", "part", "term", "share"]
    with_terms = shares.withColumn("part", F.pmod(F.hash("term"), parts)).select(columns)
    # every source takes part everywhere, also where it has none of the words
    everywhere = sources.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumns({"term": F.lit(None), "share": F.col("unused")})
    dealt = (
        with_terms.unionByName(everywhere.select(columns)).join(blocks, "lang")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least(block, "other")).withColumn("high", F.greatest(block, "other"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sources = np.sort(rows["number"].unique())
        column = np.searchsorted(sources, rows["number"])
        unused = np.zeros(len(sources), np.int64)
        unused[column] = rows["unused"]
        terms, names = pd.factorize(rows["term"])  # -1 where there is none
        table = np.tile(unused, (len(names) + 1, 1))
        table[terms, column] = rows["share"]
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        out = []
        for k, number in enumerate(sources.tolist()):
            # within two blocks, only pairs across them; each block is compared with itself once
            others = np.flatnonzero(sources // COMPARED_SOURCES == (high if number // COMPARED_SOURCES == low else low))
            more = np.abs(table[:, others] - table[:, [k]]).sum(axis=0) - len(table) * np.abs(unused[others] - unused[k])
            out.append(pd.DataFrame({"lang": rows["lang"].iat[0], "number_a": number, "number_b": sources[others], "more": more}))
        return pd.concat(out)

    found = dealt.groupBy("lang", "part", "low", "high").applyInPandas(compare, "lang string, number_a int, number_b int, more long")
    return found.groupBy("lang", "number_a", "number_b").agg(F.sum("more").alias("more"))
