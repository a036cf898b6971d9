"""Language identification: known words first, then ever shorter character runs.

A word seen in training scores by its log frequency in each language. An unseen
word scores by the longest of its character runs that were seen, from four
characters down to one. A text's language is the one with the largest sum.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import stored

#: At most about so many labelled texts of each language are learned from.
TRAINING_TEXTS = 5_000
#: Words of each language that are known as a whole, the most frequent ones. Others are known by their character runs.
KNOWN_WORDS = 20_000
LONGEST_RUN = 4
UNDETERMINED = "und"

_letters = re.compile(r"[^\W\d_]+").findall


@dataclass
class LanguageModel:
    languages: list[str]
    #: row numbers by word, and rows of log frequencies, one for each language
    words: dict[str, int]
    word_table: np.ndarray
    #: the same for character runs
    runs: dict[str, int]
    run_table: np.ndarray


def _runs(word: str, size: int) -> list[str]:
    """Character runs of a word whose ends are marked; a run of one is a plain letter."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[k : k + size] for k in range(len(marked) - size + 1)]


def _log_frequencies(counts: list[dict[str, np.ndarray]], languages: int) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers and log frequencies of the words or runs of several groups, each a whole of its own."""
    tables = [np.array(list(group.values())).reshape(len(group), languages) + 0.1 for group in counts]
    table = np.concatenate([np.log(t / t.sum(axis=0)) for t in tables]).astype("float32")
    return {key: place for place, key in enumerate(key for group in counts for key in group)}, table


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from labelled texts; rows without a text or language are left out.

    A language with more than ``max_texts`` texts is learned from about that many,
    picked by a hash of the row's id and text. Spark counts their words and the character
    runs of all of these; at most ``KNOWN_WORDS`` words of each language reach the driver,
    and the runs, of which there are far fewer than words.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(*labelled.columns).alias("pick")).where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], *_log_frequencies([{}], 0), *_log_frequencies([{}], 0))
    shares = F.create_map(*[F.lit(x) for name, size in sizes.items() for x in (name, int(min(1.0, max_texts / size) * 1_000_000))])
    picked = rows.where(F.pmod("pick", F.lit(1_000_000)) < shares[F.col("lang")])
    words = picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counted = stored(words.groupBy("lang", "word").count(), "word_counts")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= KNOWN_WORDS)

    # a run of one is a plain letter, longer ones see the word's marked ends
    places = counted.select("lang", "count", F.concat(F.lit("<"), "word", F.lit(">")).alias("marked")).select(
        "*", F.explode(F.sequence(F.lit(1), F.length("marked"))).alias("place")
    )
    by_size = F.array(*[F.struct(F.lit(size).alias("size"), F.substring("marked", F.col("place"), F.lit(size)).alias("run")) for size in range(1, LONGEST_RUN + 1)])
    every = places.select("lang", "count", F.inline(by_size)).where((F.length("run") == F.col("size")) & ~F.col("run").isin("<", ">"))
    run_counts = every.groupBy("lang", "size", "run").agg(F.sum("count").alias("count"))

    languages = sorted(sizes)
    by_word: dict = defaultdict(lambda: np.zeros(len(languages)))
    by_run: list[dict] = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST_RUN)]
    for row in top.collect():
        by_word[row["word"]][languages.index(row["lang"])] += row["count"]
    for row in run_counts.collect():
        by_run[row["size"] - 1][row["run"]][languages.index(row["lang"])] += row["count"]
    return LanguageModel(languages, *_log_frequencies([by_word], len(languages)), *_log_frequencies(by_run, len(languages)))


class _Rows(dict):
    """Row numbers of words in a growing table of log frequencies."""

    #: Unseen words remembered before the memory starts anew.
    REMEMBERED = 50_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.update(self.model.words)
        self.table = np.concatenate([self.model.word_table, np.zeros((1024, len(self.model.languages)), "float32")])

    def add(self, words: list[str]) -> None:
        """Give unseen words rows, each the mean of the word's longest known runs; all at once, as one by one is slow."""
        first, known, found, counts = len(self), self.model.runs, [], []
        for word in words:
            self[word] = len(self)
            before = len(found)
            for size in range(LONGEST_RUN, 0, -1):
                found += [known[run] for run in _runs(word, size) if run in known]
                if len(found) > before:
                    break
            counts.append(len(found) - before)
        while len(self) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        if found:
            sizes = np.array(counts)
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            self.table[first + some] = np.add.reduceat(self.model.run_table[found], starts, axis=0) / sizes[some, None]

    def score(self, text: str | None) -> tuple[str, float]:
        # signs such as "½" may stand in words, but are no letters
        words = _letters(text.lower()) if text and any(map(str.isalpha, text)) else []
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self) > len(self.model.words) + self.REMEMBERED:
            self.restart()
        self.add([word for word in set(words) if word not in self])
        places = [self[word] for word in words]
        sums = self.table[places].sum(axis=0, dtype="float64")
        # the share of the best language, as if the text had ten words at most
        odds = np.exp((sums - sums.max()) * min(1.0, 10 / len(words)))
        return self.model.languages[int(sums.argmax())], float(1 / odds.sum())


def predict(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) for their whole texts.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text under a model that has learned nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = _Rows(shared.value)
        for batch in batches:
            yield pd.DataFrame([rows.score(x) for x in batch], columns=["lang_pred", "score"])

    # else a filter on the prediction would work it out twice
    return documents.withColumn("__prediction", of.asNondeterministic()(text)).withColumns({"lang_pred": F.col("__prediction.lang_pred"), "score": F.col("__prediction.score")}).drop("__prediction")


def held_out(key: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter of rows that is kept from training."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))


def predict_all(documents: DataFrame) -> DataFrame:
    """Train on three quarters of ``documents`` and predict the language of all of them."""
    model = train(documents.where(~held_out()).select("doc_id", "text", "lang"))
    marked = documents.select("doc_id", "text", held_out().alias("held_out"))
    return predict(marked, model).select("doc_id", "held_out", "lang_pred", "score")
