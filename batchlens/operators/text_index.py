"""Inverted index over a corpus of ``(doc, text)`` documents.

Two tokenizers: by line then by single space, or the whole text by single
space (newlines stay inside tokens). Splitting follows Java's
``String.split(" ")``: leading and inner empty tokens stay, trailing ones are
dropped. There is no case folding, stemming or punctuation removal.

The flat ``(word, doc, tf)`` table is the stored form; nested postings are
built from it on demand. A word's postings list holds one entry per document
containing it, so for a very common word it is as long as the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions import java_split, text_lines
from batchlens.operators.ordinals import number_in_order

POSTING = "struct<doc:string,tf:bigint>"


def tokenize_lines(docs: DataFrame) -> DataFrame:
    """``(doc, word)``: each text split into lines, each line on single spaces."""
    lines = docs.select("doc", F.explode(text_lines(F.col("text"))).alias("line"))
    return tokenize_line_rows(lines)


def tokenize_line_rows(lines: DataFrame) -> DataFrame:
    """``(doc, word)`` from rows that already hold one ``line`` each."""
    return lines.select("doc", F.explode(java_split(F.col("line"), " ")).alias("word"))


def tokenize_whole(docs: DataFrame) -> DataFrame:
    """``(doc, word)``: each whole text split on single spaces only."""
    return docs.select("doc", F.explode(java_split(F.col("text"), " ")).alias("word"))


def first_tokens(docs: DataFrame) -> DataFrame:
    """``(doc, word)``: the first line-then-space token of each document that has one.

    A line yields no token only when it is made of spaces, so the first token
    is the first token of the first other line; one projection per document,
    with no explode and no grouping.
    """
    lines = text_lines(F.col("text"))
    with_tokens = F.filter(lines, lambda line: (line == "") | (F.rtrim(line) != ""))
    first = F.get(java_split(F.get(with_tokens, 0), " "), 0)
    return docs.select("doc", first.alias("word")).filter(F.col("word").isNotNull())


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """``(word, doc, tf)``: occurrences of each word in each document (map-side combined)."""
    return tokens.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))


def keywords(tf: DataFrame, documents: int, top: int = 10) -> DataFrame:
    """``(doc, rank, word, tf, df, score)``: the words that best set each document apart.

    ``score`` is ``tf * ln(documents / df)`` to 6 decimals, where ``df`` counts the
    documents that hold the word; ties go to the word first in binary order. The
    empty token is no word.
    """
    words = tf.where("word != ''")
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.ln(F.lit(documents) / F.col("df")), 6)
    best = Window.partitionBy("doc").orderBy(F.desc("score"), "word")
    ranked = words.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("doc", "rank", "word", "tf", "df", "score")


def inverted_index(tf: DataFrame) -> DataFrame:
    """``(word, df, postings)``: postings sorted by doc in binary order."""
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings"),
    )


def inverted_index_map(tf: DataFrame) -> DataFrame:
    """``(word, counts)``: a doc-to-count map per word."""
    return tf.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("doc", "tf"))).alias("counts"))


def number_documents(doc_names: DataFrame) -> DataFrame:
    """``(doc, doc_no)``: documents numbered 0, 1, 2 ... in binary order of name."""
    return number_in_order(doc_names.select("doc").distinct(), "doc", "doc_no")


def inverted_index_numbered(tf: DataFrame, numbers: DataFrame) -> DataFrame:
    """``(word, counts)``: a doc-number-to-count map per word."""
    keyed = tf.join(numbers, "doc")
    return keyed.groupBy("word").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("doc_no", "tf")))).alias("counts")
    )


def top_words(tf: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, total, df)``: the k most frequent words, ties by binary word order."""
    stats = tf.groupBy("word").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    order = [F.col("total").desc(), F.col("word").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "total", "df")


def lookup_words(tf: DataFrame, words: DataFrame) -> DataFrame:
    """``(word, df, postings)`` for each asked word; an absent word has df 0 and no postings.

    Only the asked words' term counts are nested: a semi join trims ``tf``
    before the grouping.
    """
    asked = words.select("word").distinct()
    found = inverted_index(tf.join(asked, "word", "left_semi"))
    return asked.join(found, "word", "left").select(
        "word",
        F.coalesce("df", F.lit(0).cast("bigint")).alias("df"),
        F.coalesce("postings", F.array().cast(f"array<{POSTING}>")).alias("postings"),
    )


def document_lengths(tf: DataFrame) -> DataFrame:
    """``(doc, length)``: the words of each document, repeats included; the empty token is no word."""
    return tf.where("word != ''").groupBy("doc").agg(F.sum("tf").alias("length"))


def search(tf: DataFrame, lengths: DataFrame, documents: int, queries: DataFrame, top: int = 10) -> DataFrame:
    """``(query, rank, doc, score)``: the ``top`` documents that match each query's words best.

    ``queries`` holds ``(query, word)``, one row per word. A word counts for more the fewer
    of all ``documents`` hold it, and for less in long ones (BM25 with k1 = 1.2 and
    b = 0.75). Scores have 6 decimals; ties go to the document first in binary order.
    Only the asked words' rows are read from an index sorted by word.
    """
    asked = queries.where("word != ''").select("query", "word").distinct()
    found = tf.join(asked.select("word").distinct(), "word", "left_semi")
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    mean = (lengths.agg(F.sum("length")).first()[0] or 0) / max(documents, 1)
    rarity = F.ln(1 + (documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * (2.2 * F.col("tf")) / (F.col("tf") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    matches = found.join(spread, "word").join(lengths, "doc").select("word", "doc", weight.alias("weight")).join(asked, "word")
    scores = matches.groupBy("query", "doc").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query", "rank", "doc", "score")


def _pairs(postings: Column, fmt: str, key: str) -> Column:
    return F.transform(postings, lambda p: F.format_string(fmt, p[key], p["tf"]))


def index_line(style: str) -> Column:
    """The report line of one word in a style: braces, tuple, spaced or map.

    braces  ``"is" : {(1,2), (2,1)}``
    tuple   ``(is,[(1,2), (2,1)])``
    spaced  ``"is": {(1, 2),(2, 1)}``
    map     ``(is,Map(0 -> 2, 1 -> 1))``, over ``numbered`` postings
    """
    word = F.col("word")
    if style == "braces":
        body = F.array_join(_pairs(F.col("postings"), "(%s,%d)", "doc"), ", ")
        return F.concat(F.lit('"'), word, F.lit('" : {'), body, F.lit("}"))
    if style == "tuple":
        body = F.array_join(_pairs(F.col("postings"), "(%s,%d)", "doc"), ", ")
        return F.concat(F.lit("("), word, F.lit(",["), body, F.lit("])"))
    if style == "spaced":
        body = F.array_join(_pairs(F.col("postings"), "(%s, %d)", "doc"), ",")
        return F.concat(F.lit('"'), word, F.lit('": {'), body, F.lit("}"))
    if style == "map":
        body = F.array_join(_pairs(F.col("numbered"), "%d -> %d", "doc_no"), ", ")
        return F.concat(F.lit("("), word, F.lit(",Map("), body, F.lit("))"))
    raise ValueError(f"unknown index style: {style}")


def index_report(tf: DataFrame, style: str, numbers: DataFrame | None = None) -> DataFrame:
    """``(word, line)`` for every word of ``tf``, rendered in ``style``."""
    if style == "map":
        if numbers is None:
            raise ValueError("the map style needs document numbers")
        nested = (
            tf.join(numbers, "doc")
            .groupBy("word")
            .agg(F.sort_array(F.collect_list(F.struct("doc_no", "tf"))).alias("numbered"))
        )
    else:
        nested = inverted_index(tf)
    return nested.select("word", index_line(style).alias("line"))
