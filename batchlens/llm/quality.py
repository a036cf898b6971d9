"""Quality rules: documents that look unlike the usual text of their language are dropped.

References are made from the corpus itself: for each language, how its characters
divide among classes and how often its most common words occur. A document is held
against its language's reference by the Jensen-Shannon distance of both
histograms. Everything is a Spark SQL function of the document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Character classes of the histogram that are counted one by one; white space, symbols and all else follow them.
CLASSES = ("[A-Z]", "[0-9]", "[-.,;:!?'\"()]")
#: Common words of a language that are compared, and the cells that words are hashed to for counting.
COMMON_WORDS, CELLS = 16, 1 << 16
#: Languages with a smaller share of the documents have no reference of their own.
LEAST_SHARE = 0.001

#: A text with fewer words is too short to have a histogram.
MIN_WORDS = 50
#: Largest distances (0 to 1) of a document's histograms from the reference.
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.38


def words_of(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space characters."""
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many of ``words`` (64-bit hashes) lie in a run of ``width`` that the text has twice or more.

    Sorting runs with their places puts equal runs side by side, and the sorted
    places of repeats tell how far each reaches beyond the one before it.
    """
    starts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    runs = F.transform(starts, lambda word, k: F.xxhash64(word, *[F.get(words, k + n) for n in range(1, width)]))

    def covered(ordered: Column) -> Column:
        same = lambda item, k: F.coalesce(F.get(ordered, k)["run"] == item["run"], F.lit(False))
        repeats = F.filter(ordered, lambda item, k: same(item, k - 1) | same(item, k + 1))
        return F.aggregate(
            F.sort_array(F.transform(repeats, lambda item: item["place"])),
            F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total")),
            lambda state, place: F.struct(place.alias("last"), (state["total"] + F.least(F.lit(width), place - state["last"])).alias("total")),
            lambda state: state["total"],
        )

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda run, k: F.struct(run.alias("run"), k.alias("place"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_once(ordered, covered))

    return _once(runs, count).cast("long")


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return _once(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def _measure(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by its measures, character class counts and words' cells; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    split = documents.withColumns({"_words": words_of(text), "_rest": F.regexp_replace(text, r"[a-z\x{80}-\x{10FFFF}]+", ""), "_lines": repeated_lines(text), "_length": F.length(text)})
    hashed = split.drop("text").withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    counted = hashed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
            "n_symbols": F.regexp_count("_rest", F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": F.col("_lines"),
            "n_repeat_words": repeated_words(F.col("_hashes")),
            "_classes": F.array(*[F.regexp_count("_rest", F.lit(chars)).cast("long") for chars in CLASSES]),
            "_cells": F.transform("_hashes", lambda word: F.pmod(word, F.lit(CELLS)).cast("int")),
        }
    )
    spaces = F.col("_length") - F.col("word_chars")
    letters = F.col("word_chars") - F.col("n_symbols") - sum((F.col("_classes")[k] for k in range(len(CLASSES))), F.lit(0))
    return counted.withColumn("_classes", F.concat("_classes", F.array(spaces, F.col("n_symbols"), letters))).drop("_words", "_rest", "_lines", "_hashes")


def _sum(shares: Column) -> Column:
    return F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)


def language_references(measured: DataFrame) -> DataFrame:
    """For each usual language and for the whole corpus (``lang`` is empty) the shares of character classes and of the most common words.

    ``measured`` has ``lang``, ``n_words``, ``_classes`` and ``_cells`` of every
    document. ``common`` has the most frequent words' cells, ``common_shares``
    their shares of all words and what remains. Usual languages have ``LEAST_SHARE``
    of the documents or more, so the result is small and may be broadcast.
    """
    classes = F.array(*[F.sum(F.col("_classes")[k]).cast("double") for k in range(len(CLASSES) + 3)])
    sums = [F.count("*").alias("texts"), F.sum("n_words").alias("n_words"), classes.alias("classes")]
    corpus = measured.groupBy(F.lit("").alias("lang")).agg(*sums)
    # one row is broadcast
    languages = measured.where("lang <> ''").groupBy("lang").agg(*sums).join(F.broadcast(corpus.select(F.col("texts").alias("all_texts"))))
    usual = languages.where(F.col("texts") >= LEAST_SHARE * F.col("all_texts")).drop("all_texts").union(corpus)
    each = stored(measured.select("lang", F.explode("_cells").alias("cell")).groupBy("lang", "cell").count(), "words")
    counts = each.where("lang <> ''").union(each.groupBy(F.lit("").alias("lang"), "cell").agg(F.sum("count").alias("count")).select("lang", "cell", "count"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "cell")
    common = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
    common = common.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "cell", "count"))).alias("top"))
    shares = F.transform("top.count", lambda count: count / F.col("n_words"))
    return usual.join(common, "lang").select(
        "lang",
        F.transform("classes", lambda count: count / _sum(F.col("classes"))).alias("class_shares"),
        F.col("top.cell").alias("common"),
        F.concat(shares, F.array(1 - _sum(shares))).alias("common_shares"),
    )


def distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two lists of shares that each sum to one."""
    terms = F.zip_with(left, right, lambda p, q: _term(p, (p + q) / 2) + _term(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def _term(share: Column, middle: Column) -> Column:
    return F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)


def judge_quality(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text`` but with measures, distances and whether to keep each.

    Dropped are texts with fewer than ``MIN_WORDS`` words, texts with over half of
    their words in repeated runs of three (both ``base_failed``), and texts too far
    from the reference of their ``lang``. A null or unusual language is held against
    the nearest reference, that of the whole corpus among them. A null
    text counts as empty. Measures are stored once below the cluster's shared
    folder, for the references and for the comparison with them.
    """
    measured = stored(_measure(documents), "quality")
    known = language_references(measured).agg(F.collect_list(F.struct("lang", "class_shares", "common", "common_shares")).alias("_all"))
    own = F.filter("_all", lambda r: r["lang"] == F.col("lang"))
    shares = F.transform("_classes", lambda count: count / F.greatest("_length", F.lit(1)))

    def word_distance(r: Column) -> Column:
        counts = F.transform(r["common"], lambda cell: (F.size("_cells") - F.size(F.array_remove("_cells", cell))) / F.greatest("n_words", F.lit(1)))
        return _once(counts, lambda found: distance(F.concat(found, F.array(1 - _sum(found))), r["common_shares"]))

    # the right side is one row of at most 1 / LEAST_SHARE + 1 short histograms
    compared = measured.join(F.broadcast(known)).withColumn("_near", F.when(F.size(own) > 0, own).otherwise(F.col("_all")))
    judged = compared.withColumns(
        {
            "class_distance": F.array_min(F.transform("_near", lambda r: distance(shares, r["class_shares"]))),
            "word_distance": F.array_min(F.transform("_near", word_distance)),
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )
    usual = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).drop("_length", "_classes", "_cells", "_all", "_near")
