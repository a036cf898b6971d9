"""From raw documents to training sequences, one stage after the other.

Every stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last gives the place of every piece of
a document in a training sequence.

Rows are told apart by their id and text together. So documents without an id, and
different texts under one id, are judged like all others; only rows that repeat
both count as copies. A null text has no language, so it goes in the first stage.
An empty table stays empty, and further columns are passed on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import language, ngram_join, packing, quality, surrogates
from batchlens.session import stored

#: Predictions below this share of the odds leave a document's language open.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told, and state it in ``lang``."""
    model = language.train(documents.select("doc_id", "text", "lang"))
    known = language.predict(documents, model).where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(documents.columns)


def _by_content(documents: DataFrame) -> DataFrame:
    """``documents`` with an id made of their id and text, and the old one as ``__id``."""
    return documents.withColumnRenamed("doc_id", "__id").withColumn("doc_id", F.xxhash64("__id", "text"))


def apply_quality_rules(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that read like usual text of their language."""
    rows = _by_content(documents)
    judged = quality.judge_quality(rows.select("doc_id", "text", "lang"))
    kept = rows.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi")
    return kept.drop("doc_id").withColumnRenamed("__id", "doc_id").select(documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    kept = ngram_join.first_of_each_group(_by_content(documents))
    return kept.drop("doc_id").withColumnRenamed("__id", "doc_id").select(documents.columns)


def replace_private_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Put stand-ins for personal data and secrets."""
    key = os.environ.get("SURROGATE_KEY", "change this key before sharing the texts")
    cleaned = surrogates.replace_entities(documents, key)
    return cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens; every piece comes with its ids and place."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = packing.cut_documents(documents, file.read(), end_id=0, capacity=2048)
    return packing.pack_pieces(pieces, capacity=2048)


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII", replace_private_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next reads it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, tables_dir)
