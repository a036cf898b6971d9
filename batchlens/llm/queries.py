"""The corpus operators applied to whole tables of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import (
    binary_codes,
    filter_audit,
    fingerprints,
    language,
    licences,
    ngram_join,
    packing,
    quality,
    sentencepiece_codec,
    source_divergence,
    surrogates,
    token_files,
    url_filter,
)
from batchlens.session import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against edited texts and neighbours."""
    return fingerprints.fingerprint_edits(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    return language.predict_all(_table(spark, tables_dir, "documents"))


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    key = os.environ.get("SURROGATE_KEY", "change this key before sharing the texts")
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(documents, key)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document states."""
    return licences.find_licences(_table(spark, tables_dir, "documents"))


#: Web addresses decided by hand: a host with all below it, and the start of a path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address allowed or blocked, by rule or by the classifier that the rules' own cases train."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return quality.judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")).drop("lang")


def _tokenizer(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    pieces = packing.cut_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0, capacity=2048)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def tokens_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens written to binary files and read back from them."""
    folder = fresh_path(spark, "tokens")
    files = token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2, vocabulary=49_408, folder=folder)
    return token_files.read_token_files(files, vocabulary=49_408).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.similar_groups(_table(spark, tables_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = sentencepiece_codec.decode_pieces(sentencepiece_codec.encode_pieces(documents, model), model)
    same = F.col("decoded") == F.replace(F.coalesce("text", F.lit("")), F.lit(sentencepiece_codec.SPACE), F.lit(" "))
    return decoded.select("doc_id", "piece_ids", same.alias("restored"))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source lies from the others of its language, and the words that mark it."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return binary_codes.nearest_vectors(_table(spark, tables_dir, "embeddings"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes, in every order."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
