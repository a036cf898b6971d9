"""The stages from documents to training sequences, one by one and together, on small invented rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import write_tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
EN, DE = "the of and to in is that for with on".split(), "der die das und ist nicht mit auf ein zu".split()


def _rows():
    """Made-up prose; ids that are null or used twice, repeated rows, odd texts, and a column whose name a stage uses."""
    draw, rows = random.Random(5), []
    for k in range(60):
        words, lang = (EN, "en") if k % 2 else (DE, "de")
        text = " ".join(draw.choice(words) if draw.random() < 0.6 else "".join(draw.choice("aeinrst") for _ in range(7)) for _ in range(90))
        rows.append((None if k in (10, 11, 12) else 20 if k in (21, 22) else k, text, lang, "s", len(text), "x"))
    rows += [rows[3], rows[3], (900, rows[5][1] + " more", "en", None, 0, None)]
    return [*rows, (901, None, None, None, None, None), (902, "", "en", "s", 0, "x"), (903, "12 34 !", None, "s", 7, "x")]


def _stages(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    yield "input", documents
    for name, stage in corpus_pipeline.STAGES:
        path = corpus_pipeline.stored(stage(spark, documents, ""), "stage")
        yield name, path
        documents = path


def test_only_copies_and_unusable_texts_go(spark):
    rows = _rows()
    found = dict(_stages(spark, rows))
    assert all(frame.columns == found["input"].columns for name, frame in list(found.items())[:-1])
    assert found["language ID"].count() == found["quality rules"].count() == 63
    left = found["n-gram Jaccard join"]
    assert left.count() == 60 and left.where("doc_id is null").count() == 3 and left.where("doc_id = 20").count() == 3
    texts = {r.text for r in left.collect()}
    assert texts - {rows[-4][1]} == {row[1] for row in rows[:60]} - ({rows[5][1]} if rows[-4][1] in texts else set())
    assert found["PII"].count() == 60
    packed = found["best-fit packing"]
    assert packed.where("piece = 0").count() == 60
    overlaps = packed.groupBy("sequence_id").agg(F.sum("length").alias("held"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert overlaps.where("held <> end or held > 2048").isEmpty()


def test_empty_tables_stay_empty(spark):
    assert all(frame.isEmpty() for _, frame in _stages(spark, []))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_whole_run(spark):
    tables = write_tables(spark, {"documents": (_rows(), SCHEMA)})
    assert corpus_pipeline.run(spark, tables).select("doc_id").where("doc_id is null").count() >= 3
