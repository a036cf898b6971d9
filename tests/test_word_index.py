import pytest

from batchlens.operators.text_index import term_frequencies, tokenize_lines
from batchlens.plans.cells import work_database
from batchlens.sources import word_index as W
from tests.conftest import rows

OLD = {"same": "a b\nb", "changed": "a a c", "deleted": "a d", "empty": "", "filled": ""}
NEW = {"same": "a b\nb", "changed": "c e", "added": "a é", "empty": "", "filled": "now"}


def _documents(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc string, text string")


def _expected(spark, texts):
    return rows(term_frequencies(tokenize_lines(_documents(spark, texts))))


@pytest.fixture()
def index(spark):
    name = f"{work_database(spark)}.words"
    assert W.create_index(spark, name) and not W.create_index(spark, name)
    W.refresh_index(spark, name, _documents(spark, OLD))
    assert rows(W.read_index(spark, name)) == _expected(spark, OLD)
    return name


def test_only_new_and_changed_files_are_indexed(spark, index):
    before = set(spark.table(index).inputFiles())
    assert W.refresh_index(spark, index, _documents(spark, NEW)) == 4
    assert rows(W.read_index(spark, index)) == _expected(spark, NEW)
    spark.sql(f"REFRESH TABLE {index}")
    files = set(spark.table(index).inputFiles())
    assert before < files
    assert {r.doc for r in spark.table(index).where("batch = 2").collect()} == {"changed", "added", "filled"}
    assert W.refresh_index(spark, index, _documents(spark, NEW)) == 0
    assert set(spark.table(index).inputFiles()) == files


def test_a_stopped_refresh_can_be_repeated(spark, index, monkeypatch):
    before = rows(W.read_index(spark, index))
    # the run stops after its words were written and before its files are listed
    spark.createDataFrame([("half", "changed", 1, 2)], "word string, doc string, tf long, batch long").write.insertInto(index)
    assert rows(W.read_index(spark, index)) == before
    W.refresh_index(spark, index, _documents(spark, NEW))
    assert rows(W.read_index(spark, index)) == _expected(spark, NEW)


def test_old_rows_are_cleared(spark, index):
    W.refresh_index(spark, index, _documents(spark, NEW))
    W.clear_old_rows(spark, index)
    assert rows(W.read_index(spark, index)) == rows(spark.table(index).select("word", "doc", "tf")) == _expected(spark, NEW)
    W.refresh_index(spark, index, _documents(spark, OLD))
    assert rows(W.read_index(spark, index)) == _expected(spark, OLD)
