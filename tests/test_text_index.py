import math
from collections import Counter

import pytest

from batchlens.operators import text_index as X
from batchlens.plans import text_index as P
from tests.conftest import rows, write_tables

CORPUS = [("k", "red kite over red hill"), ("m", "kite festival"), ("p", "hill over the old river hill")]


def _docs(spark, data=CORPUS):
    return spark.createDataFrame(data, "doc string, text string")


def test_small_corpus_index(spark):
    tf = X.term_frequencies(X.tokenize_lines(_docs(spark)))
    assert tf.groupBy().sum("tf").first()[0] == 13
    assert tf.count() == 11
    index = {r.word: [(p.doc, p.tf) for p in r.postings] for r in X.inverted_index(tf).collect()}
    counts = {doc: Counter(text.split(" ")) for doc, text in CORPUS}
    assert index == {word: [(doc, n[word]) for doc, n in counts.items() if n[word]] for word in set().union(*counts.values())}


EDGE = [
    ("d1", "a  b  "),
    ("d2", " a"),
    ("d3", "  "),
    ("d4", "a b\nc"),
    ("d5", "a\n\nb\n"),
    ("d6", "It it,"),
    ("d7", ""),
    ("d8", "x\r\ny\rz"),
]


def test_tokenizers_differ_on_edges(spark):
    by_line = {}
    for r in X.tokenize_lines(_docs(spark, EDGE)).collect():
        by_line.setdefault(r.doc, []).append(r.word)
    whole = {}
    for r in X.tokenize_whole(_docs(spark, EDGE)).collect():
        whole.setdefault(r.doc, []).append(r.word)
    assert by_line == {
        "d1": ["a", "", "b"], "d2": ["", "a"], "d4": ["a", "b", "c"], "d5": ["a", "", "b"],
        "d6": ["It", "it,"], "d8": ["x", "y", "z"],
    }
    assert whole == {
        "d1": ["a", "", "b"], "d2": ["", "a"], "d4": ["a", "b\nc"], "d5": ["a\n\nb\n"],
        "d6": ["It", "it,"], "d7": [""], "d8": ["x\r\ny\rz"],
    }


def test_styles(spark):
    tf = X.term_frequencies(X.tokenize_lines(_docs(spark)))
    numbers = X.number_documents(_docs(spark))
    lines = {s: {r.word: r.line for r in X.index_report(tf, s, numbers).collect()} for s in ["braces", "tuple", "spaced", "map"]}
    assert lines["braces"]["hill"] == '"hill" : {(k,1), (p,2)}'
    assert lines["tuple"]["hill"] == "(hill,[(k,1), (p,2)])"
    assert lines["spaced"]["hill"] == '"hill": {(k, 1),(p, 2)}'
    assert lines["map"]["hill"] == "(hill,Map(0 -> 1, 2 -> 2))"
    assert lines["map"]["festival"] == "(festival,Map(1 -> 1))"


def test_document_numbers_follow_binary_order_across_partitions(spark):
    names = [f"n{i:04d}" for i in range(500)] + ["Z", "a b", "é", "\U0001F600"]
    df = spark.createDataFrame([(n,) for n in names], "doc string").repartition(7)
    got = {r.doc: r.doc_no for r in X.number_documents(df).collect()}
    expected = sorted(names, key=lambda s: s.encode("utf-8"))
    assert [got[n] for n in expected] == list(range(len(names)))


def test_queries_on_table(spark):
    tables = write_tables(spark, {"corpus_files": ([("b.txt", "x y x\nz"), ("a.txt", "y"), ("e", ""), ("s", "  ")], "file_name string, content string")})
    numbered = {r.word: dict(r.counts) for r in P.inverted_index_numbered(spark, tables).collect()}
    # documents without tokens still take a number: a.txt=0, b.txt=1, e=2, s=3
    assert numbered == {"x": {1: 2}, "y": {0: 1, 1: 1}, "z": {1: 1}}
    top = [(r.rank, r.word, r.total, r.df) for r in P.index_top_words(spark, tables).collect()]
    assert top == [(1, "x", 2, 1), (2, "y", 2, 2), (3, "z", 1, 1)]
    lookup = {r.word: (r.df, [(p.doc, p.tf) for p in r.postings]) for r in P.index_word_lookup(spark, tables).collect()}
    assert lookup == {"x": (1, [("b.txt", 2)]), "y": (2, [("a.txt", 1), ("b.txt", 1)]), "zzzabsent": (0, [])}
    stored = P.term_frequencies(spark, tables)
    assert rows(stored, "word", "doc", "tf") == [("x", "b.txt", 2), ("y", "a.txt", 1), ("y", "b.txt", 1), ("z", "b.txt", 1)]


def test_index_job_reads_folder(spark, tmp_dir):
    import os

    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    # File names with characters that need care in paths.
    files = {"a b+c%[x]|y.txt": "p q p\nq", "plain": "q", "_hidden": "p", ".dot": "p", "empty": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {r.word: r.line for r in P.index_job(spark, folder, "braces", os.path.join(tmp_dir, "out")).collect()}
    assert got == {"p": '"p" : {(a b+c%[x]|y.txt,2)}', "q": '"q" : {(a b+c%[x]|y.txt,2), (plain,1)}'}
    written = [r.value for r in spark.read.text(os.path.join(tmp_dir, "out")).collect()]
    assert sorted(written) == sorted(got.values())
    mapped = {r.word: r.line for r in P.index_job(spark, folder, "map").collect()}
    assert mapped["q"] == "(q,Map(0 -> 2, 1 -> 1))"
    tupled = {r.word: r.line for r in P.index_job(spark, folder, "tuple").collect()}
    assert tupled["p\nq"] == "(p\nq,[(a b+c%[x]|y.txt,1)])"


def test_first_tokens_skip_lines_of_spaces(spark):
    docs = _docs(spark, [("a", "   \n  x y"), ("b", "\nz"), ("c", "   "), ("d", ""), ("e", " q"), ("f", "w\r\nv")])
    got = {r.doc: r.word for r in X.first_tokens(docs).collect()}
    assert got == {"a": "", "b": "", "e": "", "f": "w"}


def test_search_ranks_by_rare_words_in_short_documents(spark):
    texts = {"b": "sea sea sky", "a": "sea sea sky", "long": "sea " + "sand " * 40, "other": "sand  rock", "empty": ""}
    queries = [(1, "sea"), (1, "sky"), (2, "sand"), (2, "missing"), (3, "missing"), (4, "")]
    documents = spark.createDataFrame(list(texts.items()), "doc string, text string")
    got = P.search_corpus(documents, spark.createDataFrame(queries, "query int, word string"), top=3)
    words = {doc: text.split() for doc, text in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    want = []
    for query in (1, 2):
        scores = {}
        for word in {w for q, w in queries if q == query}:
            holders = [doc for doc in words if word in words[doc]]
            for doc in holders:
                tf, rarity = words[doc].count(word), math.log(1 + (len(words) - len(holders) + 0.5) / (len(holders) + 0.5))
                scores[doc] = scores.get(doc, 0) + rarity * 2.2 * tf / (tf + 0.3 + 0.9 * len(words[doc]) / mean)
        best = sorted(scores, key=lambda doc: (-round(scores[doc], 6), doc))[:3]
        want += [(query, k, doc, pytest.approx(scores[doc], abs=1e-6)) for k, doc in enumerate(best, 1)]
    assert [tuple(r) for r in got.orderBy("query", "rank").collect()] == want
