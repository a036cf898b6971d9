"""Inverted-index queries and jobs.

Queries read the table ``corpus_files(file_name, content)``; jobs read a
folder of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import text_index as X
from batchlens.session import fresh_path, fresh_table_name, stored
from batchlens.sources import read_documents, write_text
from batchlens.sources.files import file_name


# The tokenizers, counts and report lines stated in DuckDB SQL over corpus_files.
_SPLIT_SPACES = (
    "CASE WHEN {x} = '' THEN ['']::VARCHAR[] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({x}, ' '), ' ') END"
)
_LINES = (
    "CASE WHEN text = '' THEN []::VARCHAR[] "
    "WHEN regexp_matches(text, '[\\r\\n]$') THEN list_slice(regexp_split_to_array(text, '\\r\\n|\\r|\\n'), 1, "
    "len(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) - 1) "
    "ELSE regexp_split_to_array(text, '\\r\\n|\\r|\\n') END"
)
_ALL_DOCS = "SELECT file_name AS doc, content AS text FROM corpus_files"
_ELIGIBLE_DOCS = _ALL_DOCS + " WHERE NOT regexp_matches(file_name, '^[_.]') AND content <> ''"


def _line_tokens(docs: str) -> str:
    lines = f"SELECT doc, unnest({_LINES}) AS line FROM ({docs})"
    return f"SELECT doc, unnest({_SPLIT_SPACES.format(x='line')}) AS word FROM ({lines})"


def _whole_tokens(docs: str) -> str:
    return f"SELECT doc, unnest({_SPLIT_SPACES.format(x='text')}) AS word FROM ({docs})"


def _tf(tokens: str) -> str:
    return f"SELECT word, doc, count(*) AS tf FROM ({tokens}) GROUP BY word, doc"


def _pairs_line(tokens: str, head: str, pair: str, sep: str, tail: str) -> str:
    return (
        f"SELECT word, {head} || string_agg({pair}, '{sep}' ORDER BY doc) || {tail} AS line "
        f"FROM ({_tf(tokens)}) GROUP BY word"
    )


READ_DOCUMENTS_SQL = _ELIGIBLE_DOCS
READ_LINES_SQL = f"""
SELECT doc, CAST(unnest(range(len(lines))) AS BIGINT) AS line_no, unnest(lines) AS line
FROM (SELECT doc, {_LINES} AS lines FROM ({_ELIGIBLE_DOCS}))
"""
TOKENIZE_LINES_SQL = _line_tokens(_ALL_DOCS)
TOKENIZE_WHOLE_SQL = _whole_tokens(_ALL_DOCS)
TERM_FREQUENCIES_SQL = _tf(_line_tokens(_ALL_DOCS))
INDEX_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total, df
FROM (SELECT word, sum(tf)::BIGINT AS total, count(*) AS df FROM ({TERM_FREQUENCIES_SQL}) GROUP BY word)
ORDER BY total DESC, word LIMIT 20
"""
DOCUMENT_KEYWORDS_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM ({TERM_FREQUENCIES_SQL}) WHERE word <> ''),
s AS (SELECT *, round(tf * ln((SELECT count(*) FROM corpus_files) / df), 6) AS score FROM t),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS INTEGER) AS rank FROM s)
SELECT doc, rank, word, tf, df, score FROM r WHERE rank <= 10
"""
INDEX_BRACES_JOB_SQL = _pairs_line(
    _line_tokens(_ELIGIBLE_DOCS), "'\"' || word || '\" : {'", "'(' || doc || ',' || tf || ')'", ", ", "'}'"
)
INDEX_TUPLE_JOB_SQL = _pairs_line(
    _whole_tokens(_ELIGIBLE_DOCS), "'(' || word || ',['", "'(' || doc || ',' || tf || ')'", ", ", "'])'"
)
INDEX_SPACED_JOB_SQL = _pairs_line(
    _whole_tokens(_ELIGIBLE_DOCS), "'\"' || word || '\": {'", "'(' || doc || ', ' || tf || ')'", ",", "'}'"
)
INDEX_NUMBERED_JOB_SQL = f"""
WITH n AS (SELECT doc, row_number() OVER (ORDER BY doc) - 1 AS no FROM ({_ELIGIBLE_DOCS})),
t AS (SELECT word, no, tf FROM ({_tf(_line_tokens(_ELIGIBLE_DOCS))}) JOIN n USING (doc))
SELECT word, '(' || word || ',Map(' || string_agg(no || ' -> ' || tf, ', ' ORDER BY no) || '))' AS line
FROM t GROUP BY word
"""


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as ``(doc, text)``: every row of corpus_files."""
    files = spark.read.parquet(f"{tables_dir}/corpus_files.parquet")
    return files.select(F.col("file_name").alias("doc"), F.col("content").alias("text"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line-then-space token."""
    return X.tokenize_lines(corpus(spark, tables_dir))


def tokenize_whole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whole-text space token."""
    return X.tokenize_whole(corpus(spark, tables_dir))


def _term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.term_frequencies(tokenize_lines(spark, tables_dir))


def store_term_frequencies(tf: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Store the flat index as a Parquet table, range-clustered by word, and return the table.

    Sorting by word inside range partitions lets a word lookup prune files
    and row groups by their min/max statistics. A very common word's rows are
    spread over several ranges by document.
    """
    writer = tf.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc").write.format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.mode("errorifexists").saveAsTable(table)
    return tf.sparkSession.table(table)


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, doc, tf) over line-then-space tokens, stored as a table and read back."""
    name = fresh_table_name("term_frequencies")
    return store_term_frequencies(_term_frequencies(spark, tables_dir), name, fresh_path(spark, name))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best set each file apart from the rest of the corpus."""
    return X.keywords(_term_frequencies(spark, tables_dir), corpus(spark, tables_dir).count())


def search_corpus(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """Index ``documents`` (``doc``, ``text``) in tables and answer ``queries`` (``query``, ``word``) from these."""
    spark, name = documents.sparkSession, fresh_table_name("search_index")
    index = store_term_frequencies(X.term_frequencies(X.tokenize_lines(documents)), name, fresh_path(spark, name))
    lengths = stored(X.document_lengths(index), "document_lengths")
    return X.search(index, lengths, documents.count(), queries, top)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, df, postings) with postings in binary order of doc."""
    return X.inverted_index(_term_frequencies(spark, tables_dir))


def inverted_index_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, counts) with a file-name-to-count map."""
    return X.inverted_index_map(_term_frequencies(spark, tables_dir))


def inverted_index_numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, counts) keyed by document numbers in file-name order; every row is numbered."""
    docs = corpus(spark, tables_dir)
    return X.inverted_index_numbered(X.term_frequencies(X.tokenize_lines(docs)), X.number_documents(docs))


def index_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words with their totals and document frequency."""
    return X.top_words(_term_frequencies(spark, tables_dir), 20)


def index_word_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of each document's first token, plus one word absent from the corpus, from the stored index."""
    index = term_frequencies(spark, tables_dir)
    first = X.first_tokens(corpus(spark, tables_dir)).select("word")
    return X.lookup_words(index, first.unionByName(spark.range(1).select(F.lit("zzzabsent").alias("word"))))


def _file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.text(input_dir).select(
        file_name(F.col("_metadata.file_name")).alias("doc"), F.col("value").alias("line")
    )


def index_job(spark: SparkSession, input_dir: str, style: str, output_path: str | None = None) -> DataFrame:
    """Index a folder of text files and render one line per word, ordered by word.

    ``braces`` and ``map`` split files into lines, then on single spaces;
    ``tuple`` and ``spaced`` split each whole file on single spaces. ``map``
    keys postings by document number in file-name order over the folder's
    eligible files. With ``output_path`` the lines are written there as text
    (the path must not exist). Returns ``(word, line)`` ordered by word.
    """
    if style in ("braces", "map"):
        lines = _file_lines(spark, input_dir)
        tf = X.term_frequencies(X.tokenize_line_rows(lines))
        # a file with content has a line, so the listing tells which files count
        files = spark.read.format("binaryFile").load(input_dir).where("length > 0")
        numbers = X.number_documents(files.select(file_name(F.col("_metadata.file_name")).alias("doc"))) if style == "map" else None
    elif style in ("tuple", "spaced"):
        tf = X.term_frequencies(X.tokenize_whole(read_documents(spark, input_dir)))
        numbers = None
    else:
        raise ValueError(f"unknown index style: {style}")
    report = stored(X.index_report(tf, style, numbers), "index_report").orderBy("word")
    if output_path is not None:
        write_text(report.select("line"), output_path)
    return report
