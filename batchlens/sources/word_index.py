"""A stored word index that is kept up to date by indexing only new and changed files.

The index is a table ``(word, doc, tf, batch)`` that only grows, next to a list of
the files' digests. The newest entry of a file names the batch whose rows count;
rows of earlier contents and of deleted files are passed over until they are
cleared away. A batch's words are complete before its files are listed, so a
stopped refresh leaves each file in its old or its new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.text_index import term_frequencies, tokenize_lines
from batchlens.session import stored
from batchlens.sources.replacement import replace_rows, settle, staged
from batchlens.sources.tables import create_table


def create_index(spark: SparkSession, name: str) -> bool:
    """Create an empty index; no-op if it exists."""
    create_table(spark, f"{name}__files", "doc string, digest string, batch long")
    return create_table(spark, name, "word string, doc string, tf long, batch long")


def _by_word(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc")


def _by_file(rows: DataFrame) -> DataFrame:
    return rows.repartition("doc")


def _stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """A table's rows; while it is being rewritten, those of its stage."""
    rows = staged(spark, table)
    return spark.table(table) if rows is None else rows


def _newest_files(spark: SparkSession, name: str) -> DataFrame:
    newest = _stored_rows(spark, f"{name}__files").groupBy("doc").agg(F.max_by(F.struct("digest", "batch"), "batch").alias("newest"))
    return newest.select("doc", "newest.*")


def _current_rows(spark: SparkSession, name: str) -> DataFrame:
    files = _newest_files(spark, name).where("digest is not null")
    return _stored_rows(spark, name).join(files.select("doc", "batch"), ["doc", "batch"], "left_semi")


def read_index(spark: SparkSession, name: str) -> DataFrame:
    """``(word, doc, tf)`` of the files as they were at the last refresh."""
    return _current_rows(spark, name).select("word", "doc", "tf")


def refresh_index(spark: SparkSession, name: str, documents: DataFrame) -> int:
    """Bring the index up to ``documents`` (``doc``, ``text``), all files there are now.

    Words are counted only for files that are new or whose text has changed. Returns
    the number of files added, changed or deleted; if there are none, nothing is written.
    """
    settle(spark, name, _by_word)
    settle(spark, f"{name}__files", _by_file)
    now = documents.select("doc", F.sha2("text", 256).alias("digest"))
    before = _newest_files(spark, name).where("digest is not null").select("doc", F.col("digest").alias("old"))
    changed = stored(now.join(before, "doc", "full_outer").where(~F.col("digest").eqNullSafe(F.col("old"))).select("doc", "digest"), "changed_files")
    count = changed.count()
    if count:
        used = [spark.table(t).agg(F.max("batch")).first()[0] or 0 for t in (name, f"{name}__files")]
        batch = F.lit(max(used) + 1).cast("long").alias("batch")
        texts = documents.join(changed.where("digest is not null"), "doc", "left_semi")
        words = term_frequencies(tokenize_lines(texts)).select("word", "doc", "tf", batch)
        _by_word(words).write.insertInto(name)
        changed.select("doc", "digest", batch).write.insertInto(f"{name}__files")
    return count


def clear_old_rows(spark: SparkSession, name: str) -> None:
    """Rewrite the index without rows of earlier contents and deleted files."""
    replace_rows(spark, name, _current_rows(spark, name).select("word", "doc", "tf", "batch"), _by_word)
    files = _newest_files(spark, name).where("digest is not null").select("doc", "digest", "batch")
    replace_rows(spark, f"{name}__files", files, _by_file)
