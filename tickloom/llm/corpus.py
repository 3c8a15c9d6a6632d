"""Corpus table loaders and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import Folder
from tickloom.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a corpus directory."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to provide one input split per core."""
    docs = load(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    n_splits = (
        Folder(spark, table_path(data_dir, "documents")).size() // _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism) if n_splits < parallelism else docs


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> Column:
    """Build a null-safe 16-byte surrogate key from ``doc_id`` and ``text``.

    Results are joined back to their documents on this key, so null or duplicate ids cause neither incorrect
    matches nor data skew.
    """
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text"))))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, so its columns cannot collide with an operator's."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
