"""Corpus table schemas and document key helpers.

A document is identified by its ``doc_id`` and text. Rows that match on both are treated as one
document and get the same result. Rows with a shared or null id are distinguished by a text hash.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct

from cabtally.operators.keys import join_null_safe
from cabtally.sources.files import join, escape_glob

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join(escape_glob(data_dir), f"{name}.parquet")
    )


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` followed by ``columns``."""
    return docs.select("doc_id", F.hash("text").alias("text_hash"), *columns)


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` by a null-safe ``semi`` or ``anti`` join to ``keys`` on the document key."""
    keyed_df = select_with_key(docs, struct("*").alias("row"))
    return join_null_safe(
        keyed_df, keys.select(*DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, how
    ).select("row.*")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``num_folds``; false for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
