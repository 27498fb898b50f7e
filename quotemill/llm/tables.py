"""Schemas and reader for the corpus tables, which are always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.datasets import read_files, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its schema in :data:`SCHEMAS`."""
    return read_files(spark, table_path(data_dir, name), SCHEMAS[name])
