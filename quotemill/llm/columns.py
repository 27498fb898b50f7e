"""Column helpers shared by the corpus operators. They run in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    split,
    struct,
    unhex,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return the binary SHA-256 digest of ``text``, a compact key for exact matching."""
    return unhex(sha2(text_or_empty(), 256))


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens."""
    return array_remove(split(text, r"\s+"), "")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return true if the CRC32 of ``doc_id`` maps to ``fold``. Null IDs belong to every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def pack_row(docs: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``helper_cols``, avoiding name collisions."""
    aliased_cols = (column.alias(name) for name, column in helper_cols.items())
    return docs.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`pack_row` and add ``result_cols``, overwriting columns with the same name."""
    original_cols = [
        col("row")[name].alias(name) for name in packed_df.schema["row"].dataType.names
    ]
    output_cols = {
        name.lower(): column
        for name, column in zip(packed_df.select(*original_cols).columns, original_cols)
    }
    output_cols |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return packed_df.select(*output_cols.values())


def bounded_sample(df: DataFrame, sample_hash: Column, size: int) -> DataFrame:
    """Return one row for each of the ``size`` smallest distinct values of ``sample_hash``.

    Only the hashes are ranked. Rows are then selected with a threshold filter, so rows outside the
    sample are never shuffled.
    """
    smallest_hashes = (
        df.select(sample_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    threshold = smallest_hashes.agg(F.max("draw")).first()[0]
    sampled_df = pack_row(df, draw=sample_hash).filter(
        col("draw") <= lit(threshold).cast("bigint")
    )
    return unpack_row(sampled_df.dropDuplicates(["draw"]))
