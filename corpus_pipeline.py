"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the data directory, which contains
the quality labels and the benchmark. Every stage except the last preserves the input columns,
regardless of their names. Texts are never truncated, and empty input produces empty output. See the
operators in :mod:`quotemill.llm` for full details on edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.llm.columns import pack_row, unpack_row
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.mixing import mix_sources
from quotemill.llm.near_duplicates import drop_near_duplicates
from quotemill.llm.quality_classifier import drop_low_quality, fit_quality_model
from quotemill.llm.queries import N_SHARDS
from quotemill.llm.sharding import assign_shards, write_assigned_shards
from quotemill.llm.tables import read_corpus_table
from quotemill.session import build_session, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and drop those it rejects.

    If no documents are labelled, the input is returned unchanged. Null and blank texts are scored
    like any other, and identical texts get the same prediction.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model) if model.n_examples else docs


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps a single row with the lowest id, even if that row is duplicated. Null and blank
    texts are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing.

    Every row with a contaminated text is dropped, regardless of id. Null and blank texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    A null source is treated as its own source, duplicate rows are sampled together, and null or
    blank texts are sampled with their block. Sources with no words are excluded.
    """
    key_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    return unpack_row(mix_sources(pack_row(docs, **key_columns)))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing ones with those names.

    Duplicate texts go to the same shard but are spaced apart so that a trainer does not read them
    consecutively. Every row gets a unique slot, including rows with a null text or id.
    """
    return assign_shards(docs, N_SHARDS, spread_repeats=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_copies),
    ("mixing", balance_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_assigned_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
