"""Test that operators and stages handle empty tables, nulls and conflicting column names."""

import pytest
from pyspark.sql.functions import concat, left, lit

import corpus_pipeline
from quotemill.llm.manifest import build_manifest
from quotemill.llm.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from quotemill.llm.quality_classifier import fit_quality_model, score_quality
from quotemill.llm.tables import SCHEMAS, read_corpus_table
from tests.builders import write_parquet
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text

BENCHMARK_ITEM = generate_text("item", 20)


def bind_table(name, operator):
    return lambda docs, folder: operator(
        docs, read_corpus_table(docs.sparkSession, folder, name)
    )


def fit_and_score_quality(docs, labels):
    return score_quality(docs, fit_quality_model(docs, labels))


def train_and_tag_personal_data(docs):
    # The email address is synthetic test data.
    training_df = docs.withColumn(
        "text", concat(left("text", lit(99)), lit(" a@b.example"))
    )
    return find_personal_data(
        docs, train_tagger(label_by_patterns(training_df), steps=5)
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in (1, 2, 3, None)]
    write_parquet(folder / "labels.parquet", SCHEMAS["labels"], labels)
    write_parquet(
        folder / "benchmark.parquet",
        SCHEMAS["benchmark"],
        [{"text": BENCHMARK_ITEM}, {}],
    )
    return str(folder)


@pytest.fixture
def odd_docs(spark):
    texts = [
        None,
        "",
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        generate_text("long", 30_000),
        None,
        " \n",
    ]
    docs = documents(spark, texts, [None, 1, 2, 2, 3, 3, None], [None] * 7)
    return docs.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def get_passthrough_columns(row):
    return {name for name, value in row.asDict().items() if value == "own"}


@pytest.mark.parametrize("number, n_rows", list(enumerate([7, 6, 5, 7, 7])))
def test_stages_handle_edge_case_and_empty_inputs(
    spark, odd_docs, folder, number, n_rows
):
    _, stage = corpus_pipeline.STAGES[number]
    result = stage(spark, odd_docs, folder)
    rows = result.collect()
    assert len(rows) == n_rows
    if stage is not corpus_pipeline.place_in_shards:
        assert result.dtypes == odd_docs.dtypes
        assert all(
            get_passthrough_columns(row) == set(CONFLICTING_COLUMNS) for row in rows
        )
    assert stage(spark, odd_docs.limit(0), folder).collect() == []
