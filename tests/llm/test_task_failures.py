"""Test that task retries (e.g. after executor loss) and disabling broadcasts preserve results."""

import pytest
from pyspark.sql.functions import col

from quotemill.llm.language_model import score_texts
from quotemill.llm.line_templates import drop_template_lines
from quotemill.llm.manifest import build_manifest
from quotemill.llm.mixing import mix_sources
from quotemill.llm.near_duplicates import near_duplicate_groups
from quotemill.llm.repeated_passages import remove_repeated_passages
from quotemill.llm.sharding import assign_shards
from quotemill.operators import joins
from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, edited, generate_text

OPERATORS = {
    "near_duplicates": near_duplicate_groups,
    "line_templates": drop_template_lines,
    "mixing": mix_sources,
    "sharding": lambda docs: assign_shards(docs, 4),
    "language_model": lambda docs: score_texts(docs, col("doc_id") % 5 > 0),
    "repeated_passages": lambda docs: remove_repeated_passages(docs).drop("removed"),
    "manifest": lambda docs: build_manifest(docs, ["doc_id", "text"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, flaky, name):
    texts = [
        f"{edited(generate_text(n % 20, 80), n, n % 3)}\nPage {n}" for n in range(150)
    ]
    docs = documents(spark, texts, sources=["web"] * 140 + ["books"] * 10)
    assert collect_sorted_rows(OPERATORS[name](flaky(docs))) == collect_sorted_rows(
        OPERATORS[name](docs)
    )


@pytest.mark.parametrize(
    "name", ["near_duplicates", "line_templates", "sharding", "repeated_passages"]
)
def test_shuffle_joins_match_broadcast_joins_on_skewed_data(
    spark, set_conf, monkeypatch, name
):
    texts = [
        f"{edited(generate_text(n * (n % 3 == 0), 80), n, n % 2)}\nPage 1"
        for n in range(600)
    ]
    docs = documents(spark, texts)
    expected = collect_sorted_rows(OPERATORS[name](docs))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_sorted_rows(OPERATORS[name](docs)) == expected
