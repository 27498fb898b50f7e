"""Test that source weights reach the target entropy and that sampling follows the weights."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit, xxhash64

from quotemill.llm import queries
from quotemill.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from quotemill.session import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, words

SOURCES = ["web"] * 900 + ["books"] * 90 + [None] * 10
TEXTS = ["word " * (1 + n % 19) for n in range(1_000)]


@pytest.fixture
def docs(spark):
    return documents(spark, TEXTS, sources=SOURCES)


def test_weights_reach_target_entropy(docs):
    sources = compute_source_weights(
        docs, MixtureConfig(target_entropy=0.7, max_epochs=50)
    ).collect()
    entropy = -sum(row.weight * math.log(row.weight) for row in sources) / math.log(3)
    assert entropy == pytest.approx(0.7, abs=1e-6)
    total = sum(row.tokens**row.exponent for row in sources)
    assert all(
        row.weight == pytest.approx(row.tokens**row.exponent / total) for row in sources
    )


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    sources = compute_source_weights(
        docs, MixtureConfig(target_entropy=1, max_epochs=3, budget=0.5)
    ).collect()
    budget = 0.5 * sum(row.tokens for row in sources)
    assert 2.9999 < max(row.weight * budget / row.tokens for row in sources) <= 3
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(max_epochs=2, budget=3)


def test_each_source_meets_its_quota_in_whole_epochs(docs):
    config = MixtureConfig(target_entropy=0.8, max_epochs=6.5)
    mixed = mix_sources(docs, config).collect()
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    for source in compute_source_weights(docs, config).collect():
        source_rows = [row for row in mixed if row.source == source.source]
        assert (
            abs(sum(len(words(row.text)) for row in source_rows) - source.quota)
            <= 19 / 2
        )
        epochs = source.quota / source.tokens
        sample_counts = Counter(row.doc_id for row in source_rows)
        assert set(sample_counts.values()) <= {math.floor(epochs), math.ceil(epochs)}
        assert all(0 <= row.progress < 1 for row in source_rows)


def test_sampling_depends_on_seed_not_partitioning(docs):
    sampled = collect_sorted_rows(mix_sources(docs), "doc_id", "epoch")
    assert (
        collect_sorted_rows(mix_sources(docs.repartition(7, "text")), "doc_id", "epoch")
        == sampled
    )
    assert (
        collect_sorted_rows(mix_sources(docs, MixtureConfig(seed=1)), "doc_id", "epoch")
        != sampled
    )


def test_balanced_corpus_is_unchanged_except_for_sources_without_words(spark):
    texts = ["a b", "a b", None, "", "c " * 4, " ", None]
    docs = documents(
        spark, texts, [1, 1, 2, None, None, 3, 4], [*"xxxx", None, "y", "y"]
    )
    expected_df = docs.filter("source IS DISTINCT FROM 'y'")
    assert collect_sorted_rows(mix_sources(docs), *docs.columns) == collect_sorted_rows(
        expected_df
    )
    single_doc_df = documents(spark, ["word " * 200_000])
    assert collect_sorted_rows(
        mix_sources(single_doc_df), "doc_id", "epoch", "weight"
    ) == [(0, 0, 1.0)]


def reference_weights(token_counts, config):
    """Compute weights by lowering the exponent in shrinking steps to the entropy or epoch limit."""

    def compute_weights(exponent):
        total = sum(count**exponent for count in token_counts.values())
        return {
            source: count**exponent / total for source, count in token_counts.items()
        }

    def is_within_limits(weights):
        entropy = -sum(
            weight * math.log(weight, len(weights)) for weight in weights.values()
        )
        epochs = max(
            weights[source] * token_counts.total() / token_counts[source]
            for source in weights
        )
        return entropy < config.target_entropy and epochs <= config.max_epochs

    exponent = 1.0
    for digit in range(1, 13):
        while is_within_limits(compute_weights(exponent - 0.1**digit)):
            exponent -= 0.1**digit
    return compute_weights(exponent)


def test_query_matches_sequential_sampling(spark, docs, tmp_path):
    config = MixtureConfig()
    token_counts = Counter()
    expected = []
    doc_hashes = dict(
        docs.select("doc_id", xxhash64(lit(config.seed), "doc_id", "text")).collect()
    )
    blocks = list(product(set(SOURCES), range(math.ceil(config.max_epochs)), range(30)))
    blocks_df = create_local_df(spark, blocks, "source string, epoch int, block bigint")
    block_hashes = {
        r[:3]: r[3]
        for r in blocks_df.select("*", xxhash64(lit(config.seed), "*")).collect()
    }
    for source, text in zip(SOURCES, TEXTS):
        token_counts[source] += len(words(text))
    for source, weight in reference_weights(token_counts, config).items():
        doc_ids = [doc_id for doc_id in doc_hashes if SOURCES[doc_id] == source]
        remaining_quota, n_blocks = round(weight * token_counts.total()), math.ceil(
            math.sqrt(len(doc_ids))
        )
        for epoch, _, _, doc_id in sorted(
            (
                epoch,
                block_hashes[source, epoch, doc_hashes[doc_id] % n_blocks],
                doc_hashes[doc_id],
                doc_id,
            )
            for epoch, doc_id in product(range(math.ceil(config.max_epochs)), doc_ids)
        ):
            n_tokens = len(words(TEXTS[doc_id]))
            expected += [(doc_id, epoch, round(weight, 6))] * (
                n_tokens / 2 <= remaining_quota
            )
            remaining_quota -= n_tokens
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixed = queries.temperature_mix(spark, str(tmp_path))
    assert collect_sorted_rows(mixed, "doc_id", "epoch", "weight") == sorted(expected)
