"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    size,
    spark_partition_id,
    when,
)

from quotemill.llm import near_duplicates
from quotemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from quotemill.llm.sketches import compute_similarity_sketches
from quotemill.session import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, edited, ascii_lower, generate_text, words

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def shingles(text, width):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(texts, width, percent):
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def make_edge_case_corpus():
    """Build variants around the threshold, pairs unlinked to their hub, an edit chain and edge cases."""
    original = generate_text("original", 200)
    chain = [generate_text("chain", 120)]
    variants = [edited(original, seed, seed % 9) for seed in range(60)]
    derived_variants = [
        edited(variant, 1, 1) for variant in variants if variant != original
    ][::4]
    for step in range(12):
        chain.append(edited(chain[-1], step, 2))
    long_text = generate_text("long", 30_000)
    edge_cases = [
        None,
        "",
        " \t\n",
        "Two words",
        "two\nWORDS ",
        "two",
        "É",
        "é",
        "a a a a a",
        "a a a",
    ]
    return [
        *chain[::-1],
        *variants,
        *derived_variants,
        *edge_cases,
        long_text,
        edited(long_text, 0, 50),
        generate_text("other", 200),
    ]


@pytest.mark.parametrize(
    "similarity, percent", [(STRICT_SIMILARITY, 85), (SimilarityConfig(), 80)]
)
def test_matches_brute_force(spark, monkeypatch, similarity, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3_000)
    texts = make_edge_case_corpus()
    expected = brute_force(texts, similarity.shingle_words, percent)
    assert (
        collect_sorted_rows(near_duplicate_groups(documents(spark, texts), similarity))
        == expected
    )


@pytest.mark.parametrize("block_shingles", [2_000, 1 << 18])
def test_groups_transitive_duplicates_of_varying_length(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(0)
    original = generate_text("original", 150)
    texts = [original, *(edited(original, seed, seed % 7) for seed in range(30))]
    for step in range(120):
        parent = rng.choice(texts)
        n_words = rng.randrange(1, 22)
        longer = f"{parent} {generate_text(step, n_words)}"
        shorter = parent.split(" ", n_words)[-1]
        texts.append(rng.choice([longer, shorter, edited(parent, -step, n_words // 4)]))
    expected = brute_force(texts, 3, 85)
    assert (
        collect_sorted_rows(
            near_duplicate_groups(documents(spark, texts), STRICT_SIMILARITY)
        )
        == expected
    )
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100


def test_independent_edits_are_pruned_before_tiling(spark, monkeypatch):
    """Among about 300 variants around the threshold, only the two with shared edits can add an edge."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3_000)

    def replace_words(text, seed, n_edits):
        positions = random.Random(seed).sample(range(200), n_edits)
        return " ".join(
            f"<{seed}>" if i in positions else w for i, w in enumerate(text.split())
        )

    hub = generate_text("original", 200)
    texts = [replace_words(hub, seed, 1 + seed % 9) for seed in range(300)]
    texts += [
        replace_words(hub, "far", 8),
        replace_words(replace_words(hub, "far", 8), "farther", 1),
    ]
    hub_shingles = shingles(hub, 3)
    shingle_sets = [shingles(text, 3) for text in texts]
    member_rows = [
        (
            0,
            node,
            len(node_shingles),
            len(hub_shingles),
            [hash(shingle) for shingle in node_shingles ^ hub_shingles],
        )
        for node, node_shingles in enumerate(shingle_sets)
    ]
    schema = "hub bigint, node bigint, size bigint, hub_size int, changes array<bigint>"
    is_linked = STRICT_SIMILARITY.links(col("size") + col("hub_size"), size("changes"))
    members_df = create_local_df(spark, member_rows, schema).withColumn(
        "linked", is_linked
    )

    candidates_df = near_duplicates._select_candidate_members(
        members_df, STRICT_SIMILARITY
    )

    assert 100 < members_df.filter("linked").count() < 200
    assert collect_sorted_rows(candidates_df.filter("side = 1"), "node") == [
        (300,),
        (301,),
    ]
    assert set(
        collect_sorted_rows(
            near_duplicates._find_member_edges(members_df, STRICT_SIMILARITY)
        )
    ) == {(301, 300)}


def test_skewed_hub_is_balanced_across_partitions_and_each_pair_joins_once(
    spark, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "32")
    node = col("id")
    candidates_df = spark.range(2_700).select(
        when(node < 900, 0).otherwise(floor(node / 3)).alias("hub"),
        node.alias("node"),
        lit(200).alias("size"),
        array(node).alias("changes"),
        lit(257).alias("weight"),
        explode(lit([0, 1])).alias("side"),
    )
    tiles_df = near_duplicates._assign_tiles(candidates_df)
    partition_sizes = [
        n_rows
        for _, n_rows in collect_sorted_rows(
            tiles_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 32 and max(partition_sizes) < 3 * np.median(
        partition_sizes
    )

    left_df, right_df = (
        tiles_df.filter(f"hub = 0 AND side = {side}").select(
            "tile", col("node").alias(name)
        )
        for side, name in enumerate("ab")
    )
    pair_counts = left_df.join(right_df, "tile").agg(
        F.count("*"), count_distinct("a", "b")
    )
    assert collect_sorted_rows(pair_counts) == [(900**2, 900**2)]


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        make_numbered_text("a", 22),
        make_numbered_text("a", 19),
        make_numbered_text("b", 21),
        make_numbered_text("b", 18),
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), STRICT_SIMILARITY)
    assert collect_sorted_rows(groups_df, "n_shingles", "component_id") == [
        (16, 3),
        (17, 0),
        (19, 2),
        (20, 0),
    ]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    a, b, c = (generate_text(seed, 60) for seed in "abc")
    docs = documents(
        spark, [a, a, a, b, c, c, None, None], [5, 5, None, 5, None, None, 7, 7]
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        (None, 5, False),
        *[(5, 5, True)] * 3,
        *[(7, 7, True)] * 2,
    ]
    expected = [(None, c), (5, min(a, b)), (5, max(a, b)), (7, None), (7, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "text") == expected


@pytest.mark.parametrize("n_elements", [3, 30, 3_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(n_elements):
    elements = np.random.default_rng(n_elements).integers(
        2**63, size=n_elements, dtype=np.uint64
    )
    third = n_elements // 3
    hashes = np.concatenate([elements[: 2 * third], elements[third:]])
    sketches = compute_similarity_sketches(hashes, np.repeat([0, 1], 2 * third), 2, 512)
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(1 / 3, abs=0.07)


def test_lsh_band_count_meets_false_negative_target():
    assert (STRICT_SIMILARITY.bands, SimilarityConfig().bands) == (30, 46)
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=1)
