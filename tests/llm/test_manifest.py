"""Test distributed Merkle roots and proofs against a reference tree built level by level."""

import pytest
from pyspark.sql.functions import array_prepend, col, transform, when

from quotemill.llm.manifest import (
    LEAF_FIELDS,
    MerkleTreeShape,
    audit,
    build_manifest,
    root_from_proof,
    find_missing_subtrees,
)
from quotemill.session import checkpoint
from tests.builders import make_df, collect_sorted_rows
from tests.llm.brute_force import hash_leaf, manifest_of, sha256

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def table(spark, rows):
    return make_df(
        spark, SCHEMA, (dict(zip(LEAF_FIELDS, row)) for row in rows)
    ).repartition(3)


def assert_matches_reference_tree(spark, rows, shape):
    manifest = build_manifest(table(spark, rows), shape=shape)
    recomputed_root = root_from_proof(col("leaf"), col("proof"))
    actual = manifest.select(
        "doc_id", "leaf", "subroot", "root", "proof", recomputed_root
    ).collect()
    entries = [(*row[:4], list(map(tuple, row.proof))) for row in actual]
    assert sorted(entries, key=str) == sorted(manifest_of(rows, shape.fan_out), key=str)
    assert {row[-1] for row in actual} == {actual[0].root}
    return actual


@pytest.mark.parametrize("shape", [MerkleTreeShape(2, 0), MerkleTreeShape(3, 1)])
def test_full_and_partial_trees_match_reference(spark, shape):
    rows = [
        (7 * n % 31, f"s{size}", "en", n, "x")
        for size in range(1, 30)
        for n in range(size)
    ]
    assert_matches_reference_tree(spark, rows, shape)


def test_handles_skewed_source_and_edge_case_rows(spark):
    sizes = {"hot": 4_097, "é": 257, "z": 256, "￿": 17, "😀": 16, "": 1}
    rows = [
        (-n, source, "en", n, f"text {n}")
        for source in sizes
        for n in range(sizes[source])
    ]
    rows += [(None,) * 5] * 2 + [
        (1, None, "", 0, ""),
        (1, None, None, 0, "é" * 500_000),
    ]
    assert_matches_reference_tree(spark, rows, MerkleTreeShape())


def test_single_row_root_equals_leaf_hash(spark):
    (entry,) = assert_matches_reference_tree(
        spark, [(1, "web", None, 2, "é:")], MerkleTreeShape()
    )
    assert (entry.root, entry.proof) == (hash_leaf(1, "web", None, 2, "é:"), [])
    with pytest.raises(ValueError, match="two children"):
        MerkleTreeShape(1)


def test_audit_classifies_mismatches(spark):
    rows = [(n, "web", "en", 4, f"Text {n}") for n in range(20)]
    manifest = checkpoint(build_manifest(table(spark, rows)))
    root = manifest.first().root
    assert audit(table(spark, rows), manifest, root).isEmpty()

    # Deliberately corrupt two rows and forge a matching manifest entry for one of them.
    changed = (1, "web", "en", 4, "text 1")
    forged = (2, "web", "en", 4, "Other")
    tampered_rows = [changed, forged, *rows[3:], rows[3], (None, "web", "en", 0, "")]
    leaf = when(col("doc_id") == 2, hash_leaf(*forged)).otherwise(col("leaf"))
    assert collect_sorted_rows(
        audit(table(spark, tampered_rows), manifest.withColumn("leaf", leaf), root)
    ) == [
        (None, "unlisted"),
        (0, "missing"),
        (1, "changed"),
        (2, "forged"),
        (3, "changed"),
    ]


@pytest.fixture(scope="module")
def two_sources(spark):
    """Return rows, manifest and root for a 40-row source (subtrees of 16, 16, 8) and a 2-row source."""
    rows = [
        (n, "books" if n < 40 else "web", "en", 4, f"Text {n}")
        for n in (*range(41), 40)
    ]
    manifest = checkpoint(build_manifest(table(spark, rows)))
    return rows, manifest, manifest.first().root


def test_audit_flags_duplicate_rows_with_copied_proofs(spark, two_sources):
    def shift_position(step):
        return step.withField(
            "siblings", array_prepend(step["siblings"], "")
        ).withField("place", step["place"] + 1)

    # Deliberately forged entries: an exact copy, and one with valid hashes at shifted positions.
    rows, manifest, root = two_sources
    shifted_entry = manifest.filter("doc_id = 6").withColumn(
        "proof", transform("proof", shift_position)
    )
    forged_manifest = manifest.union(manifest.filter("doc_id = 5")).union(shifted_entry)
    mismatches = audit(table(spark, [*rows, rows[5], rows[6]]), forged_manifest, root)
    assert collect_sorted_rows(mismatches) == [(5, "forged"), (6, "forged")]


def test_finds_subtrees_missing_from_manifest(two_sources):
    rows, manifest, root = two_sources
    leaves = [hash_leaf(*row) for row in rows]
    assert find_missing_subtrees(manifest, root).isEmpty()
    partial_manifest = manifest.filter(
        "doc_id != 3 AND doc_id NOT BETWEEN 16 AND 31 AND source = 'books'"
    )
    assert collect_sorted_rows(find_missing_subtrees(partial_manifest, root)) == [
        ([0, 0, 3], leaves[3]),
        ([0, 1], sha256(*leaves[16:32])),
        ([1], sha256(*leaves[40:])),
    ]
    assert collect_sorted_rows(find_missing_subtrees(manifest.limit(0), root)) == [
        ([], root)
    ]
