"""Build and verify a dataset's Merkle manifest: a root hash and an inclusion proof for each row.

Each source has its own tree over its rows, and a top-level tree is built over their roots (the
*subroots*). A tree is split into aligned partitions of ``fan_out ** local_levels`` leaves, and each
partition hashes its subtree locally. The upper levels are computed with a butterfly exchange. In
round *r*, partitions whose numbers differ only in digit *r* exchange their current subtree roots.
Each one takes the hash of those roots as its next ancestor and adds the other roots to its proof as
siblings. After the last round, every partition has the root and its complete upper proof, so no
top-down pass is needed. No group has more than ``fan_out`` members. Implemented entirely with
DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_insert,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from quotemill.llm.columns import pack_row, unpack_row
from quotemill.operators.joins import prepare_lookup_table
from quotemill.operators.ranking import with_position
from quotemill.session import checkpoint, create_local_df

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One step per level, from leaf to root: the node's child index and its sibling hashes in order.
PROOF_SCHEMA = "array<struct<place: int, siblings: array<string>>>"


@dataclass(frozen=True)
class MerkleTreeShape:
    """Merkle tree layout.

    ``fan_out`` is the maximum number of children per node. ``local_levels`` affects only how the
    work is partitioned, not the hashes.
    """

    fan_out: int = 16
    local_levels: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.local_levels < 0:
            raise ValueError(
                "A node needs two children or more, and levels cannot be negative."
            )


def leaf_hash(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    string_cols = (
        (F.col(f) if isinstance(f, str) else f).cast("string") for f in fields
    )
    length_prefixed = (
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof.

    The result matches the manifest root only if the row is authentic.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return _hash_nodes(array_insert(step["siblings"], step["place"] + 1, node))

    return aggregate(proof, leaf, hash_parent)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = LEAF_FIELDS,
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Drop ``text`` from each row and add its ``leaf``, ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by ``doc_id`` within each ``source``, and subroots by the byte order of their
    source. Nulls sort first in both cases, and a null source is treated like any other. Ties on id
    are broken by leaf hash, and each duplicate row gets its own leaf. While a level has multiple
    nodes, each group of ``fan_out`` consecutive nodes is hashed into a parent, including a final
    partial group of even a single node. For a source with one row, the leaf is the subroot.

    Texts are hashed in full before any shuffle, and null and empty fields hash differently.
    Existing columns with the same names as the outputs are overwritten. Empty input returns no
    rows.
    """
    key_cols = {
        "tree": struct("source"),
        "id": F.col("doc_id"),
        "node": leaf_hash(fields),
    }
    packed = pack_row(docs, **key_cols, copy=monotonically_increasing_id())
    leaves = checkpoint(packed.withColumn("row", F.col("row").dropFields("text")))
    partitions = _build_partition_subtrees(
        with_position(leaves, ["tree"], ["id", "node", "copy"]), shape
    )
    upper_proofs = _butterfly_exchange(partitions, shape)

    subroots = upper_proofs.filter(F.col("number") == 0).select(
        F.col("tree").alias("row"), lit(0).alias("tree"), "node"
    )
    top_partitions = _build_partition_subtrees(
        with_position(subroots, ["tree"], ["row"]), shape
    )
    subroot_proofs = _with_proofs(
        top_partitions, _butterfly_exchange(top_partitions, shape), shape
    ).select(
        F.col("row").alias("tree"),
        F.col("node").alias("root"),
        F.col("proof").alias("crown"),
    )
    joined_proofs = upper_proofs.join(prepare_lookup_table(subroot_proofs), "tree")
    row_proofs = _with_proofs(
        partitions, joined_proofs.withColumn("proof", concat("proof", "crown")), shape
    )
    output_cols = {"leaf": "leaf", "subroot": "node", "root": "root", "proof": "proof"}
    return unpack_row(
        row_proofs, **{name: F.col(column) for name, column in output_cols.items()}
    )


def audit(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str] = LEAF_FIELDS,
) -> DataFrame:
    """Reconcile a dataset against a manifest and a trusted ``root``, returning mismatched ids.

    ``finding`` is ``missing``, ``unlisted`` or ``changed``, or ``forged`` if a manifest entry's
    proof is invalid or duplicated. A null id is treated like any other, and each row must occur as
    many times as it is listed. Rows deleted from both the dataset and the manifest leave no id to
    report; use :func:`find_missing_subtrees` to detect them.
    """
    expected = (
        manifest.groupBy("doc_id", "leaf", _leaf_path())
        .agg((bool_and(_is_valid_proof(root)) & (count("*") == 1)).alias("ok"))
        .select("doc_id", "leaf", lit(True).alias("is_listed"), "ok")
    )
    actual = docs.select("doc_id", leaf_hash(fields), lit(False), lit(True))
    n_listed = F.col("n_listed")
    n_present = F.col("n_present")
    finding = (
        when(~bool_and("ok"), "forged")
        .when(F.sum(n_present) == 0, "missing")
        .when(F.sum(n_listed) == 0, "unlisted")
        .when(bool_or(n_listed != n_present), "changed")
    )
    return (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(
            count_if("is_listed").alias("n_listed"),
            count_if(~F.col("is_listed")).alias("n_present"),
            bool_and("ok").alias("ok"),
        )
        .groupBy("doc_id")
        .agg(finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def find_missing_subtrees(manifest: DataFrame, root: str) -> DataFrame:
    """Return the maximal subtrees under the trusted ``root`` that have no valid manifest entry.

    Each result has a ``path`` (child indices from the root down) and a ``node`` hash, which for a
    single row is its leaf hash. Both are recovered from the sibling hashes in other entries'
    proofs. If neither this function nor :func:`audit` reports anything, the dataset matches the
    root exactly. If there are no valid entries, the root itself is the only result. Sibling groups
    are aggregated map-side, so the rows under a tree node are never collected in one place.
    """
    valid_entries = manifest.filter(_is_valid_proof(root))
    if valid_entries.isEmpty():
        return create_local_df(
            manifest.sparkSession, [([], root)], "path array<int>, node string"
        )
    step = F.col("step")
    children = array_insert(step["siblings"], step["place"] + 1, lit(""))
    return (
        valid_entries.select(
            _leaf_path(), posexplode(reverse("proof")).alias("depth", "step")
        )
        .groupBy(F.slice("path", 1, F.col("depth")).alias("parent"))
        .agg(collect_set(step["place"]).alias("reached"), first(step).alias("step"))
        .select("parent", "reached", posexplode(children).alias("place", "node"))
        .filter(~array_contains("reached", F.col("place")))
        .select(array_append("parent", F.col("place")).alias("path"), "node")
    )


def _leaf_path() -> Column:
    """Return the child indices from the root to an entry's leaf, which uniquely identify it."""
    return reverse("proof.place").alias("path")


def _is_valid_proof(root: str) -> Column:
    """Check that an entry's proof is well formed and resolves to ``root``.

    Sibling lengths are validated because splitting the concatenated hashes at different offsets
    could forge another position.
    """

    def is_well_formed(step: Column) -> Column:
        has_valid_lengths = forall(
            step["siblings"], lambda node: octet_length(node) == len(root)
        )
        return has_valid_lengths & step["place"].between(0, size(step["siblings"]))

    computed_root = when(
        forall("proof", is_well_formed), root_from_proof(F.col("leaf"), F.col("proof"))
    )
    return computed_root.eqNullSafe(root)


def _hash_nodes(nodes: Column) -> Column:
    return sha2(array_join(nodes, ""), 256)


def _proof_step(nodes: Column, index: Column) -> Column:
    """Build the proof step for one level as a single-element array."""
    siblings = concat(F.slice(nodes, 1, index), F.slice(nodes, index + 2, size(nodes)))
    return array(struct(index.cast("int").alias("place"), siblings.alias("siblings")))


def _has_level(level: int, shape: MerkleTreeShape) -> Column:
    """Check whether a tree has multiple nodes at ``level``, where the leaves are level 0."""
    return F.col("group_size") > shape.fan_out**level


def _parent_hash(nodes: Column, level: int, shape: MerkleTreeShape) -> Column:
    """Hash siblings into their parent, or pass the root through if the tree is already finished."""
    return when(_has_level(level, shape), _hash_nodes(nodes)).otherwise(nodes[0])


def _build_partition_subtrees(
    indexed_leaves: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Return one row per partition ``number``, with its root ``node`` and subtree in ``below``."""
    partition_size = shape.fan_out**shape.local_levels
    df = indexed_leaves.withColumns(
        {"number": expr(f"position div {partition_size}"), "below": F.col("row")}
    )
    df = df.repartition("tree", "number")
    for level in range(shape.local_levels):
        parent = expr(f"position div {shape.fan_out}")
        nodes = F.col("below.node")
        df = (
            df.groupBy("tree", "group_size", "number", parent.alias("parent"))
            .agg(
                sort_array(collect_list(struct("position", "node", "below"))).alias(
                    "below"
                )
            )
            .withColumnRenamed("parent", "position")
            .withColumn("node", _parent_hash(nodes, level, shape))
        )
    return checkpoint(df.select("tree", "group_size", "number", "node", "below"))


def _butterfly_exchange(partitions: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """Return each partition's tree root as ``node`` and the ``proof`` from its subtree to it."""
    max_leaves = partitions.agg(F.max("group_size")).first()[0] or 0
    state = partitions.drop("below").withColumn("proof", array().cast(PROOF_SCHEMA))
    level = shape.local_levels
    while shape.fan_out**level < max_leaves:
        state = _run_exchange_round(state, level, shape)
        level = level + 1
    return checkpoint(state)


def _run_exchange_round(
    state: DataFrame, level: int, shape: MerkleTreeShape
) -> DataFrame:
    """Run one butterfly exchange round, advancing every partition to its next ancestor.

    The last subtree of a level may be incomplete. If another round follows, each group is padded
    with placeholder rows so that the peers of the missing partitions still receive that subtree's
    hash.
    """
    stride = shape.fan_out ** (level - shape.local_levels)
    input_slot = expr(f"number div {stride} % {shape.fan_out}")
    member = struct(input_slot.alias("seat"), "node", "proof")
    n_slots = when(_has_level(level + 1, shape), shape.fan_out).otherwise(
        size("members")
    )
    slot = F.col("seat")
    nodes = F.col("members.node")
    is_active = _has_level(level, shape)
    proof = get("members.proof", slot)
    return (
        state.groupBy(
            "tree", "group_size", (F.col("number") - input_slot * stride).alias("first")
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumn("seat", explode(sequence(lit(0), n_slots - 1)))
        .select(
            "tree",
            "group_size",
            (F.col("first") + slot.cast("bigint") * stride).alias("number"),
            _parent_hash(nodes, level, shape).alias("node"),
            when(is_active, concat(proof, _proof_step(nodes, slot)))
            .otherwise(proof)
            .alias("proof"),
        )
    )


def _with_proofs(
    partitions: DataFrame, upper_proofs: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Return each ``row`` and ``leaf``, prepending partition-local steps to the upper ``proof``."""
    df = partitions.withColumnRenamed("node", "leaf").join(
        upper_proofs.drop("group_size"), ["tree", "number"]
    )
    for level in reversed(range(shape.local_levels)):
        extended_proof = concat(
            _proof_step(F.col("below.node"), F.col("place")), "proof"
        )
        df = df.select("*", posexplode("below").alias("place", "child")).withColumns(
            {
                "proof": when(_has_level(level, shape), extended_proof).otherwise(
                    F.col("proof")
                ),
                "leaf": F.col("child.node"),
                "below": F.col("child.below"),
            }
        )
        df = df.drop("place", "child")
    return df.withColumnRenamed("below", "row")
