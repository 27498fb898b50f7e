"""Near-duplicate detection using MinHash sketches, LSH banding and exact Jaccard verification.

Exact duplicates are collapsed before the search. Texts that agree on a band of their sketches share
a bucket, and the best-connected text in each bucket is its *hub*. Every other member is compared
with the hub on the full shingle sets, so a group of near duplicates costs one comparison per member.
Members that do not match the hub may still match other members, but only those that differ from the
hub in a similar way. A bound on the difference counts prunes the others, and the remaining
candidates are verified exactly in tiles of bounded size. Bucket sizes are not capped, and the full
list of candidate pairs is never materialized.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_and,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.values import zero_if_null
from quotemill.llm.arrays import to_list_array, apply_text_kernel
from quotemill.llm.columns import pack_row, text_digest, unpack_row
from quotemill.llm.sketches import (
    lsh_band_keys,
    compute_similarity_sketches,
    shingle_sets,
)
from quotemill.operators.graph import connected_components
from quotemill.operators.joins import broadcast_if_small, prepare_lookup_table
from quotemill.operators.tiles import get_tile_partition_count
from quotemill.session import checkpoint, checkpoint_with_metrics

# Approximate maximum shingles per block, including a per-member overhead. A tile holds two blocks.
BLOCK_SHINGLES = 1 << 18
_MIN_BLOCK_SHINGLES = 1 << 14
_SHINGLES_PER_MEMBER = 256
_COLUMN_BATCH_SIZE = 4096
_SEEKER, _HELPER = 0, 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair at exactly the ``threshold`` shares no band.
    That probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold**self.band_size)
        )

    def margin(self, sizes, diff_size):
        """Return the signed margin by which two sets exceed the similarity threshold.

        ``sizes`` is the sum of the set sizes and ``diff_size`` is the size of their symmetric
        difference. The margin is linear in both and uses exact integer arithmetic on columns or
        arrays.
        """
        threshold = Fraction(str(self.threshold))
        return (sizes - diff_size) * threshold.denominator - (
            sizes + diff_size
        ) * threshold.numerator

    def links(self, sizes, diff_size):
        """Return whether two sets meet the similarity threshold; see :meth:`margin`."""
        return self.margin(sizes, diff_size) >= 0


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the document's connected component, and ``kept`` flags all
    rows with that id, including duplicates. A null or blank text has no shingles and matches
    nothing. Rows are matched on text only, so a duplicate id does not merge groups. A null id is
    used as the component id only if the group has no other id. Other columns are ignored, and empty
    input returns no rows. Texts are never truncated, and the threshold is inclusive.
    """
    sketches_df = _compute_sketches(docs, similarity)
    groups_df = _find_duplicate_groups(docs, sketches_df, similarity)
    component_id = coalesce("keeper.doc_id", "doc_id")
    return sketches_df.join(groups_df, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per group of :func:`near_duplicate_groups`.

    The row with the minimum id is kept, with ties broken arbitrarily. All rows with null or blank
    text are kept. The output has the same columns as ``docs``, regardless of their names.
    """
    groups_df = _find_duplicate_groups(
        docs, _compute_sketches(docs, similarity), similarity
    )
    packed_df = pack_row(docs, doc_id=col("doc_id"), digest=text_digest())
    canonical_df = packed_df.join(groups_df, "digest").filter(
        (col("digest") == col("keeper.digest"))
        & col("doc_id").eqNullSafe(col("keeper.doc_id"))
    )
    ungrouped_df = packed_df.join(groups_df, "digest", "left_anti")
    return unpack_row(ungrouped_df).unionAll(
        unpack_row(canonical_df.dropDuplicates(["digest"]))
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> dict:
        hashes, text_indices = shingle_sets(texts, similarity.shingle_words)
        sketch_size = similarity.bands * similarity.band_size
        band_keys = lsh_band_keys(
            compute_similarity_sketches(hashes, text_indices, len(texts), sketch_size),
            similarity.band_size,
        )
        return {
            "n_shingles": np.bincount(text_indices, minlength=len(texts)),
            "buckets": to_list_array(
                band_keys.ravel(), np.full(len(texts), similarity.bands)
            ),
        }

    sketch_col = apply_text_kernel(
        sketch_texts, "n_shingles bigint, buckets array<bigint>"
    ).alias("found")
    sketches_df = docs.select("doc_id", text_digest().alias("digest"), sketch_col)
    return checkpoint(sketches_df.select("doc_id", "digest", "found.*"))


def _find_duplicate_groups(
    docs: DataFrame, sketches_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map the ``digest`` of each text with an exact or near duplicate to its canonical ``keeper``."""
    nodes_df = checkpoint(
        sketches_df.filter(col("n_shingles") > 0)
        .groupBy("digest", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    comparisons_df = _compare_with_hubs(
        docs, nodes_df, _assign_bucket_hubs(nodes_df), similarity
    )
    hub_edges_df = comparisons_df.filter("linked").select(
        col("node").alias("a"), col("hub").alias("b")
    )
    edges_df = checkpoint(
        hub_edges_df.unionAll(_find_member_edges(comparisons_df, similarity))
    )
    connected_nodes_df = edges_df.select(
        explode(array("a", "b")).alias("node")
    ).distinct()
    members_df = checkpoint(
        nodes_df.join(
            connected_components(connected_nodes_df, edges_df), "node", "left"
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select("doc_id", "digest", coalesce("component", "node").alias("component"))
    )
    canonical_doc = F.min(
        struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    )
    canonical_df = prepare_lookup_table(
        members_df.groupBy("component").agg(canonical_doc.alias("keeper"))
    )
    return prepare_lookup_table(
        members_df.join(canonical_df, "component").select("digest", "keeper")
    )


def _assign_bucket_hubs(nodes_df: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of every bucket it shares with another node.

    The hub is the member whose shared buckets have the largest total size. Among near duplicates,
    that is the one closest to the original, so most buckets in a group select the same hub.
    """
    node_buckets_df = nodes_df.select("node", explode_outer("buckets").alias("bucket"))
    bucket_sizes_df = node_buckets_df.groupBy("bucket").count().filter(col("count") > 1)
    shared_buckets_df = checkpoint(
        node_buckets_df.join(prepare_lookup_table(bucket_sizes_df), "bucket")
    )
    connectivity_df = shared_buckets_df.groupBy("node").agg(
        F.sum("count").alias("reach")
    )
    hub = F.max(struct("reach", "node"))["node"].alias("hub")
    hubs_df = prepare_lookup_table(
        shared_buckets_df.join(connectivity_df, "node").groupBy("bucket").agg(hub)
    )
    hub_pairs_df = shared_buckets_df.join(hubs_df, "bucket").filter(
        col("node") != col("hub")
    )
    return checkpoint(hub_pairs_df.select("hub", "node").distinct())


def _shingle_set(shingle_words: int) -> Column:
    def shingle_texts(texts: pa.Array) -> dict:
        hashes, text_indices = shingle_sets(texts, shingle_words)
        sizes = np.bincount(text_indices, minlength=len(texts))
        return {"shingles": to_list_array(hashes.view(np.int64), sizes)}

    return apply_text_kernel(shingle_texts, "shingles array<bigint>")["shingles"]


def _compare_with_hubs(
    docs: DataFrame,
    nodes_df: DataFrame,
    hub_pairs_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each node's shingle set with its hub's.

    Adds the set sizes (``size``, ``hub_size``), their symmetric difference (``changes``) and whether
    the pair meets the threshold (``linked``).
    """
    paired_nodes_df = hub_pairs_df.select(
        explode(array("hub", "node")).alias("node")
    ).distinct()
    digests_df = prepare_lookup_table(
        nodes_df.select("node", "digest").join(paired_nodes_df, "node")
    )
    shingles_df = checkpoint(
        docs.select(text_digest().alias("digest"), "text")
        .join(digests_df, "digest")
        .dropDuplicates(["node"])
        .select("node", _shingle_set(similarity.shingle_words).alias("own"))
    )
    symmetric_diff = concat(array_except("own", "hubs"), array_except("hubs", "own"))
    size = F.size("own").cast("bigint")
    total_size = col("size") + col("hub_size")
    return checkpoint(
        hub_pairs_df.join(shingles_df, "node")
        .join(shingles_df.toDF("hub", "hubs"), "hub")
        .select("hub", "node", size, F.size("hubs"), symmetric_diff)
        .toDF("hub", "node", "size", "hub_size", "changes")
        .withColumn("linked", similarity.links(total_size, F.size("changes")))
    )


def _count_unique_changes(members_df: DataFrame) -> DataFrame:
    """Count, per ``hub`` and ``node``, the changes that no other member of the hub has.

    Counts are computed only for hubs that exceed one block, where they can reduce the tile count.
    """
    large_hubs_df = (
        members_df.groupBy("hub")
        .agg(
            ((F.sum("weight") > BLOCK_SHINGLES) & ~bool_and("linked")).alias("crowded")
        )
        .filter("crowded")
    )
    return (
        members_df.join(prepare_lookup_table(large_hubs_df), "hub")
        .select("hub", "node", explode("changes").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("hub", "node")
        .agg(count("*").alias("unique"))
    )


def _select_candidate_members(
    comparisons_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select members that may form an edge not implied by their hub, with one row per ``side``.

    One endpoint of such an edge is a *seeker*: a member whose margin to the hub is negative, by an
    amount called its *deficit*. Its margin to another member exceeds its margin to the hub by at
    most that member's *gain*, a bound reached if the seeker has all of that member's non-unique
    changes. The other endpoint must therefore be a *helper*: a member whose gain covers some
    seeker's deficit. Independently edited copies have no gain, so they need no pairwise comparison
    regardless of how many there are.
    """
    n_changes = col("n_changes")
    size = col("size")
    hub_size = col("hub_size")
    members_df = comparisons_df.withColumn(
        "n_changes", F.size("changes").cast("bigint")
    )
    members_df = members_df.withColumn("weight", n_changes + _SHINGLES_PER_MEMBER)
    members_df = members_df.join(
        prepare_lookup_table(_count_unique_changes(members_df)), ["hub", "node"], "left"
    )
    deficit = when(~col("linked"), -similarity.margin(size + hub_size, n_changes))
    gain = similarity.margin(size - hub_size, 2 * zero_if_null("unique") - n_changes)
    bounds_df = (
        members_df.groupBy("hub")
        .agg(
            F.min(deficit).alias("least_lack"),
            F.max(gain).alias("most_gain"),
            count("*"),
        )
        .toDF("hub", "least_lack", "most_gain", "members")
        .filter((col("members") > 1) & (col("most_gain") >= col("least_lack")))
    )
    sides = array(
        when(deficit <= col("most_gain"), _SEEKER),
        when(gain >= col("least_lack"), _HELPER),
    )
    return members_df.join(prepare_lookup_table(bounds_df), "hub").select(
        "hub",
        "node",
        "size",
        "changes",
        "weight",
        explode(array_compact(sides)).alias("side"),
    )


def _assign_tiles(candidates_df: DataFrame) -> DataFrame:
    """Replicate each candidate to every ``tile`` it belongs to, and repartition by hub and tile.

    Seekers and helpers are each split into blocks, and a tile pairs one block from each side. To
    reduce skew, a hub larger than an even share per partition is split more finely than memory
    requires, up to four tiles per partition.
    """
    side_weights = (
        F.sum(when(col("side") == side, col("weight"))) for side in (_SEEKER, _HELPER)
    )
    hubs_df, (n_hubs, total_weight) = checkpoint_with_metrics(
        candidates_df.groupBy("hub").agg(array(*side_weights).alias("weights")),
        count("*"),
        F.sum(col("weights")[_SEEKER] + col("weights")[_HELPER]),
    )
    n_partitions = get_tile_partition_count(candidates_df.sparkSession)
    target_block_weight = max(
        (total_weight or 0) / (2 * n_partitions), _MIN_BLOCK_SHINGLES
    )

    def get_block_count(weight: Column) -> Column:
        n_balanced_blocks = least(
            ceil(weight / target_block_weight), lit(math.isqrt(4 * n_partitions))
        )
        return greatest(ceil(weight / BLOCK_SHINGLES), n_balanced_blocks)

    block_counts_df = hubs_df.select(
        "hub", transform("weights", get_block_count).alias("n")
    )
    side = col("side")
    partner_block = col("partner")
    n_blocks = col("n")[side]
    n_partner_blocks = col("n")[1 - side]
    block = pmod(xxhash64("node"), n_blocks)
    tile = when(side == _SEEKER, block * n_partner_blocks + partner_block).otherwise(
        partner_block * n_blocks + block
    )
    return (
        candidates_df.join(broadcast_if_small(block_counts_df, n_hubs), "hub")
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .select("hub", tile.alias("tile"), "side", "node", "size", "changes")
        .repartition(n_partitions, "hub", "tile")
    )


def _find_member_edges(
    comparisons_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges (``a``, ``b``) needed, besides hub edges, to connect all matching members."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tiles_df = _assign_tiles(_select_candidate_members(comparisons_df, similarity))
    return tiles_df.groupBy("hub", "tile").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the matches between a block of seekers and a block of helpers.

    The symmetric difference of two members' shingle sets equals that of their ``changes``.
    """
    nodes, first_rows, node_indices = np.unique(tile["node"].to_numpy(), True, True)
    sizes = tile["size"].to_numpy()[first_rows]
    changes = tile["changes"].combine_chunks().take(first_rows)
    n_changes = pc.list_value_length(changes).to_numpy()
    left, right = (
        node_indices[tile["side"].to_numpy() == side] for side in (_SEEKER, _HELPER)
    )
    diff_sizes = (
        n_changes[left, None]
        + n_changes[right]
        - 2 * _intersection_counts(changes, left, right)
    )
    left_matches, right_matches = np.nonzero(
        similarity.links(sizes[left, None] + sizes[right], diff_sizes)
    )
    roots = _label_connected_components(
        len(nodes), left[left_matches], right[right_matches]
    )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _intersection_counts(
    lists: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between left and right lists using batched matrix products.

    Values that occur in only one list are skipped, so a list paired with itself is undercounted.
    """
    values = lists.flatten().to_numpy()
    list_indices = pc.list_parent_indices(lists).to_numpy()
    _, value_ids, value_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = value_counts[value_ids] > 1
    columns = (np.cumsum(value_counts > 1) - 1)[value_ids[is_shared]]
    list_indices = list_indices[is_shared]
    n_columns = np.count_nonzero(value_counts > 1)
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, n_columns - start)
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(lists), width), np.float32)
        incidence[list_indices[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


def _label_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
