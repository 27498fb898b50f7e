"""Root resolution and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    ifnull,
    least,
    lit,
    struct,
    when,
)

from quotemill.functions.values import zero_if_null
from quotemill.session import checkpoint


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping, given one ``node`` to ``target`` edge per node.

    A root is a target with no outgoing edge. Returns ``node``, ``root`` and ``hops``; the last two
    are null if the path leads into a cycle. Each iteration self-joins the paths, doubling their
    length. If an iteration resolves no paths, all remaining ones lead into cycles.
    """
    initial_state = {"hops": lit(1).cast("bigint"), "ended": lit(False)}
    paths = checkpoint(edges.select("node", "target").withColumns(initial_state))
    unresolved_count = None
    while True:
        next_paths = paths.select(
            col("node").alias("target"), struct("*").alias("onward")
        )
        paths = checkpoint(
            paths.join(next_paths, "target", "left").select(
                "node",
                coalesce("onward.target", "target").alias("target"),
                (col("hops") + zero_if_null("onward.hops")).alias("hops"),
                ifnull("onward.ended", lit(True)).alias("ended"),
            )
        )
        prev_count = unresolved_count
        unresolved_count = paths.filter(~col("ended")).count()
        if unresolved_count in (0, prev_count):
            break
    is_resolved = col("ended")
    return paths.select(
        "node",
        when(is_resolved, col("target")).alias("root"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(column), col("root").alias("new_name"))
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .drop("new_name")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``node`` reachable over undirected edges (``a``, ``b``).

    Each iteration makes a node's smallest lower-valued neighbour its parent, contracts the
    resulting trees to their roots and continues with the edges that still connect different roots.
    """
    components = nodes.withColumn("component", col("node"))
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
        roots = resolve_roots(parents)
        components = checkpoint(_relabel_with_roots(components, "component", roots))
        edges = _canonicalize_edges(
            _relabel_with_roots(_relabel_with_roots(edges, "a", roots), "b", roots)
        )
    return components
