"""Compare distributed operators with plain Python, using groups that span several partitions."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotemill.operators.graph import connected_components, resolve_roots
from quotemill.operators.ranking import (
    with_descending_rank,
    with_median_values,
    with_position,
)
from quotemill.session import create_local_df
from tests.builders import collect_sorted_rows


@pytest.fixture
def scores(spark, set_conf):
    """Return skewed scores: one hot group, a third of values tied, and null groups and values."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    records = [
        (rng.choices(["hot", "cold", None], [8, 1, 1])[0], key, value)
        for key in range(600)
        for value in rng.choices([0.0, None, float(rng.randrange(-50, 50))], [3, 1, 5])
    ] + [("single", 600, 1.0), ("void", 601, None)]
    return records, create_local_df(
        spark, records, "team string, key int, value double"
    )


def test_positions_are_consecutive_across_partitions(scores):
    records, df = scores
    positions_df = with_position(df, ["team"], ["key"])
    keys_by_team = defaultdict(list)
    for team, key, _ in records:
        keys_by_team[team].append(key)
    assert collect_sorted_rows(positions_df, "key", "position", "group_size") == [
        (key, keys_by_team[team].index(key), len(keys_by_team[team]))
        for team, key, _ in records
    ]
    assert (
        positions_df.groupBy("slice").count().agg(F.max("count")).first()[0]
        < len(keys_by_team["hot"]) / 3
    )


def test_ties_share_rank_across_partitions(scores):
    records, df = scores

    def expected_rank(team, value):
        team_values = (
            other
            for other_team, _, other in records
            if other_team == team and other is not None
        )
        return (
            None if value is None else 1 + sum(other > value for other in team_values)
        )

    ranked_df = with_descending_rank(df, ["team"], "value", "key")
    expected = [(key, expected_rank(team, value)) for team, key, value in records]
    assert collect_sorted_rows(ranked_df, "key", "rank") == expected


def test_medians_are_exact(scores):
    records, df = scores
    values_by_team = {team: [] for team, _, _ in records}
    for team, _, value in records:
        values_by_team[team] += [] if value is None else [value]
    medians_df = (
        with_median_values(df, ["team"], "value", "key").groupBy("team").avg("middle")
    )
    assert dict(medians_df.collect()) == {
        team: statistics.median(values) if values else None
        for team, values in values_by_team.items()
    }


def test_resolve_roots_handles_long_chains_merges_and_cycles(spark):
    edges = {node: node + 1 for node in range(70)}
    edges |= {100: 35, 200: 200, 300: 301, 301: 302, 302: 300, 303: 302}

    def find_root_and_depth(node):
        visited = []
        while node in edges and node not in visited:
            visited.append(node)
            node = edges[node]
        return (None, None) if node in edges else (node, len(visited))

    roots_df = resolve_roots(
        create_local_df(spark, edges.items(), "node int, target int")
    )
    assert collect_sorted_rows(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(edges)
    ]


def test_connected_components_of_random_path_star_and_isolated_nodes(spark):
    path = random.Random(5).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((59, leaf) for leaf in range(50, 59)), (70, 70)]
    nodes = [*range(40), *range(50, 60), 70, 71]
    components_df = connected_components(
        create_local_df(spark, zip(nodes), "node int"),
        create_local_df(spark, edges, "a int, b int"),
    )
    expected = [0] * 40 + [50] * 10 + [70, 71]
    assert collect_sorted_rows(components_df, "node", "component") == list(
        zip(nodes, expected)
    )
