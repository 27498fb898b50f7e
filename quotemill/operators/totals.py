"""Aggregations with subtotals and a grand total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def aggregate_with_totals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for each grouping set, plus a grand total.

    ``grouping_sets`` must list the finest grain first. Rolled-up columns are null. Unlike
    ``rollup``, this returns a grand total row even for empty input.
    """
    grouped_df = df.groupingSets(grouping_sets, *grouping_sets[0]).agg(*aggregates)
    return grouped_df.unionByName(df.agg(*aggregates), allowMissingColumns=True)
