"""Distributed greedy set cover that selects exactly the same sets as the sequential algorithm.

The greedy algorithm selects the set with the largest marginal gain (newly covered items). Gains
never increase, so a set that outranks every set it overlaps is guaranteed to be selected with its
current gain. All such dominant sets can be selected in one distributed pass. Passes repeat until
the remaining rows of each scope fit in a single task.
"""

import heapq
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.operators.keyed import join_null_safe
from planlens.operators.ordered import (
    has_large_group,
    add_running_aggregates,
    get_max_group_rows,
    total,
)
from planlens.session import register_pickle_by_value
from planlens.storage import measured


def greedy_set_cover(
    members_df: DataFrame, scope: Sequence[str], set_key: Sequence[str], item_col: str
) -> DataFrame:
    """Return the sets selected per ``scope``, with ``pick_no``, ``n_new`` and running ``n_reached``.

    ``members_df`` maps sets to items and must not contain nulls. The lowest ``set_key`` breaks ties.
    """
    remaining_df = measured(members_df.select(*scope, *set_key, item_col).distinct())
    selected_dfs = []
    while has_large_group(remaining_df, *scope):
        scope_sizes_df = remaining_df.groupBy(*scope).count()
        # Safe to broadcast: each row represents over get_max_group_rows() members, so there are few.
        large_scopes_df = F.broadcast(
            scope_sizes_df.filter(
                F.col("count") > get_max_group_rows(members_df.sparkSession)
            )
        )
        small_groups_df = remaining_df.join(large_scopes_df, list(scope), "left_anti")
        large_groups_df = remaining_df.join(large_scopes_df, list(scope), "left_semi")
        selected_dfs.append(_solve_per_group(small_groups_df, scope, set_key, item_col))
        dominant_df, remaining_df = _select_dominant_sets(
            large_groups_df, scope, set_key, item_col
        )
        selected_dfs.append(dominant_df)
    split = bool(selected_dfs)
    selected_dfs.append(_solve_per_group(remaining_df, scope, set_key, item_col))

    # Greedy selects sets in descending order of gain, so sorting restores the selection order.
    ordered_df = add_running_aggregates(
        reduce(DataFrame.unionByName, selected_dfs).withColumn("one", F.lit(1)),
        scope,
        [F.desc("n_new"), *set_key],
        split=split,
        n_picked=total("one"),
        n_before=total("n_new"),
    )
    return ordered_df.select(
        *scope,
        (F.col("n_picked") + 1).cast("int").alias("pick_no"),
        *set_key,
        "n_new",
        (F.col("n_before") + F.col("n_new")).alias("n_reached"),
    )


def _select_dominant_sets(
    members_df: DataFrame, scope: Sequence[str], set_key: Sequence[str], item_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sets that rank first for all their items, and the member rows still uncovered."""
    scoped_set_key = [*scope, *set_key]
    scoped_item_key = [*scope, item_col]
    gains_df = members_df.groupBy(*scoped_set_key).agg(F.count("*").alias("n_new"))
    sort_key = F.struct(-F.col("n_new"), *set_key, "n_new")
    dominant_df = measured(
        join_null_safe(members_df, gains_df, scoped_set_key)
        .groupBy(*scoped_item_key)
        .agg(F.min(sort_key).alias("best"))
        .select(*scope, "best.*")
        .groupBy(*scoped_set_key, "n_new")
        .count()
        .filter(F.col("count") == F.col("n_new"))
        .drop("count")
    )
    covered_df = members_df.join(dominant_df, scoped_set_key, "left_semi").select(
        *scoped_item_key
    )
    return dominant_df, measured(
        members_df.join(covered_df, scoped_item_key, "left_anti")
    )


def _solve_per_group(
    members_df: DataFrame, scope: Sequence[str], set_key: Sequence[str], item_col: str
) -> DataFrame:
    """Solve each scope in a single task. The caller must check that every scope is small enough."""
    register_pickle_by_value()
    sets_df = members_df.groupBy(*scope, *set_key).agg(
        F.collect_list(item_col).alias("items")
    )

    def solve_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in set_key])
        gains = _lazy_greedy_cover([set(items) for items in table["items"].to_pylist()])
        selected = table.drop_columns("items").take(list(gains))
        return selected.append_column("n_new", pa.array(gains.values(), pa.int64()))

    schema = sets_df.select(
        *scope, *set_key, F.lit(None).cast("long").alias("n_new")
    ).schema
    return sets_df.groupBy(*scope).applyInArrow(solve_group, schema)


def _lazy_greedy_cover(sets: list[set]) -> dict[int, int]:
    """Map each selected set's index to its gain. Gains are recomputed only at the top of the heap."""
    heap = sorted((-len(items), index) for index, items in enumerate(sets))
    covered, gains = set(), {}
    while heap:
        neg_cached_gain, index = heapq.heappop(heap)
        uncovered = sets[index] = sets[index] - covered
        if len(uncovered) == -neg_cached_gain:
            gains[index] = len(uncovered)
            covered |= uncovered
        elif uncovered:
            heapq.heappush(heap, (-len(uncovered), index))
    return gains
