"""Tests comparing the generic operators with brute-force implementations on skewed data."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from planlens.operators import neighbours
from planlens.operators.components import connected_components
from planlens.operators.ordered import (
    MAX_GROUP_ROWS,
    add_lower_value_count,
    has_large_group,
    add_running_aggregates,
    running_min,
    last_non_null,
    total,
)
from planlens.operators.quantiles import aggregate_with_quantiles
from planlens.operators.set_cover import greedy_set_cover
from tests.brute_force import best_similarities, greedy_set_cover_picks, jaccard
from tests.builders import rows_of, settings


@pytest.fixture(scope="module")
def skewed() -> list[tuple[int, str | None, int | None]]:
    """Return (position, key, value) rows with a hot key and nulls spanning entire range partitions."""
    rng = Random(3)
    return [
        (
            i,
            rng.choice(["hot"] * 6 + ["a", None, f"k{i}"]),
            None if 60 < i < 200 else i * 7 % 11,
        )
        for i in rng.sample(range(300), 300)
    ]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "position int, key string, value int")


def test_has_large_group_uses_configured_threshold(spark):
    df = make_df(spark, [(1, "a", 0), (2, "a", 0), (3, None, 0)])
    with settings(spark, {MAX_GROUP_ROWS: "2"}):
        assert has_large_group(df)
        assert not has_large_group(df, "key")
        assert not has_large_group(df.limit(0), "key")


@pytest.mark.parametrize("split", [False, True])
def test_add_running_aggregates(spark, skewed, split):
    aggregates = {
        "sum": total("value"),
        "low": running_min("value"),
        "last": last_non_null("value"),
    }
    actual_df = add_running_aggregates(
        make_df(spark, skewed), ["key"], [F.desc("position")], split=split, **aggregates
    )
    expected, values_by_key = [], {}
    for position, key, value in sorted(skewed, reverse=True):
        preceding = values_by_key.setdefault(key, [])
        running_values = (
            sum(preceding),
            min(preceding, default=None),
            preceding[-1] if preceding else None,
        )
        expected.append((position, key, value, *running_values))
        preceding += [] if value is None else [value]
    assert rows_of(actual_df) == expected[::-1]


@pytest.mark.parametrize("split", [False, True])
def test_add_lower_value_count(spark, skewed, split):
    rows = [row for row in skewed if row[2] is not None]
    actual_df = add_lower_value_count(
        make_df(spark, rows), ["key"], -F.col("value"), "n_higher", split=split
    )
    expected = [
        (*row, sum(k == row[1] and v > row[2] for _, k, v in rows)) for row in rows
    ]
    assert rows_of(actual_df) == sorted(expected)


@pytest.mark.parametrize("limit", ["5", "1000"])
def test_aggregate_with_quantiles(spark, skewed, limit):
    fractions = {"lowest": 0.0, "p25": 0.25, "median": 0.5, "highest": 1.0}
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        actual_df = aggregate_with_quantiles(
            make_df(spark, skewed), ["key"], "value", fractions, [F.count("*")]
        )
    rows = rows_of(actual_df)
    assert len(rows) == len({key for _, key, _ in skewed})
    for key, n_rows, *quantiles in rows:
        values = [value for _, row_key, value in skewed if row_key == key]
        non_null_values = [value for value in values if value is not None]
        expected = (
            list(np.quantile(non_null_values, list(fractions.values())))
            if non_null_values
            else [None] * 4
        )
        assert (n_rows, quantiles) == (len(values), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    chain = rng.sample(range(200), 200)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(1, 999, leaf) for leaf in range(300, 400)] + [
        (1, 500, 500),
        (1, 501, None),
    ]
    edges += [(2, rng.randrange(120), rng.randrange(120)) for _ in range(70)]

    component_by_vertex = {}
    for scope, *nodes in edges:
        endpoints = [(scope, node) for node in nodes if node is not None]
        merged = set().union(
            *(component_by_vertex.get(vertex, {vertex}) for vertex in endpoints)
        )
        component_by_vertex |= dict.fromkeys(merged, merged)
    expected = [
        (*vertex, min(members)[1])
        for vertex, members in component_by_vertex.items()
        if vertex != min(members)
    ]

    actual_df = connected_components(
        spark.createDataFrame(edges, "scope int, a int, b int"), ["scope"]
    )
    assert rows_of(actual_df) == sorted(expected)


@pytest.mark.parametrize("limit", ["0", "40", "1000"])
def test_greedy_set_cover_matches_brute_force_in_distributed_and_local_modes(
    spark, limit
):
    rng = Random(11)
    members = [
        ("large", f"s{rng.randrange(40)}", rng.randrange(70)) for _ in range(130)
    ]
    members += [
        ("small", name, item)
        for name, item in [("🌿", 1), ("Ａ", 2), ("b", 1), ("b", 1)]
    ]
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        members_df = spark.createDataFrame(
            members, "scope string, name string, item int"
        )
        actual = rows_of(greedy_set_cover(members_df, ["scope"], ["name"], "item"))
    assert actual == greedy_set_cover_picks(
        ((scope,), (name,), item) for scope, name, item in members
    )


def generate_similar_sets(
    rng: Random, n_sets: int, n_families: int, most_changes: int
) -> dict:
    base_sets = [
        rng.sample(range(60), rng.choice([1, 2, 4, 10, 20])) for _ in range(n_families)
    ]
    distinct_sets = set()
    for _ in range(n_sets):
        base_set = rng.choice(base_sets)
        retained_tokens = rng.sample(
            base_set, max(1, len(base_set) - rng.randint(0, most_changes))
        )
        distinct_sets.add(
            frozenset(
                retained_tokens + rng.sample(range(90), rng.randint(0, most_changes))
            )
        )
    return dict(enumerate(distinct_sets))


@pytest.mark.parametrize(
    ("threshold", "tolerance", "bands"),
    [(0.7, 0, None), (0.6, 0.05, None), (0.7, 0, (500,))],
)
def test_nearest_sets_match_brute_force_regardless_of_lsh_candidates(
    spark, monkeypatch, threshold, tolerance, bands
):
    if bands:
        monkeypatch.setattr(neighbours, "BAND_LENGTHS", bands)
    sets = generate_similar_sets(Random(2), n_sets=400, n_families=25, most_changes=3)
    members = [
        (1, set_id, token) for set_id, tokens in sets.items() for token in tokens
    ]
    members += [(2, 0, token) for token in sets[1]]
    members_df = spark.createDataFrame(members, "scope int, set_id int, token long")

    actual = rows_of(
        neighbours.find_nearest_sets(members_df, ["scope"], threshold, tolerance)
    )
    max_similarities = best_similarities(sets, threshold)
    assert [(scope, set_id) for scope, set_id, *_ in actual] == [
        (1, key) for key in sorted(max_similarities)
    ]
    for _, set_id, neighbour_id, similarity in actual:
        assert similarity == jaccard(sets[set_id], sets[neighbour_id]) < 1
        assert similarity >= max(threshold, max_similarities[set_id] - tolerance - 1e-8)
    assert any(jaccard(a, b) == threshold for a, b in combinations(sets.values(), 2))
