import math
import random

import numpy as np
import pytest

from planlens.llm.jobs import exact_top_k
from planlens.llm.sql_definitions import TOP_K_INNER_PRODUCT_SQL
from planlens.llm.top_k import quantise_embeddings, top_k_matches
from tests.builders import rows_of
from tests.comparing import assert_tables_equal, connect
from tests.llm.builders import table


def brute_force_top_k(vectors: dict[int, list], k: int) -> list[tuple]:
    weights = {
        key: [math.floor(256 * x) for x in vector] for key, vector in vectors.items()
    }
    expected = []
    for query in (key for key in sorted(weights) if key % 3 == 0):
        scores = {
            key: sum(x * y for x, y in zip(weights[query], weights[key]))
            for key in weights
        }
        top_ids = sorted(weights.keys() - {query}, key=lambda key: (-scores[key], key))[
            :k
        ]
        int64_scores = {
            key: score for key, score in scores.items() if -(2**63) <= score < 2**63
        }
        expected += [
            (query, rank, key, int64_scores.get(key))
            for rank, key in enumerate(top_ids, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("k", "tiles"), [(5, {"shard_rows": 30, "block_queries": 20}), (500, {})]
)
def test_top_k_matches_brute_force(spark, k, tiles):
    rng = random.Random(5)
    values = [0.0, 0.0, 0.0, 0.5, -0.25, 1.0, -(2.0**-10)]
    vectors = {key: rng.choices(values, k=rng.randint(4, 6)) for key in range(-10, 90)}
    vectors |= dict.fromkeys(range(90, 140), [1.0] * 6) | {141: [], 144: [0.0]}
    vectors |= {
        147: [2.0**20, 1.0],
        148: [2.0**21, -1.0],
        312: [float(np.float32(3e38))],
    }
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("inf")]]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [1.0]),
        *zip(range(300, 400, 3), invalid_vectors),
    ]
    sparse_df = quantise_embeddings(table(spark, "embeddings", rows))
    matches_df = top_k_matches(
        sparse_df.filter("vec_id % 3 = 0"), sparse_df, k, **tiles
    )
    assert rows_of(matches_df) == brute_force_top_k(vectors, k)


def test_supports_large_norm_vectors_as_queries_and_candidates(spark):
    vectors = {
        0: [1.0, 0.5],
        1: [0.5, 1.0],
        3: [2e7, 0.0],
        4: [3e7, 0.0],
        5: [-3e7, 1.0],
        12: [],
    }
    vectors |= {
        6: [2.0**100, 2.0**100, 1.0],
        7: [2.0**100, -(2.0**100), 1.0],
        9: [3e7, 0.0, 1.0],
    }
    sparse_df = quantise_embeddings(table(spark, "embeddings", vectors.items()))
    actual = rows_of(
        top_k_matches(sparse_df.filter("vec_id % 3 = 0"), sparse_df, 8, shard_rows=4)
    )
    assert actual == brute_force_top_k(vectors, 8)
    scores = {(query, candidate): score for query, _, candidate, score in actual}
    assert (scores[0, 3], scores[6, 7], scores[3, 4]) == (
        20_000_000 * 65536,
        65536,
        None,
    )


def test_query_without_candidates_returns_no_matches(spark):
    empty_df, single_df = (
        quantise_embeddings(table(spark, "embeddings", rows))
        for rows in ([], [(0, [1.0])])
    )
    assert (
        rows_of(top_k_matches(single_df, empty_df, 5))
        == rows_of(top_k_matches(empty_df, single_df, 5))
        == []
    )
    assert rows_of(top_k_matches(single_df, single_df, 5)) == []
    assert rows_of(top_k_matches(single_df, single_df, 5, skip_own_id=False)) == [
        (0, 1, 0, 65536)
    ]


def test_job_matches_sql_definition(spark, sample_dir):
    with connect(sample_dir) as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(TOP_K_INNER_PRODUCT_SQL).to_arrow_table()
    assert_tables_equal(exact_top_k(spark, sample_dir).toArrow(), expected)
