import numpy as np

from planlens.llm.binary_codes import BinaryCoder, learn_rotation
from planlens.llm.embedding_duplicates import (
    NO_CORE,
    find_embedding_duplicates,
    assign_tiles,
)
from tests.builders import rows_of
from tests.llm.builders import make_df, min_id_per_component, table


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosines(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalise(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = min_id_per_component(
        range(len(unit_vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def run_duplicate_grouping(spark, vectors: np.ndarray, **options) -> list[tuple]:
    embeddings_df = table(spark, "embeddings", enumerate(vectors.tolist()))
    return rows_of(find_embedding_duplicates(embeddings_df, **options))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalise(rng.standard_normal((1500, 64)) + 0.5)
    vectors = np.vstack(
        [originals, rotate_to_cosines(rng, originals, [0.9001, 0.9001, 0.8999] * 500)]
    )
    actual = np.array(
        [row[1] for row in run_duplicate_grouping(spark, vectors, sample_rows=500)]
    )
    expected = np.array([row[1] for row in brute_force_groups(vectors)])
    assert (actual <= expected).all() and expected.sum() == 2000
    assert actual.sum() / expected.sum() >= 0.99


def test_edges_are_counted_once_across_cores_tiles_and_exact_duplicates(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(2)
    centre = l2_normalise(rng.standard_normal((1, 32)))
    nearby = rotate_to_cosines(rng, centre, 0.93)
    vectors = np.vstack(
        [
            rotate_to_cosines(
                rng, centre.repeat(200, axis=0), rng.uniform(0.985, 1, 200)
            ),
            rotate_to_cosines(rng, nearby.repeat(90, axis=0), 0.995),
            rotate_to_cosines(
                rng, centre.repeat(60, axis=0), rng.uniform(0.85, 0.98, 60)
            ),
            nearby.repeat(30, axis=0),
            rng.standard_normal((150, 32)),
        ]
    )
    assert run_duplicate_grouping(
        spark, vectors, block_rows=50, recall=1 - 1e-7
    ) == brute_force_groups(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3e38, 0.0, 0.0]),
        (21, [1e-40]),
        (21, [1e-40]),
    ]
    rows += [(21, None), (22, [-1.0]), (None, [1.0])]
    assert rows_of(find_embedding_duplicates(table(spark, "embeddings", rows))) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows_of(find_embedding_duplicates(table(spark, "embeddings", []))) == []


def test_learned_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    sample = l2_normalise(
        rng.standard_normal((2000, 16)) * np.geomspace(1, 0.05, 16) + 0.1
    )
    rotation = learn_rotation(sample, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16))).Q
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(sample @ rotation).sum() > np.abs(sample @ random_rotation).sum()

    coder = BinaryCoder.fit(sample, 0.9, key_bits=8, recall=0.99, seed=0)
    assert (
        np.abs(np.unpackbits(coder.encode(sample), axis=1).mean(axis=0) - 0.5).max()
        < 0.07
    )


def test_bucket_tiles_are_spread_across_partitions(spark, as_on_a_cluster):
    schema_ddl = "vec_id long, core long, code binary, keys array<long>"
    tiled_df = assign_tiles(
        make_df(spark, schema_ddl, [(n, NO_CORE, b"", [0]) for n in range(60)]), 10
    )
    assert len(set(rows_of(tiled_df.selectExpr("spark_partition_id()")))) > 1
