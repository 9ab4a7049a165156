"""Near-duplicate vector detection: find candidates by binary code, then verify by exact cosine.

The Hamming hash tables store only codes. A full vector is shuffled only to the buckets where its
code has a candidate. Each bucket emits link counts and one edge per member, never all its pairs.

Two techniques limit skew in dense regions. A bucket larger than ``block_rows`` is split into
blocks, and each pair of blocks is processed as a tile. A large cluster of near duplicates also gets
a core: a ball with a radius of half the threshold angle. The triangle inequality guarantees that
all members of a core are linked, so they are not compared with each other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.llm.arrays import (
    from_binary,
    from_list_array,
    sum_by_key,
    to_binary,
    to_list_array,
)
from planlens.llm.binary_codes import BinaryCoder
from planlens.llm.corpus import is_finite_vector, configure_python_tasks
from planlens.llm.linking import (
    local_connected_components,
    find_component_roots,
    with_component_root,
)
from planlens.storage import measured

BUCKET_KEYS = ("table_no", "key")
TILE_KEYS = (*BUCKET_KEYS, "low_block", "high_block")
ROWS_PER_BUCKET = 256
MIN_KEY_BITS = 4
CORE_SAMPLE_ROWS = 2048
NO_CORE = -1


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    sample_rows: int = 8192,
    block_rows: int = 768,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the group's lowest id) and ``kept`` per ``vec_id``.

    Pairs with a cosine similarity below ``threshold`` are never linked. A pair exactly at the
    threshold is found with a probability of about ``recall``, and closer pairs with a higher one.
    The rotations are fitted on at most ``sample_rows`` distinct vectors, sampled by hash, but every
    vector is indexed.

    Vectors that are null, empty or zero, or contain null or non-finite components, are invalid and
    never linked. Shorter vectors are zero-padded. If rows share an id, the greatest valid vector is
    used. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("threshold must be between 0.5 and 1")
    configure_python_tasks()
    all_vectors = measured(_prepare_vectors(embeddings))
    distinct_vectors = measured(
        all_vectors.filter("vector IS NOT NULL")
        .groupBy("vector_key")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("n_copies"),
            F.first("vector").alias("vector"),
        )
    )
    n_vectors, n_dims = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    sample_table = (
        distinct_vectors.orderBy("vector_key")
        .limit(sample_rows)
        .select("vector")
        .toArrow()
    )
    sample = _l2_normalise(_to_scaled_matrix(sample_table["vector"], n_dims or 1))
    cores = _find_cores(
        sample[:CORE_SAMPLE_ROWS], block_rows / max(n_vectors, 1), threshold
    )
    key_bits = max(MIN_KEY_BITS, (n_vectors // ROWS_PER_BUCKET).bit_length())
    non_core_sample = sample[_assign_cores(sample, cores, threshold) == NO_CORE]
    coder = BinaryCoder.fit(non_core_sample, threshold, key_bits, recall, seed)

    encoded = measured(_encode_vectors(distinct_vectors, coder, cores, threshold))
    candidates = _filter_with_candidates(assign_tiles(encoded, block_rows), coder)
    edges = _rerank_candidates(
        candidates.join(distinct_vectors.drop("vector_key"), "vec_id"), coder, threshold
    )
    return _propagate_to_duplicates(
        all_vectors, distinct_vectors, measured(edges.union(_build_core_edges(encoded)))
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per id with its 128-bit hash key, or nulls if it has no valid vector.

    Float vectors are stored and shuffled as floats, at half the size of doubles. Tasks upcast them
    losslessly.
    """
    embedding = F.col("embedding")
    vector = F.col("vector")
    if ("embedding", "array<float>") not in embeddings.dtypes:
        embedding = embedding.cast("array<double>")
    valid_vector = F.when(
        is_finite_vector(embedding) & F.exists(embedding, lambda value: value != 0),
        embedding,
    )
    hash_key = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    return (
        embeddings.select(F.col("vec_id").cast("long"), valid_vector.alias("vector"))
        .filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("vector_key", F.when(vector.isNotNull(), hash_key))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, scaling each row by a power of two so squares can't overflow."""
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(lengths), n_dims))
    matrix[np.arange(n_dims) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _core_cosine_threshold(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_cores(sample: np.ndarray, min_share: float, threshold: float) -> np.ndarray:
    """Return the centroids of dense clusters that hold more than ``min_share`` of the sample."""
    is_neighbour = sample @ sample.T >= _core_cosine_threshold(threshold)
    n_neighbours = is_neighbour.sum(axis=1)
    centroids = []
    while n_neighbours.max(initial=0) > max(min_share * len(sample), 2):
        cluster = np.flatnonzero(is_neighbour[n_neighbours.argmax()])
        centroids.append(sample[cluster].sum(axis=0))
        n_neighbours -= is_neighbour[:, cluster].sum(axis=1)
        is_neighbour[:, cluster] = False
    return _l2_normalise(np.reshape(centroids, (-1, sample.shape[1])))


def _assign_cores(
    unit_vectors: np.ndarray, cores: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first core that contains each vector, or ``NO_CORE``."""
    in_core = unit_vectors @ cores.T >= _core_cosine_threshold(threshold)
    return np.column_stack([~in_core.any(axis=1), in_core]).argmax(axis=1) + NO_CORE


def _encode_vectors(
    distinct_vectors: DataFrame, coder: BinaryCoder, cores: np.ndarray, threshold: float
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _l2_normalise(
                _to_scaled_matrix(batch["vector"], len(coder.centre))
            )
            codes = coder.encode(unit_vectors)
            keys = coder.keys(codes)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "n_copies": batch["n_copies"],
                    "core": _assign_cores(unit_vectors, cores, threshold),
                    "code": to_binary(codes),
                    "keys": to_list_array(keys.ravel(), np.full(*keys.shape)),
                }
            )

    return distinct_vectors.drop("vector_key").mapInArrow(
        encode, "vec_id long, n_copies long, core long, code binary, keys array<long>"
    )


def assign_tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Explode the entries of all hash tables into one row per tile they belong to.

    In a large bucket, members of the largest core are assigned to the last blocks, which are never
    paired with each other.
    """
    entries = encoded.select(
        "vec_id", "core", "code", F.posexplode("keys").alias(*BUCKET_KEYS)
    )
    core, n_rows = F.col("core"), F.col("n_rows")
    n_core_rows = F.zeroifnull(F.col("largest.n_rows"))
    large_buckets = (
        entries.groupBy(*BUCKET_KEYS, "core")
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*BUCKET_KEYS)
        .agg(
            F.max(F.when(core != NO_CORE, F.struct(n_rows, core))).alias("largest"),
            F.sum(n_rows).alias("n_rows"),
        )
        .filter(n_rows > block_rows)
        .select(
            *BUCKET_KEYS,
            F.col("largest.core").alias("largest_core"),
            F.ceil(n_core_rows / block_rows).alias("n_core_blocks"),
            F.ceil((n_rows - n_core_rows) / block_rows).alias("n_loose_blocks"),
        )
    )
    n_loose_blocks = F.coalesce("n_loose_blocks", F.lit(1))
    n_core_blocks = F.zeroifnull("n_core_blocks")
    in_largest_core = core == F.col("largest_core")
    salt = F.xxhash64("vec_id")
    block = F.when(
        in_largest_core, n_loose_blocks + F.pmod(salt, n_core_blocks)
    ).otherwise(F.pmod(salt, n_loose_blocks))
    n_paired_blocks = F.when(in_largest_core, n_loose_blocks).otherwise(
        n_loose_blocks + n_core_blocks
    )
    paired_blocks = F.when(
        n_paired_blocks > 0, F.sequence(F.lit(0), n_paired_blocks - 1)
    )
    return (
        entries.join(measured(large_buckets), list(BUCKET_KEYS), "left")
        .withColumn("block", block)
        .withColumn("other", F.explode(paired_blocks))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select(*TILE_KEYS, "block", "vec_id", "core", "code")
        # Without this, grouping by tile would reuse the join's partitions, which hold whole buckets.
        .repartition(*TILE_KEYS)
    )


def _find_candidate_pairs(tile: pa.Table, coder: BinaryCoder) -> np.ndarray:
    """Return 2 x N row indices of pairs with similar codes that collide in no earlier table."""
    table_no, _, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
    blocks = tile["block"].to_numpy()
    core_ids = tile["core"].to_numpy()
    codes = from_binary(tile["code"], np.uint8)
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    is_near = coder.near(codes[left], codes[right])
    left_indices, right_indices = np.nonzero(
        np.triu(is_near, 1) if low_block == high_block else is_near
    )
    a, b = left[left_indices], right[right_indices]
    pairs = np.array([a, b])[:, (core_ids[a] != core_ids[b]) | (core_ids[a] == NO_CORE)]
    if pairs.size:
        for keys in coder.keys(codes).T[:table_no]:
            pairs = pairs[:, keys[pairs[0]] != keys[pairs[1]]]
    return pairs


def _filter_with_candidates(tiled_entries: DataFrame, coder: BinaryCoder) -> DataFrame:
    """Keep the entries that belong to at least one candidate pair in their tile."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        return tile.take(
            np.flatnonzero(np.bincount(_find_candidate_pairs(tile, coder).ravel()))
        )

    return tiled_entries.groupBy(*TILE_KEYS).applyInArrow(
        filter_tile, tiled_entries.schema
    )


def _rerank_candidates(
    candidates: DataFrame, coder: BinaryCoder, threshold: float
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns one row per tile and linked vector ``a``, with its ``n_links`` in that tile and the
    lowest id ``b`` in its local connected component.
    """

    def rerank(tile: pa.Table) -> pa.Table:
        a, b = pairs = _find_candidate_pairs(tile, coder)
        vectors = _to_scaled_matrix(tile["vector"], len(coder.centre))
        dot_products = vectors @ vectors.T
        edges = pairs[
            :,
            dot_products[a, b] / np.sqrt(dot_products[a, a] * dot_products[b, b])
            >= threshold,
        ]
        ids = tile["vec_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        linked_ids, roots = local_connected_components(*ids[edges])
        _, n_links = sum_by_key(ids[edges].ravel(), n_copies[edges[::-1]].ravel())
        return pa.table({"a": linked_ids, "b": roots, "n_links": n_links})

    return candidates.groupBy(*TILE_KEYS).applyInArrow(
        rerank, "a long, b long, n_links long"
    )


def _build_core_edges(encoded: DataFrame) -> DataFrame:
    """Return the edges within each core, using the same schema as :func:`_rerank_candidates`."""
    members = encoded.filter(F.col("core") != NO_CORE)
    # Safe to broadcast: there are fewer than CORE_SAMPLE_ROWS cores.
    core_stats = members.groupBy("core").agg(
        F.min("vec_id").alias("b"), F.sum("n_copies").alias("size")
    )
    return members.join(F.broadcast(core_stats), "core").select(
        F.col("vec_id").alias("a"),
        "b",
        (F.col("size") - F.col("n_copies")).alias("n_links"),
    )


def _propagate_to_duplicates(
    all_vectors: DataFrame, distinct_vectors: DataFrame, edges: DataFrame
) -> DataFrame:
    """Join the results for each distinct vector back to all its exact duplicates."""
    link_counts = edges.groupBy(F.col("a").alias("vec_id")).agg(
        F.sum("n_links").alias("n_others")
    )
    components = with_component_root(
        distinct_vectors.join(link_counts, "vec_id", "left"),
        find_component_roots(edges),
        "vec_id",
        "root",
    )
    component_id = F.coalesce("root", "vec_id")
    return all_vectors.join(
        components.drop("vec_id", "vector"), "vector_key", "left"
    ).select(
        "vec_id",
        (F.zeroifnull("n_others") + F.zeroifnull(F.col("n_copies") - 1)).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
