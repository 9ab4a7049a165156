"""Exact top-k inner product search with term-at-a-time scoring.

Rows are sparse vectors: a ``vec_id`` with parallel arrays of distinct ``terms`` and integer
``weights``. Candidates are partitioned into shards and queries into blocks, and each (block, shard)
pair is scored in a task of bounded size. Neither side is broadcast, since both grow with the data.
Each task builds an inverted index of its shard, accumulates the weighted postings into dense score
arrays and emits only its local top ``k`` per query.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_length_encode,
)
from planlens.llm.corpus import is_finite_vector, configure_python_tasks
from planlens.operators.keyed import top_n_per_key, latest_per_key
from planlens.storage import measured

# Small enough for a batch's score arrays to fit in the CPU cache.
QUERY_BATCH_SIZE = 32
# A score is bounded by the product of the two norms, so below this limit it fits in int64.
MAX_INT64_NORM_PRODUCT = 9.2e18
# Doubles of at least this magnitude have no fractional part.
EXACT_DOUBLE_LIMIT = 2.0**52
# ``overflow`` is a sort key that preserves score order: a prefix for below, within or above the
# int64 range, followed by the score's bytes if it is out of range.
BELOW, WITHIN, ABOVE = b"\0", b"\1", b"\2"
OVERFLOW_BYTES = 264
MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "overflow": pa.binary(),
    }
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each component x to floor(scale * x) and return sparse rows with zeros omitted.

    Weights are integers stored as doubles, since they can overflow int64. Vectors that are null or
    contain null or non-finite components are dropped. An empty vector scores 0 against everything.
    """

    def to_entry(component: Column, term: Column) -> Column:
        scaled = component.cast("double") * scale
        weight = F.when(F.abs(scaled) < EXACT_DOUBLE_LIMIT, F.floor(scaled)).otherwise(
            scaled
        )
        return F.struct(term.alias("term"), weight.alias("weight"))

    entries = F.transform("embedding", to_entry)
    return (
        embeddings.filter(is_finite_vector(F.col("embedding")))
        .select(
            "vec_id",
            F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries"),
        )
        .selectExpr("vec_id", "entries.term AS terms", "entries.weight AS weights")
    )


def top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Candidates with a zero or negative score are eligible, and ties are broken by the lower id. Both
    inputs are deduplicated by id, keeping the greatest row by ``terms`` and ``weights``. Rows with
    a null id or array are dropped, and extra columns are ignored. If either input is empty, so is
    the result. A match whose score overflows int64 keeps its exact rank but has a null ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    configure_python_tasks()
    queries = _prepare_sparse_rows(queries)
    candidates = _prepare_sparse_rows(candidates)
    n_blocks = queries.count() // block_queries + 1
    n_shards = candidates.count() // shard_rows + 1

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        tiles = product(_split_by_norm(block), _split_by_norm(shard))
        batches = (
            batch for tile in tiles for batch in _search_shard(*tile, k, skip_own_id)
        )
        return pa.Table.from_batches(batches, MATCH_SCHEMA)

    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    local_top_k = blocks.cogroup(shards).applyInArrow(
        search, "query_id long, vec_id long, score long, overflow binary"
    )
    global_top_k = top_n_per_key(
        local_top_k,
        ["query_id"],
        [F.desc("overflow"), F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_sparse_rows(df: DataFrame) -> DataFrame:
    non_null = df.select(F.col("vec_id").cast("long"), "terms", "weights").dropna()
    return measured(latest_per_key(non_null, ["vec_id"], ["terms", "weights"]))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by ``vec_id`` and replicate them for each partition of the other side."""
    return df.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    ).withColumn(replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))))


def _build_inverted_index(
    vectors: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its postings: the indices of the rows containing it and their weights."""
    terms, lengths = from_list_array(vectors["terms"])
    order = np.argsort(terms, kind="stable")
    vocabulary, counts = run_length_encode(terms[order])
    split_points = lengths_to_offsets(counts)[1:-1]
    row_indices = np.split(lengths_to_segment_ids(lengths)[order], split_points)
    weights = from_list_array(vectors["weights"])[0][order]
    weights = (
        np.frompyfunc(int, 1, 1)(weights) if dtype is object else weights.astype(dtype)
    )
    return dict(
        zip(vocabulary.tolist(), zip(row_indices, np.split(weights, split_points)))
    )


def _l2_norms(vectors: pa.Table) -> np.ndarray:
    weights, lengths = from_list_array(vectors["weights"])
    return np.sqrt(
        np.bincount(
            lengths_to_segment_ids(lengths), weights.astype(float) ** 2, len(vectors)
        )
    )


def _split_by_norm(vectors: pa.Table) -> list[pa.Table]:
    """Separate large-norm vectors so that only their pairs need slow arbitrary-precision ints."""
    if not len(vectors):
        return []
    has_large_norm = _l2_norms(vectors) ** 2 >= MAX_INT64_NORM_PRODUCT
    return [
        vectors.filter(mask) for mask in (~has_large_norm, has_large_norm) if mask.any()
    ]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    score_bound = _l2_norms(block).max(initial=1) * _l2_norms(shard).max(initial=1)
    dtype = (
        np.int32
        if score_bound < 2**30
        else np.int64 if score_bound < MAX_INT64_NORM_PRODUCT else object
    )
    postings = _build_inverted_index(shard, dtype)
    row_ids = shard["vec_id"].to_numpy()
    for start in range(0, len(block), QUERY_BATCH_SIZE):
        queries = block.slice(start, QUERY_BATCH_SIZE)
        scores = np.zeros((len(shard), len(queries)), dtype)
        for term, (query_indices, term_weights) in _build_inverted_index(
            queries, dtype
        ).items():
            if term in postings:
                row_indices, row_weights = postings[term]
                query_weights = np.zeros(len(queries), dtype)
                query_weights[query_indices] = term_weights
                scores[row_indices] += row_weights[:, None] * query_weights
        yield _select_top_k(
            scores.T, queries["vec_id"].to_numpy(), row_ids, k, skip_own_id
        )


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    row_ids: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    """Select each query's top ``k`` by partial sort, allowing one extra for a self-match."""
    kth = max(len(row_ids) - k - 1, 0)
    is_top = scores >= np.partition(scores, kth, axis=1)[:, [kth]]
    if skip_own_id:
        is_top &= query_ids[:, None] != row_ids
    query_idx, row_idx = np.nonzero(is_top)
    order = np.lexsort((row_ids[row_idx], -scores[query_idx, row_idx], query_idx))
    selected = order[concat_ranges(0, np.bincount(query_idx)) < k]
    query_idx = query_idx[selected]
    row_idx = row_idx[selected]
    columns = [
        query_ids[query_idx],
        row_ids[row_idx],
        *_split_overflow(scores[query_idx, row_idx].tolist()),
    ]
    return pa.record_batch(columns, schema=MATCH_SCHEMA)


def _split_overflow(scores: list[int]) -> tuple[list[int | None], list[bytes]]:
    """Return the scores as int64 values (null on overflow) and their ``overflow`` sort keys."""
    int64_scores = list(scores)
    overflow_keys = [WITHIN] * len(scores)
    for i, score in enumerate(scores):
        if not -(2**63) <= score < 2**63:
            prefix = ABOVE if score > 0 else BELOW
            int64_scores[i], overflow_keys[i] = None, prefix + score.to_bytes(
                OVERFLOW_BYTES, signed=True
            )
    return int64_scores, overflow_keys
