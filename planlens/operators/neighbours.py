"""Nearest-neighbour search over sets by Jaccard similarity, without an all-pairs comparison.

The search has two stages. MinHash bucketing first finds a good initial match for most sets in
linear time, because each set is compared only with its buckets' representatives. A prefix filter
(Bayardo et al., WWW 2007; Xiao et al., WWW 2008; Wang et al., SIGMOD 2012) then finds every set
that could improve on that match, so correctness doesn't depend on the hashing. A better initial
match means a shorter prefix: a large cluster of near-duplicates, which would make a plain
similarity join quadratic, gets good initial matches and leaves little work for the second stage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.operators.keyed import join_null_safe
from planlens.storage import materialize

# Number of lowest token hashes that form the bucket key in each band. Long keys group
# near-duplicates; short keys group less similar sets.
BAND_LENGTHS = (1, 2, 3, 4, 4, 6, 6, 8, 8, 12, 12, 16)
# Keeps floating-point error from making a bound too tight.
FLOAT_EPSILON = 1e-9


def find_nearest_sets(
    members_df: DataFrame,
    scope: Sequence[str],
    threshold: float,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the ``neighbour_id`` with the highest ``similarity`` to each ``set_id`` in its scope.

    ``members_df`` must have one row per ``set_id`` and ``token``, with no identical sets in a scope.
    Sets with no neighbour at or above ``threshold``, which must exceed 0.5, are omitted. A nonzero
    ``tolerance`` reduces work by accepting a neighbour within that margin of the best similarity.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    sets_df = materialize(_sort_tokens_by_frequency(members_df, scope))
    bucket_pairs_df = _sample_bucket_pairs(sets_df, scope)
    initial_matches_df = materialize(
        _select_best_match(
            _compute_similarity(bucket_pairs_df, sets_df, scope), scope, threshold
        )
    )

    min_similarity = F.coalesce(
        F.col("similarity") + tolerance + FLOAT_EPSILON,
        F.lit(threshold - FLOAT_EPSILON),
    )
    queries_df = sets_df.join(
        initial_matches_df, [*scope, "set_id"], "left"
    ).withColumn("to_beat", min_similarity)
    candidates_df = _generate_candidate_pairs(queries_df, sets_df, scope, threshold)
    return _select_best_match(
        initial_matches_df.unionByName(
            _compute_similarity(candidates_df, sets_df, scope)
        ),
        scope,
        threshold,
    )


def _sort_tokens_by_frequency(members_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Collect each set's ``tokens``, rarest first, and their mean frequency as ``typical``."""
    frequencies_df = members_df.groupBy(*scope, "token").count()
    return (
        join_null_safe(members_df, frequencies_df, (*scope, "token"))
        .groupBy(*scope, "set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            F.avg("count").alias("typical"),
        )
    )


def _sample_bucket_pairs(sets_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Pair each set with the most typical set and a pseudo-random set from each of its buckets."""

    def compute_bucket_key(length: Column, band: Column) -> Column:
        hashes = F.transform("tokens", lambda token: F.xxhash64(band, token))
        return F.xxhash64(F.slice(F.sort_array(hashes), 1, length))

    bucketed_df = sets_df.withColumn(
        "bucket", F.explode(F.transform(F.lit(list(BAND_LENGTHS)), compute_bucket_key))
    )
    sample_hash = F.xxhash64("bucket", "set_id")
    representatives = F.array(
        F.max_by("set_id", F.struct("typical", sample_hash)),
        F.min_by("set_id", sample_hash),
    )
    shared_buckets_df = (
        bucketed_df.groupBy(*scope, "bucket")
        .agg(representatives.alias("mates"), F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") > 1)
    )
    paired_df = join_null_safe(bucketed_df, shared_buckets_df, (*scope, "bucket"))
    return paired_df.withColumn("neighbour_id", F.explode("mates"))


def _generate_prefix_pairs(sets_df: DataFrame, min_similarity: Column) -> DataFrame:
    """Generate token pairs that could be the first two shared with a set at ``min_similarity``.

    ``n_left`` is the number of tokens after the pair, which bounds the remaining overlap.
    """
    size = F.size("tokens")
    prefix = F.slice(
        "tokens", 1, F.greatest(size - F.ceil(min_similarity * size) + 2, F.lit(0))
    )
    return (
        sets_df.select(
            "*", size.alias("size"), F.posexplode(prefix).alias("place", "second")
        )
        .withColumn("first", F.explode(F.slice("tokens", 1, F.col("place"))))
        .withColumn("pair", F.xxhash64("first", "second"))
        .withColumn("n_left", F.col("size") - F.col("place") - 1)
    )


def _generate_candidate_pairs(
    queries_df: DataFrame, sets_df: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Pair each query set with every set whose similarity could reach its ``to_beat`` value.

    Sets with the same token pair, size and suffix length share an upper bound. Queries are checked
    against these groups first, so a large group that can be pruned costs only one comparison.
    """
    group_keys = [*scope, "pair", "other_size", "other_left"]
    index_df = _generate_prefix_pairs(sets_df, F.lit(threshold - FLOAT_EPSILON)).select(
        *scope,
        "pair",
        F.col("size").alias("other_size"),
        F.col("n_left").alias("other_left"),
        F.col("set_id").alias("neighbour_id"),
    )
    max_overlap = 2 + F.least("n_left", "other_left")
    upper_bound = max_overlap / (F.col("size") + F.col("other_size") - max_overlap)
    candidate_groups_df = (
        _generate_prefix_pairs(queries_df, F.col("to_beat"))
        .join(index_df.select(*group_keys).distinct(), [*scope, "pair"])
        .filter(upper_bound >= F.col("to_beat"))
    )
    return candidate_groups_df.select(*group_keys, "set_id").join(index_df, group_keys)


def _compute_similarity(
    pairs_df: DataFrame, sets_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each distinct ``set_id``, ``neighbour_id`` pair."""
    neighbours_df = sets_df.select(*scope, "set_id", "tokens").toDF(
        *scope, "neighbour_id", "other_tokens"
    )
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    similarity = overlap / (F.size("tokens") + F.size("other_tokens") - overlap)
    return (
        pairs_df.filter(F.col("set_id") != F.col("neighbour_id"))
        .select(*scope, "set_id", "neighbour_id")
        .distinct()
        .join(sets_df, [*scope, "set_id"])
        .join(neighbours_df, [*scope, "neighbour_id"])
        .select(*scope, "set_id", "neighbour_id", similarity.alias("similarity"))
    )


def _select_best_match(
    scored_df: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    nearest_id = F.min_by(
        "neighbour_id", F.struct(-F.col("similarity"), "neighbour_id")
    )
    return (
        scored_df.groupBy(*scope, "set_id")
        .agg(nearest_id.alias("neighbour_id"), F.max("similarity").alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
