"""Per-key selection and joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bloom filter for split_by_candidate_keys: 64 MB when full; only non-zero words are broadcast.
FILTER_WORDS = 1 << 23
BITS_PER_KEY = 3


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *value_cols)).alias("winner"))
    return latest.select(*keys, "winner.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` per key, with a 1-based rank in column ``name``.

    For ``n`` up to :func:`get_window_group_limit`, Spark limits each task to ``n`` rows per key
    before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def get_window_group_limit(df: DataFrame) -> int:
    """Return the largest ``n`` for which :func:`top_n_per_key` limits rows before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that nulls match as they do in ``groupBy``.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution from splitting a skewed key.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all columns of ``keys``.

    The keys are broadcast as a Bloom filter of bounded size, so ``df`` is never shuffled, however
    many keys there are. With 100 million keys, the false positive rate is about 1 in 12.
    """
    word_index = F.pmod(F.xxhash64(*keys.columns), F.lit(FILTER_WORDS))
    hashes = (F.hash(F.lit(seed), *keys.columns) for seed in range(BITS_PER_KEY))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64))
        for key_hash in hashes
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    may_match = F.zeroifnull("filter_bits").bitwiseAND(mask) == mask
    return tuple(
        probed.filter(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )
