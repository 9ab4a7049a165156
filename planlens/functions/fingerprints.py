"""Hash fingerprints for comparing wide rows and groups of rows using two numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(*columns: str) -> list[Column]:
    """Compute the two ``FINGERPRINT_COLUMNS`` as null-safe hashes of the given columns."""
    # xxhash64 skips nulls, so without null flags (null, 5) and (5, null) would collide.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]


def set_fingerprint() -> list[Column]:
    """Aggregate the fingerprints of distinct rows into an order-independent set fingerprint."""
    return [F.bit_xor(name).alias(name) for name in FINGERPRINT_COLUMNS]


def multiset_fingerprint() -> list[Column]:
    """Aggregate row fingerprints, duplicates included, into one that distinguishes unequal groups.

    Summing doubles avoids overflow, but beyond a thousand rows the sum may depend on row order.
    Equal groups of that size can therefore get different fingerprints.
    """
    return [
        F.sum(F.shiftright(name, 20).cast("double")).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
