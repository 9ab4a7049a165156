"""Generate candidate pairs of similar sets with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree reads the MinHash signature from a different offset and is stored as a sorted list of the
resulting paths, so documents that share a prefix (a bucket) are contiguous. The lists are range
partitioned, so even a bucket holding a third of the corpus is spread evenly across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.llm.arrays import from_binary, lengths_to_offsets, rebatch
from planlens.llm.shingles import MINHASH_DTYPE

CHUNK_ROWS = 250_000


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and candidate generation.

    Buckets start at ``min_depth`` and are split until they hold at most ``leaf_size`` documents or
    reach ``max_depth``. The probability that two sets with similarity s share no bucket in any tree
    is (1 - s ** min_depth) ** n_trees: with the defaults, 4e-7 at 0.85 and 3e-5 at 0.8.
    """

    n_trees: int = 20
    min_depth: int = 4
    max_depth: int = 10
    leaf_size: int = 8

    @property
    def n_symbols(self) -> int:
        """Signature length required for the trees to be independent down to ``min_depth``."""
        return max(self.n_trees * self.min_depth, self.max_depth)

    def neighbours(self, signatures: DataFrame, threshold: Fraction) -> DataFrame:
        """Return candidate pairs ``a`` < ``b``, fewer than ``leaf_size`` per document and tree.

        A row with a null ``b`` flags ``a`` as part of an overflowing bucket: it shares a prefix of
        length ``min_depth`` with documents it wasn't paired with, all of which are also flagged.
        """

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch(batches, CHUNK_ROWS):
                yield from self._scan(chunk, threshold)

        return (
            self._sorted_orders(signatures)
            .mapInArrow(scan_partition, "a long, b long")
            .distinct()
        )

    def _sorted_orders(self, signatures: DataFrame) -> DataFrame:
        """Build one sorted table for all trees, with each path prefixed by its tree index."""
        hash_bytes = MINHASH_DTYPE.itemsize
        tree = F.col("tree")
        doubled_signature = F.concat("signature", "signature")
        path = F.concat(
            F.unhex(F.lpad(F.hex(tree), 2 * hash_bytes, "0")),
            F.substring(
                doubled_signature,
                tree * self.min_depth * hash_bytes + 1,
                self.max_depth * hash_bytes,
            ),
        )
        return (
            signatures.withColumn("tree", F.explode(F.lit(list(range(self.n_trees)))))
            .select(path.alias("path"), "doc_id", "n_shingles")
            .repartitionByRange("path", "doc_id")
            .sortWithinPartitions("path", "doc_id")
        )

    def _scan(self, chunk: pa.Table, threshold: Fraction) -> Iterator[pa.RecordBatch]:
        """Pair each entry with the others in its leaf, and with the next entry even across leaves."""
        ids = chunk["doc_id"].to_numpy()
        sizes = chunk["n_shingles"].to_numpy()
        paths = from_binary(chunk["path"], MINHASH_DTYPE)
        adjacent_lcp = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        depths = self.leaf_depths(adjacent_lcp)

        lcp, min_lcp = adjacent_lcp, self.min_depth
        for step in range(1, max(self.leaf_size, 2)):
            left = np.flatnonzero(lcp >= min_lcp)
            pairs = np.array([left, left + step])
            smaller, larger = np.sort(sizes[pairs], axis=0)
            passes_size_filter = (
                smaller * threshold.denominator >= larger * threshold.numerator
            )
            yield pa.record_batch(
                list(np.sort(ids[pairs[:, passes_size_filter]], axis=0)), ["a", "b"]
            )
            lcp = np.minimum(lcp[:-1], adjacent_lcp[step:])
            min_lcp = depths[: -step - 1]

        # Also flag the first and last buckets, since they may continue in another chunk.
        buckets = lengths_to_offsets(adjacent_lcp < self.min_depth)
        overflow_ids = ids[
            (depths > self.min_depth) | (buckets == 0) | (buckets == buckets[-1])
        ]
        yield pa.record_batch(
            {"a": overflow_ids, "b": pa.nulls(len(overflow_ids), pa.int64())}
        )

    def leaf_depths(self, adjacent_lcp: np.ndarray) -> np.ndarray:
        """Return each entry's leaf depth, given its longest common prefix (LCP) length with the next."""
        depths = np.full(len(adjacent_lcp) + 1, self.min_depth)
        for depth in range(self.min_depth, self.max_depth + 1):
            buckets = lengths_to_offsets(adjacent_lcp < depth)
            depths += np.bincount(buckets)[buckets] > self.leaf_size
        return depths
