"""Compute word shingle sets and their MinHash signatures. Shingles are stored as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from planlens.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_binary,
    to_list_array,
)
from planlens.llm.corpus import text_dedup_order
from planlens.llm.words import hash_words, iter_text_chunks

MINHASH_DTYPE = np.dtype("<u2")


def build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's shingles of ``shingle_words`` words.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    word_hashes, n_words = hash_words(texts)
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    shingle_hashes = padded[: starts[-1]].copy()
    for offset in range(1, shingle_words):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
    shingle_hashes = mix64(shingle_hashes)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        distinct(shingle_hashes[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]


def minhash(shingle_sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return one signature per set. The fraction of matching values estimates Jaccard similarity."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.array(
        [
            np.minimum.reduceat(all_shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    signatures = np.zeros((len(shingle_sets), n_hashes), MINHASH_DTYPE)
    signatures[sizes > 0] = mix64(min_hashes.T.astype(np.uint64))
    return signatures


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield chunks of rows without the ``text`` column, each paired with its shingle sets."""
    for batch in batches:
        offset = 0
        for texts in iter_text_chunks(batch["text"]):
            yield batch.slice(offset, len(texts)).drop_columns(
                "text"
            ), build_shingle_sets(texts, shingle_words)
            offset += len(texts)


def compute_signatures(docs: DataFrame, shingle_words: int, n_hashes: int) -> DataFrame:
    """Return each row's ``n_shingles``, ``set_key`` (128-bit hash of the set) and ``signature``."""

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingle_sets in _iter_shingled_batches(batches, shingle_words):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "rank": chunk["rank"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": to_binary(minhash(shingle_sets, n_hashes)),
                }
            )

    return docs.select("doc_id", text_dedup_order().alias("rank"), "text").mapInArrow(
        minhash_batches,
        "doc_id long, rank struct<length int, hash long>, "
        "n_shingles long, set_key binary, signature binary",
    )


def compute_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and its full set of ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingle_sets in _iter_shingled_batches(batches, shingle_words):
            sizes = [len(shingles) for shingles in shingle_sets]
            shingle_lists = to_list_array(
                np.concatenate(shingle_sets).view(np.int64), sizes
            )
            yield chunk.append_column("shingles", shingle_lists)

    return docs.select("doc_id", "text").mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )
