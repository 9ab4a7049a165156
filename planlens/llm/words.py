"""Vectorised word tokenisation. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from planlens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for the intermediate arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 18


def iter_text_chunks(
    texts: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield lists of whole UTF-8 texts, flushing at ``n_bytes``. Nulls become empty texts."""
    chunk, size = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= n_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _locate_words(
    texts: list[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated texts, word start and end offsets, and each text's word count."""
    buffer = b" ".join([b"", *texts, b" " * 8])
    byte_values = np.frombuffer(buffer, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return buffer, starts, ends, np.diff(np.searchsorted(starts, text_starts))


def count_words(texts: pa.Array) -> pa.Array:
    """Return the number of words in each text, or 0 for null."""
    counts = [_locate_words(chunk)[-1] for chunk in iter_text_chunks(texts)]
    return pa.chunked_array(counts, pa.int64()).combine_chunks()


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, ignoring ASCII case, and each text's word count."""
    buffer, starts, ends, n_words = _locate_words(texts)
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer.lower(), strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    block_starts = concat_ranges(0, n_blocks) << 3
    block_ends = np.minimum(block_starts + 8, np.repeat(ends - starts, n_blocks))
    blocks = uint64_view[np.repeat(starts, n_blocks) + block_starts]
    blocks <<= ((block_starts + 8 - block_ends) << 3).view(np.uint64)
    blocks += block_ends.view(np.uint64) * GOLDEN_GAMMA
    return segment_sums(mix64(blocks), n_blocks), n_words
