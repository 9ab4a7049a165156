"""Byte-level BPE that uses the ranks in a tiktoken file and produces the same ids as tiktoken.

Each task pre-tokenises its texts into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices, and at each step every row merges its leftmost
lowest-ranked pair. No shuffle is needed.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from planlens.llm.arrays import (
    Int64HashTable,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from planlens.llm.corpus import configure_python_tasks
from planlens.llm.words import iter_text_chunks

# Standard byte-level pre-tokenisation: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its width, so pieces longer than the widest bucket use a heap.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
CHUNK_BYTES = 1 << 21
PAD = -1
NO_MERGE = np.iinfo(np.int32).max


class ByteBPE:
    """A byte-level BPE tokeniser in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The last entry is a sentinel for all out-of-vocabulary ids.
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self.pairs = Int64HashTable(np.array(list(merges), np.int64))
        self.merged = np.array([*merges.values(), NO_MERGE], np.int32)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBPE":
        """Load a file with one base64 token and its rank per line. Executors don't need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation. Null and empty texts yield an empty array.

        Special tokens are not supported: their strings are encoded as ordinary text.
        """
        configure_python_tasks()

        def bpe_encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(self.encode_texts, iter_text_chunks(texts, CHUNK_BYTES)))
            )

        # Mark the UDF nondeterministic, or Spark would re-evaluate it for each use of the ids.
        return F.arrow_udf(bpe_encode, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping nulls and out-of-vocabulary ids."""
        configure_python_tasks()

        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        ids_col = F.col(ids) if isinstance(ids, str) else ids
        return F.arrow_udf(bpe_decode, "binary")(ids_col.cast("array<int>"))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``lossless`` (whether they decode back to the text).

        This uses one Python worker per task, whereas :meth:`encode` plus :meth:`decode` uses two.
        """
        configure_python_tasks()

        def encode_and_verify(texts: list[bytes]) -> pa.Array:
            ids = self.encode_texts(texts)
            lossless = pc.equal(self.decode_lists(ids), pa.array(texts, pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, lossless], ["token_ids", "lossless"]
            )

        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(encode_and_verify, iter_text_chunks(texts, CHUNK_BYTES)))
            )

        round_trip_udf = F.arrow_udf(
            bpe_round_trip, "token_ids array<int>, lossless boolean"
        )
        return round_trip_udf.asNondeterministic()(text)

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of 32-bit token ids to bytes."""
        tokens, decoded = self.tokens.fill_null(b""), []
        for row in id_lists.fill_null([]):
            clipped_ids = np.minimum(
                row.values.fill_null(PAD).to_numpy().view("u4"), len(tokens) - 1
            )
            decoded.append(_flatten_bytes(tokens.take(clipped_ids))[0].tobytes())
        return pa.array(decoded, pa.binary())

    def encode_texts(self, texts: list[bytes]) -> pa.ListArray:
        """Encode a small batch of texts. Invalid UTF-8 is read as the replacement character."""
        pretokenize = regex.compile(self.pattern).findall
        pieces = []
        n_pieces = []
        for text in texts:
            text_pieces = pretokenize(text.decode(errors="replace"), concurrent=False)
            pieces += text_pieces
            n_pieces.append(len(text_pieces))
        dict_array = pa.array(pieces, pa.large_binary()).dictionary_encode()
        ids, n_ids = self._encode_pieces(dict_array.dictionary)
        piece_indices = dict_array.indices.to_numpy()
        ordered_ids = ids[
            concat_ranges(
                lengths_to_offsets(n_ids)[piece_indices], n_ids[piece_indices]
            )
        ]
        return to_list_array(ordered_ids, segment_sums(n_ids[piece_indices], n_pieces))

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count per piece."""
        data, lengths = _flatten_bytes(pieces)
        ids = self.byte_ids[data]
        starts = lengths_to_offsets(lengths)[:-1]

        # A piece in the vocabulary maps directly to its id, even if merges wouldn't produce it.
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(PAD).to_numpy()
        in_vocab = vocab_ids != PAD
        ids[concat_ranges(starts[in_vocab], lengths[in_vocab])] = PAD
        ids[starts[in_vocab]] = vocab_ids[in_vocab]

        buckets = np.where(in_vocab, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            mask = np.arange(width) < lengths[rows, None]
            matrix = np.full((len(rows), width + 2), PAD, np.int32)
            matrix[:, 1:-1][mask] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[:, 1:-1][mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            positions = slice(starts[row], starts[row] + lengths[row])
            ids[positions] = self._merge_long_row(ids[positions])
        return ids[ids != PAD], segment_sums((ids != PAD).astype(np.int64), lengths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank (the merged token's id) of each pair, or ``NO_MERGE``."""
        keys = left.astype(np.int64) << 32 | right
        return self.merged[self.pairs.find(keys.ravel())].reshape(keys.shape)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to rows padded on both sides until none remain. Each step drops a column."""
        result, rows = np.full_like(ids, PAD), np.arange(len(ids))
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), pos]
            done = min_ranks == NO_MERGE
            result[rows[done], : ids.shape[1]] = ids[done]
            rows, ids, ranks, pos, min_ranks = (
                arr[~done] for arr in (rows, ids, ranks, pos, min_ranks)
            )

            row_idx = np.arange(len(rows))
            shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[row_idx, pos] = min_ranks
            ranks[row_idx, pos - 1] = self._ranks(ids[row_idx, pos - 1], min_ranks)
            ranks[row_idx, pos] = self._ranks(min_ranks, ids[row_idx, pos + 1])
        return result

    def _merge_long_row(self, row: np.ndarray) -> list[int]:
        """Apply the same merges to one long piece using a heap. Vacated positions become ``PAD``."""
        ids = [PAD, *row.tolist(), PAD]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int:
            return self.merged.item(
                self.pairs.find_one(ids[pos] << 32 | ids[next_pos[pos]])
            )

        initial_ranks = enumerate(self._ranks(row[:-1], row[1:]).tolist(), 1)
        heap = sorted(
            rank << 32 | pos for pos, rank in initial_ranks if rank != NO_MERGE
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ids[pos] != PAD and rank == get_pair_rank(pos):
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = rank, PAD
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for pair_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(pair_pos)) != NO_MERGE:
                        heapq.heappush(heap, rank << 32 | pair_pos)
        return ids[1:-1]


def _flatten_bytes(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and element lengths of a newly built (unsliced) binary array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), np.diff(offsets)
