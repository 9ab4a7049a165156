"""Scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

The target and background models have the same form: word bigrams over a shared vocabulary,
interpolated with add-one unigrams by absolute discounting. The discount is 1, so a document gains
nothing from a bigram that only it contributed.

Every token of both corpora is counted, and the vocabulary and models are stored as sharded tables.
Frequent words and bigrams are sent to every task and looked up locally. They are selected by their
share of all tokens, which bounds each kind at ``1 / min_share`` entries. Rare keys are shuffled to
their shard as packed lookup requests, and their ids and losses come back as packed responses.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlens.llm.arrays import (
    Int64HashTable,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_integers,
    concat_ranges,
    segment_sums,
    run_length_encode,
    sum_by_key,
    unpack_integers,
)
from planlens.llm.corpus import configure_python_tasks
from planlens.llm.words import hash_words, iter_text_chunks
from planlens.storage import measured

MODEL_NAMES = ("target", "background")
BOUNDARY, UNKNOWN, FIRST_WORD = range(3)
MIN_COUNT = 2
# A word's key is its id. A bigram's key also stores the context id plus one above these bits.
ID_BITS = 32
SHARD_PRIME = 1_000_000_007
BATCH_BYTES = 1 << 22
SHARD_BYTES = 1 << 23
# Losses are summed as fixed-point integers so that scores don't depend on summation order.
FIXED_POINT_SCALE = 1 << 20
LOSS_COLUMNS = ("doc_id", "n_tokens", *MODEL_NAMES)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    background: DataFrame | None = None,
    *,
    min_share: float = 1e-6,
) -> DataFrame:
    """Return ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``score`` per ``doc_id``.

    Entropies are in bits per token and the score is their difference. A lower score means that a
    document is closer to ``target`` relative to ``background``, which defaults to ``docs``. Tokens
    are the words of the full text, with A-Z lowercased, plus an end-of-text token. The vocabulary
    holds the words that occur at least twice in ``target``; all others map to one unknown token.
    ``min_share`` only controls which words and bigrams are sent to every task and does not affect
    scores.

    Null text is treated as empty, and an empty corpus yields a uniform model. Duplicate rows are
    counted each time they occur, and rows that share an id are scored together. Rows with a null
    id are not scored, and other columns are ignored.
    """
    configure_python_tasks()
    partitioner = _ShardPartitioner(_estimate_num_shards(docs, target, background))
    vocabulary = _Vocabulary.of(target.select("text"), partitioner, min_share)

    def encode(df: DataFrame, doc_id: Column) -> DataFrame:
        texts = df.select(doc_id.cast("long").alias("doc_id"), "text")
        return _resolve_token_ids(
            _tokenize_chunks(texts, vocabulary.common), vocabulary, partitioner
        )

    encoded_docs = encode(docs, F.col("doc_id"))
    corpora = [
        encode(df, F.lit(None)) if df else encoded_docs for df in (target, background)
    ]
    bigram_counts = measured(_count_bigrams(corpora, partitioner))
    unigram_counts = measured(_count_unigrams(bigram_counts))
    totals = unigram_counts.agg(
        *(F.sum(f"{model}_total") for model in MODEL_NAMES)
    ).first()
    loss_table = _build_loss_table(bigram_counts, unigram_counts, totals, vocabulary)

    is_frequent = (F.col("n") >= min_share * sum(totals)) | (F.col("key") < FIRST_WORD)
    requests = _build_lookup_requests(
        encoded_docs, partitioner, loss_table.filter(is_frequent).drop("n").toArrow()
    )
    rare_losses = loss_table.filter(~is_frequent).select(
        partitioner.of("key"), "key", *MODEL_NAMES
    )
    losses = _lookup_losses(requests, rare_losses)
    doc_losses = losses.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in LOSS_COLUMNS[1:])
    )
    normaliser = F.col("n_tokens") * FIXED_POINT_SCALE
    return doc_losses.select(
        "doc_id",
        "n_tokens",
        *(
            (F.col(model) / normaliser).alias(f"{model}_entropy")
            for model in MODEL_NAMES
        ),
        ((F.col("target") - F.col("background")) / normaliser).alias("score"),
    )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    parts = map(hash_words, iter_text_chunks(pa.array(texts, pa.large_binary())))
    return tuple(map(np.concatenate, zip(*parts)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], BATCH_BYTES):
            words, counts = run_length_encode(np.sort(_hash_words(texts)[0]))
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})


def _estimate_num_shards(docs: DataFrame, *corpora: DataFrame | None) -> int:
    """Choose a shard count so each shard holds the bigrams of about ``SHARD_BYTES`` per corpus."""
    sizes = [
        df.agg(F.sum(F.octet_length("text"))).first()[0]
        for df in (docs, *corpora)
        if df
    ]
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, *((size or 0) // SHARD_BYTES for size in sizes))


@dataclass(frozen=True)
class _ShardPartitioner:
    """Maps keys to shards, with identical results in Spark SQL and NumPy."""

    n: int

    def of(self, key_col: str) -> Column:
        return (F.pmod(key_col, F.lit(SHARD_PRIME)) % self.n).alias("shard")

    def deal(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the stable sort order by shard, the distinct shard ids and their key counts."""
        shard_ids = keys % SHARD_PRIME % self.n
        order = np.argsort(shard_ids.astype(np.min_scalar_type(self.n)), kind="stable")
        return order, *run_length_encode(shard_ids[order])


@dataclass(frozen=True)
class _Vocabulary:
    """Word-to-id mapping. ``common`` ids start at ``FIRST_WORD``; ``rare`` holds the rest."""

    common: Int64HashTable
    rare: DataFrame
    n_words: int

    @property
    def first_rare(self) -> int:
        return FIRST_WORD + len(self.common.keys)

    @classmethod
    def of(
        cls, target: DataFrame, partitioner: _ShardPartitioner, min_share: float
    ) -> "_Vocabulary":
        partial_counts = target.mapInArrow(_count_words, "word long, n long")
        counts = measured(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        is_common = F.col("n") >= min_share * (counts.agg(F.sum("n")).first()[0] or 0)
        known_words = counts.filter(F.col("n") >= MIN_COUNT)
        common = (
            known_words.filter(is_common)
            .toArrow()
            .sort_by([("n", "descending")])["word"]
        )
        first_rare = FIRST_WORD + len(common)
        index_in_shard = (
            F.row_number()
            .over(Window.partitionBy("shard").orderBy("word"))
            .cast("long")
            - 1
        )
        rare = known_words.filter(~is_common).select(partitioner.of("word"), "word")
        rare = measured(
            rare.withColumn(
                "id", first_rare + index_in_shard * partitioner.n + F.col("shard")
            )
        )
        n_rare, max_id = rare.agg(F.count("*"), F.max("id")).first()
        if n_rare and max_id + 1 >= 1 << 63 - ID_BITS:
            raise ValueError("The target has too many words for bigram keys of 64 bits")
        return cls(Int64HashTable(common.to_numpy()), rare, first_rare + n_rare)


def _tokenize_chunks(texts: DataFrame, common_words: Int64HashTable) -> DataFrame:
    """Return one row of ``tokens`` per chunk of texts, with a boundary token around each text.

    Other words get temporary ids after the common ones, based on their index in the chunk's
    ``words`` list. The result is materialised so that these ids and the chunk id (``sender``) are
    stable across task retries.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for chunk in iter_text_chunks(batch["text"], BATCH_BYTES):
                hashes, n_words = _hash_words(chunk)
                indices = common_words.find(hashes)
                unresolved_words, local_indices = np.unique(
                    hashes[indices < 0], return_inverse=True
                )
                indices[indices < 0] = len(common_words.keys) + local_indices
                offsets = lengths_to_offsets(n_words + 1)
                tokens = np.full(offsets[-1] + 1, BOUNDARY)
                tokens[concat_ranges(offsets[:-1] + 1, n_words)] = FIRST_WORD + indices
                chunk_doc_ids = doc_ids[: len(chunk)]
                doc_ids = doc_ids[len(chunk) :]
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(chunk_doc_ids)], chunk_doc_ids
                        ),
                        "tokens": pack_integers(tokens),
                        "words": pack_integers(unresolved_words.view(np.int64)),
                    }
                )

    chunks = texts.mapInArrow(
        tokenize, "doc_ids array<long>, tokens binary, words binary"
    )
    return measured(chunks.withColumn("sender", F.monotonically_increasing_id()))


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _resolve_token_ids(
    chunks: DataFrame, vocabulary: _Vocabulary, partitioner: _ShardPartitioner
) -> DataFrame:
    """Return each chunk's ``doc_ids`` and ``tokens``, mapping temporary ids to vocabulary ids."""
    first_rare = vocabulary.first_rare

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_single_rows(batches):
            words, _ = unpack_integers(chunk["words"])
            order, shard_ids, lengths = partitioner.deal(words)
            chunk_ids = pa.repeat(chunk["sender"][0], len(shard_ids))
            payloads = [
                pack_integers(column, lengths) for column in (order, words[order])
            ]
            yield pa.record_batch(
                [shard_ids, chunk_ids, *payloads],
                ["shard", "sender", "places", "words"],
            )

    def lookup_ids(requests: pa.Table, shard: pa.Table) -> pa.Table:
        words, lengths = unpack_integers(requests["words"])
        indices = Int64HashTable(shard["word"].to_numpy()).find(words)
        local_indices = unpack_integers(requests["places"])[0][indices >= 0]
        id_pairs = np.column_stack(
            [local_indices, shard["id"].to_numpy()[indices[indices >= 0]]]
        )
        n_known = segment_sums((indices >= 0).astype(np.int64), lengths)
        return requests.select(["sender"]).append_column(
            "ids", pack_integers(id_pairs, n_known)
        )

    def remap_tokens(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, _ = unpack_integers(chunk["tokens"])
        local_indices, known_ids = (
            unpack_integers(responses["ids"], 2)[0].reshape(-1, 2).T
        )
        id_map = np.arange(tokens.max() + 1)
        id_map[first_rare:] = UNKNOWN
        id_map[first_rare + local_indices] = known_ids
        return chunk.select(["doc_ids"]).append_column(
            "tokens", pack_integers(id_map[tokens])
        )

    responses = (
        chunks.select("sender", "words")
        .mapInArrow(
            build_requests, "shard long, sender long, places binary, words binary"
        )
        .groupBy("shard")
        .cogroup(vocabulary.rare.groupBy("shard"))
        .applyInArrow(lookup_ids, "sender long, ids binary")
    )
    return measured(
        chunks.drop("words")
        .groupBy("sender")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(remap_tokens, "doc_ids array<long>, tokens binary")
    )


def _bigram_keys(
    contexts: np.ndarray | Column, words: np.ndarray | Column
) -> np.ndarray | Column:
    return (contexts + 1) * (1 << ID_BITS) + words


def _count_bigrams(
    corpora: list[DataFrame], partitioner: _ShardPartitioner
) -> DataFrame:
    """Count how often ``word`` follows ``context`` in each corpus.

    Bigrams that occur at most once in each corpus are discounted to zero, so they are aggregated
    into one row per context and shard, with a null ``word``.
    """

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_single_rows(batches):
            tokens, _ = unpack_integers(chunk["tokens"])
            keys, counts = run_length_encode(
                np.sort(_bigram_keys(tokens[:-1], tokens[1:]))
            )
            order, shard_ids, lengths = partitioner.deal(keys)
            payloads = [
                pack_integers(column[order], lengths) for column in (keys, counts)
            ]
            yield pa.record_batch([shard_ids, *payloads], ["shard", "keys", "n"])

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys, lengths = unpack_integers(partial_counts["keys"])
        n, _ = unpack_integers(partial_counts["n"])
        n_background = np.repeat(partial_counts["side"].to_numpy(), lengths) * n
        keys, *counts = sum_by_key(keys, n - n_background, n_background)
        contexts, words = np.divmod(keys - (1 << ID_BITS), 1 << ID_BITS)
        is_repeated = np.maximum(*counts) > 1
        singletons = sum_by_key(
            *(column[~is_repeated] for column in (contexts, *counts))
        )
        columns = [
            np.append(column[is_repeated], pooled)
            for column, pooled in zip((contexts, *counts), singletons)
        ]
        word_ids = pa.concat_arrays(
            [pa.array(words[is_repeated]), pa.nulls(len(singletons[0]), pa.int64())]
        )
        return pa.table([word_ids, *columns], ["word", "context", *MODEL_NAMES])

    target, background = (
        df.select("tokens")
        .mapInArrow(count_per_chunk, "shard long, keys binary, n binary")
        .withColumn("side", F.lit(model_index))
        for model_index, df in enumerate(corpora)
    )
    by_shard = target.union(background).groupBy("shard")
    return by_shard.applyInArrow(
        merge_counts, "word long, context long, target long, background long"
    )


def _count_unigrams(bigram_counts: DataFrame) -> DataFrame:
    """Count the occurrences and distinct successors of each word ``id`` in each corpus."""
    special_tokens = bigram_counts.sparkSession.range(
        FIRST_WORD, numPartitions=1
    ).select(F.lit(None), "id", F.lit(0), F.lit(0))
    agg_exprs = []
    for model in MODEL_NAMES:
        n_followers = F.when(F.col("word").isNull(), F.col(model)).otherwise(
            F.least(model, F.lit(1))
        )
        agg_exprs += [
            F.sum(model).alias(f"{model}_total"),
            F.sum(n_followers).alias(f"{model}_followers"),
        ]
    return (
        bigram_counts.union(special_tokens)
        .groupBy(F.col("context").alias("id"))
        .agg(*agg_exprs)
    )


def _build_loss_table(
    bigram_counts: DataFrame,
    unigram_counts: DataFrame,
    totals: tuple[int, int],
    vocabulary: _Vocabulary,
) -> DataFrame:
    """Compute the loss contribution of each ``key`` per model, and its combined count ``n``.

    Every token appears once as a word and once as a context. Its entry holds the loss for both
    roles, assuming all bigrams are discounted to zero. The entry for a repeated bigram is a
    correction that subtracts what the model gains from that bigram.
    """

    def join_unigram_stat(df: DataFrame, join_key: str, stat: str) -> DataFrame:
        stats = unigram_counts.select(
            F.col("id").alias(join_key), *(f"{model}_{stat}" for model in MODEL_NAMES)
        )
        is_common = F.col(join_key) < vocabulary.first_rare
        common_df = df.filter(is_common).join(
            F.broadcast(stats.filter(is_common)), join_key
        )
        return common_df.union(
            df.filter(~is_common).join(stats.filter(~is_common), join_key)
        )

    def fixed_point_log2(ratio: Column) -> Column:
        return F.rint(F.log2(ratio) * FIXED_POINT_SCALE).cast("long")

    word_losses, bigram_losses = [], []
    for model, total in zip(MODEL_NAMES, totals):
        unigram_prob = (F.col(f"{model}_total") + 1) / (total + vocabulary.n_words)
        backoff_mass = F.greatest(f"{model}_followers", F.lit(1)) * unigram_prob
        word_losses.append(
            fixed_point_log2(F.greatest(f"{model}_total", F.lit(1)) / backoff_mass)
        )
        bigram_losses.append(
            fixed_point_log2(
                backoff_mass / (F.greatest(F.col(model) - 1, F.lit(0)) + backoff_mass)
            )
        )
    bigrams = join_unigram_stat(
        bigram_counts.filter("word IS NOT NULL"), "context", "followers"
    )
    bigram_entries = join_unigram_stat(bigrams, "word", "total").select(
        _bigram_keys(F.col("context"), F.col("word")),
        F.expr("target + background"),
        *bigram_losses,
    )
    word_entries = unigram_counts.select(
        "id", F.expr("target_total + background_total"), *word_losses
    )
    return word_entries.union(bigram_entries).toDF("key", "n", *MODEL_NAMES)


def _build_lookup_requests(
    chunks: DataFrame, partitioner: _ShardPartitioner, frequent_losses: pa.Table
) -> DataFrame:
    """Build one request per chunk and shard, holding the rare ``keys`` to look up in that shard.

    An extra row per chunk carries the locally summed losses of the frequent keys in ``settled``.
    """
    frequent_keys = Int64HashTable(frequent_losses["key"].to_numpy())
    loss_or_zero = [
        np.append(frequent_losses[model].to_numpy(), 0) for model in MODEL_NAMES
    ]

    def pack_requests(
        doc_ids: np.ndarray, keys: np.ndarray, n_tokens: np.ndarray
    ) -> pa.RecordBatch:
        indices = frequent_keys.find(keys)
        sums = [segment_sums(losses[indices], 2 * n_tokens) for losses in loss_or_zero]
        local_losses = np.column_stack([doc_ids, n_tokens, *sums])

        rare_indices = np.flatnonzero(indices < 0)
        order, shard_ids, lengths = partitioner.deal(keys[rare_indices])
        shard_doc_ids = (
            lengths_to_segment_ids(lengths) * len(doc_ids)
            + lengths_to_segment_ids(2 * n_tokens)[rare_indices[order]]
        )
        unique_shard_doc_ids, n_keys = run_length_encode(shard_doc_ids)
        n_docs = np.bincount(
            unique_shard_doc_ids // len(doc_ids), minlength=len(shard_ids) + 1
        )
        return pa.record_batch(
            {
                "shard": np.append(shard_ids, doc_ids[0] % partitioner.n),
                "sender": np.full(len(shard_ids) + 1, doc_ids[0]),
                "doc_ids": pack_integers(
                    doc_ids[unique_shard_doc_ids % len(doc_ids)], n_docs
                ),
                "n_keys": pack_integers(n_keys, n_docs),
                "keys": pack_integers(keys[rare_indices[order]], np.append(lengths, 0)),
                "settled": pack_integers(
                    local_losses, np.append(np.zeros_like(lengths), len(doc_ids))
                ),
            }
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_single_rows(batches):
            doc_ids = chunk["doc_ids"].flatten()
            has_id = doc_ids.is_valid().to_numpy(False)
            if has_id.any():
                tokens, _ = unpack_integers(chunk["tokens"])
                n_tokens = np.diff(np.flatnonzero(tokens == BOUNDARY))
                keys = np.column_stack(
                    [tokens[1:], _bigram_keys(tokens[:-1], tokens[1:])]
                ).ravel()
                keys = keys[np.repeat(has_id, 2 * n_tokens)]
                yield pack_requests(
                    doc_ids.drop_null().to_numpy(), keys, n_tokens[has_id]
                )

    return chunks.mapInArrow(
        build_requests,
        "shard long, sender long, doc_ids binary, n_keys binary, keys binary, settled binary",
    )


def _lookup_losses(requests: DataFrame, loss_table: DataFrame) -> DataFrame:
    """Look up rare keys in each shard and sum the ``LOSS_COLUMNS`` for each chunk's documents."""

    def lookup_in_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, _ = unpack_integers(shard_requests["keys"])
        n_keys, _ = unpack_integers(shard_requests["n_keys"])
        doc_ids, n_docs = unpack_integers(shard_requests["doc_ids"])
        indices = Int64HashTable(shard["key"].to_numpy()).find(keys)
        sums = [
            segment_sums(np.append(shard[model].to_numpy(), 0)[indices], n_keys)
            for model in MODEL_NAMES
        ]
        losses = pack_integers(
            np.column_stack([doc_ids, np.zeros_like(doc_ids), *sums]), n_docs
        )
        return shard_requests.select(["sender", "settled"]).append_column(
            "losses", losses
        )

    def sum_losses(responses: pa.Table) -> pa.Table:
        parts = [
            unpack_integers(responses[name], len(LOSS_COLUMNS))[0]
            for name in ("settled", "losses")
        ]
        columns = np.concatenate(parts).reshape(-1, len(LOSS_COLUMNS)).T
        return pa.table(list(sum_by_key(*columns)), LOSS_COLUMNS)

    return (
        requests.groupBy("shard")
        .cogroup(loss_table.groupBy("shard"))
        .applyInArrow(lookup_in_shard, "sender long, settled binary, losses binary")
        .groupBy("sender")
        .applyInArrow(sum_losses, ", ".join(f"{name} long" for name in LOSS_COLUMNS))
    )
