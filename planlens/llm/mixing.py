"""Mix sources according to target weights, in blocks with a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard allocates its slots to sources with a multinomial draw weighted by their remaining quotas, so
the totals are exact. A source's nth slot gets the nth block of a pseudorandom permutation that
changes every epoch. Sampling uses only document sizes; the text is joined in at the end.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions.columns import bind_once
from planlens.llm.arrays import lengths_to_segment_ids, concat_ranges, mix64
from planlens.llm.corpus import (
    deduplicate_by_id,
    configure_python_tasks,
    text_dedup_order,
    unique_column_name,
    replace_text,
)
from planlens.llm.words import WORD_PATTERN, count_words
from planlens.operators.keyed import latest_per_key
from planlens.operators.ordered import has_large_group, add_running_aggregates, total
from planlens.storage import measured

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]

SLOTS_PER_TASK = 1 << 16
FEISTEL_ROUNDS = 4


def weights_by_source(weights: Mapping[str | None, float]) -> WeightFn:
    """Assign weights by source name. The key None matches a null source; unlisted sources get 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = add_running_aggregates(
            sources.withColumn("one", F.lit(1)),
            [],
            [F.asc_nulls_last("source")],
            split=has_large_group(sources),
            n_before=total("one"),
        )
        weight_index = (F.col("n_before") % len(weights)).cast("int")
        return indexed.select(
            *sources.columns, F.get(F.lit(list(weights)), weight_index).alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class Mix:
    """A sampled mix that can be read as blocks, documents or per-document sampling statistics.

    ``pieces`` has one row per document segment in a slot: ``shard``, ``slot``, ``offset`` within
    the block, ``epoch``, ``doc_id``, document ``size``, ``first_word`` (0-based) and ``n_words``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def account(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, source ``target`` and words ``taken``."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.sizes.join(self.sources.drop("source"), "source_key")
            .join(sampled_counts, "doc_id", "left")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                F.zeroifnull("taken").alias("taken"),
            )
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``words``."""
        segment = F.struct("shard", "slot", "offset", "first_word", "n_words")
        doc_segments = self.pieces.groupBy("doc_id").agg(
            F.collect_list(segment).alias("places")
        )
        segments_with_words = _slice_words(F.col("text"), F.col("places"))
        block_part = F.struct("offset", "doc_id", "words")
        return (
            self.docs.select("doc_id", "source", "text")
            .join(doc_segments, "doc_id")
            .select("doc_id", "source", F.inline(segments_with_words))
            .groupBy("shard", "slot", "source")
            .agg(F.sort_array(F.collect_list(block_part)).alias("parts"))
            .selectExpr(
                "shard",
                "slot",
                "source",
                "parts.doc_id AS doc_ids",
                "flatten(parts.words) AS words",
            )
        )

    def documents(self) -> DataFrame:
        """Return each document, with all its columns, once per epoch in which it is sampled.

        Fully sampled texts are unchanged. Others become their sampled words, joined by single spaces.
        """
        temp_col = unique_column_name(self.docs)
        segments = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        partial_segments = F.when(F.sum("n_words") < F.col("size"), segments).alias(
            temp_col
        )
        samples = (
            self.pieces.groupBy("doc_id", "size", "epoch")
            .agg(partial_segments)
            .select("doc_id", temp_col)
        )
        partial_text = F.array_join(
            F.flatten(_slice_words(F.col("text"), F.col(temp_col))["words"]), " "
        )
        text = F.when(F.col(temp_col).isNull(), F.col("text")).otherwise(partial_text)
        return replace_text(self.docs.join(samples, "doc_id"), text).to(
            self.docs.schema.toNullable()
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    *,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample ``total_share`` times the corpus word count, split across sources by ``weight_fn``.

    Each source's target is capped at ``max_epochs`` times its size; the excess is redistributed by
    weight to the other sources, up to their own caps. Each source meets its target to the nearest
    word, and only its last block and last slot can be partial. The result is deterministic for a
    given input and seed.

    Null is treated as a separate source. Null and blank texts contribute no words, and long texts
    span multiple blocks. Duplicate ids resolve to the longest text, and rows with a null id are
    dropped. Other columns are preserved only by :meth:`Mix.documents`.
    """
    configure_python_tasks()
    size = F.arrow_udf(count_words, "long")("text").alias("size")
    doc_stats = docs.select(
        "doc_id", text_dedup_order().alias("rank"), "source", size
    ).dropna(subset="doc_id")
    sizes = measured(
        latest_per_key(doc_stats, ["doc_id"], ["rank", "source"]).select(
            "doc_id",
            "size",
            "source",
            F.xxhash64(F.lit(seed), "source").alias("source_key"),
        )
    )
    source_sizes = measured(
        sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    )
    sources = measured(
        _with_word_targets(weight_fn(source_sizes), total_share, max_epochs)
    )
    # Force a sort-merge join: slots grow with the corpus, but Spark estimates them from the few sources.
    slots = _assign_slots(sources, block_words, shard_blocks, seed).hint("merge")
    segments = (
        slots.join(_pack_blocks(sizes, block_words, seed), ["source_key", "block"])
        .withColumn(
            "n_words", F.least("n_words", F.col("slot_words") - F.col("offset"))
        )
        .filter("n_words > 0")
        .select(
            "shard",
            "slot",
            "offset",
            "epoch",
            "doc_id",
            "size",
            "first_word",
            "n_words",
        )
    )
    return Mix(deduplicate_by_id(docs, F.desc("source")), sizes, sources, segments)


def _slice_words(text: Column, segments: Column) -> Column:
    """Add a ``words`` field to each segment with the corresponding words of the text."""

    def attach_words(words: Column) -> Column:
        return F.transform(
            segments,
            lambda seg: seg.withField(
                "words", F.slice(words, seg["first_word"] + 1, seg["n_words"])
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), attach_words)


def _with_word_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count and ``n_wanted``, the target rounded to whole words.

    Uses water-filling: sources reach their cap in order of size / weight. Each candidate number of
    capped sources gives a lower bound on the words per unit weight, and the largest bound is exact.
    """
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    weighted_sources = sources.filter(weight > 0)
    total_words, total_weight = (
        sources.agg(F.sum(size), F.sum(weight)).na.fill(0).first()
    )
    running_totals = add_running_aggregates(
        weighted_sources,
        [],
        [size / weight, "source_key"],
        split=has_large_group(weighted_sources),
        capped_words=total("source_size"),
        capped_weight=total("weight"),
    )
    remaining_words = total_share * total_words - max_epochs * F.col("capped_words")
    lower_bound = F.try_divide(remaining_words, total_weight - F.col("capped_weight"))
    words_per_weight = running_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    target = F.least(size * float(max_epochs), weight * words_per_weight)
    n_wanted = F.least(F.floor(target + 0.5), F.floor(size * float(max_epochs)))
    return sources.withColumns({"target": target, "n_wanted": n_wanted})


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source."""
    with_sort_key = sizes.filter("size > 0").select(
        "source_key", F.xxhash64(F.lit(seed), "doc_id").alias("lot"), "doc_id", "size"
    )
    with_offsets = add_running_aggregates(
        with_sort_key,
        ["source_key"],
        ["lot", "doc_id"],
        split=True,
        start=total("size"),
    )
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return with_offsets.withColumn("block", F.explode(blocks)).select(
        "source_key",
        "block",
        (segment_start - block_start).alias("offset"),
        "doc_id",
        "size",
        (segment_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
    )


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source, epoch, block and word count to every slot of every shard.

    Consecutive shards are grouped into runs, each sampled independently from an equal share of
    every source's quota.
    """
    blocks_per_epoch = f"(source_size + {block_words - 1}) div {block_words}"
    partial_epoch_blocks = (
        f"(n_wanted % source_size + {block_words - 1}) div {block_words}"
    )
    quotas = sources.filter("n_wanted > 0").selectExpr(
        "source_key",
        "source_size",
        "n_wanted",
        f"(n_wanted div source_size) * ({blocks_per_epoch}) + {partial_epoch_blocks} AS quota",
    )
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 1
    n_runs = -(-n_slots // max(SLOTS_PER_TASK, shard_blocks))
    shards_per_run = -(-n_slots // (n_runs * shard_blocks))

    def sample_slots(run: pa.Table) -> pa.Table:
        return _sample_run(run.sort_by("source_key"), shards_per_run, block_words, seed)

    runs = split_quotas(quotas, n_runs).repartition(n_runs, "run").groupBy("run")
    return runs.applyInArrow(
        sample_slots,
        "shard long, slot long, source_key long, epoch long, block long, slot_words long",
    )


def split_quotas(quotas: DataFrame, n_runs: int) -> DataFrame:
    """Split each ``quota`` evenly into one range [``first_draw``, ``end_draw``) per ``run``.

    A source only gets rows for runs that sample from it, so there are never more rows than slots.
    The range boundaries are shifted by the source key to spread small sources across all runs.
    """
    n_parts = f"least(quota, {n_runs})"
    shift = f"pmod(source_key, {n_runs})"
    return (
        quotas.selectExpr("*", f"explode(sequence(1, {n_parts})) AS part")
        .selectExpr(
            *quotas.columns, f"({n_runs} * part - {shift} - 1) div {n_parts} AS run"
        )
        .selectExpr(
            "*",
            f"(quota * run + {shift}) div {n_runs} AS first_draw",
            f"(quota * (run + 1) + {shift}) div {n_runs} AS end_draw",
        )
    )


def _sample_run(run: pa.Table, n_shards: int, block_words: int, seed: int) -> pa.Table:
    run_id = run["run"][0].as_py()
    rng = np.random.default_rng([seed, run_id])
    next_draws = run["first_draw"].to_numpy()
    end_draws = run["end_draw"].to_numpy()
    samples = []
    for shard in range(n_shards):
        remaining = end_draws - next_draws
        counts = sample_capped_multinomial(
            rng, remaining.sum() // (n_shards - shard), remaining
        )
        slots = rng.permutation(counts.sum())
        shards = np.full_like(slots, run_id * n_shards + shard)
        samples.append(
            (
                shards,
                slots,
                lengths_to_segment_ids(counts),
                concat_ranges(next_draws, counts),
            )
        )
        next_draws = next_draws + counts

    shards, slots, source_indexes, draws = map(np.concatenate, zip(*samples))
    source_key, source_size, n_wanted = (
        run[name].to_numpy()[source_indexes]
        for name in ("source_key", "source_size", "n_wanted")
    )
    epochs, epoch_offsets = np.divmod(draws, -(-source_size // block_words))
    epoch_keys = mix64((source_key + epochs).view(np.uint64))
    remaining_words = (
        np.minimum(source_size, n_wanted - epochs * source_size)
        - epoch_offsets * block_words
    )
    return pa.table(
        {
            "shard": shards,
            "slot": slots,
            "source_key": source_key,
            "epoch": epochs,
            "block": permute_indexes(
                epoch_offsets, source_size // block_words, epoch_keys
            ),
            "slot_words": np.minimum(remaining_words, block_words),
        }
    )


def sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``quotas``, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, capacity / capacity.sum()), capacity
        )
    return counts


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, leaving out-of-range ones as is.

    Uses a Feistel network with cycle walking, so no lookup table is needed.
    """
    results = indexes.astype(np.uint64)
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(indexes < sizes)
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - 1
        left = results[pending] >> half_width
        right = results[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            round_hash = mix64(keys[pending] + right * FEISTEL_ROUNDS + round_index)
            left, right = right, left ^ (round_hash & mask)
        results[pending] = left << half_width | right
        pending = pending[results[pending] >= sizes[pending]]
    return results.view(np.int64)
