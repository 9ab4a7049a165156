import random
import re
from collections import Counter

import numpy as np
import pytest

from planlens.llm import mixing
from tests.builders import rows_of
from tests.llm.builders import split_words, make_df, get_physical_plan, table

# Sorted by code point with nulls last, so the cyclic weights are 3, 1, 2, 3, 1.
SOURCE_SIZES = {"B": 6, "a": 60, "blank": 0, "é": 25, None: 30}


def make_corpus() -> list[tuple]:
    """Build documents with globally unique words, so each output word can be traced to its origin."""
    rng = random.Random(4)
    sources = [source for source, n_docs in SOURCE_SIZES.items() for _ in range(n_docs)]
    sizes = [
        900 if doc_id == 20 else rng.randint(1, 60) for doc_id in range(len(sources))
    ]
    rows = [
        (doc_id, "\n".join(f"{doc_id}/{pos}" for pos in range(size)), "en", source, 0)
        for doc_id, (source, size) in enumerate(zip(sources, sizes))
    ]
    return rows + [(500, None, None, "blank", None), (501, " ", None, "a", 1)]


def redistribute_quotas(sizes: dict, weights: dict, total_words: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total_words - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source
            for source in uncapped
            if uncapped[source] * scale > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= {source: 2 * sizes[source] for source in over_cap}


def run_mix(spark, rows: list[tuple]) -> mixing.Mix:
    dirty_rows = [
        make_corpus()[0],
        (1, None, None, "other"),
        (None, "no id", None, "other"),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "SLOTS_PER_TASK", 100)
        return mixing.mix_sources(
            table(spark, "documents", rows + dirty_rows),
            mixing.cyclic_weights((3, 1, 2)),
            total_share=1.5,
            max_epochs=2,
            block_words=16,
            shard_blocks=20,
        )


@pytest.fixture(scope="module")
def mix(spark) -> mixing.Mix:
    return run_mix(spark, make_corpus())


@pytest.fixture(scope="module")
def account(mix) -> list[tuple]:
    return rows_of(mix.account())


@pytest.fixture(scope="module")
def blocks(mix) -> list[tuple]:
    return rows_of(mix.blocks())


def test_sources_meet_targets_within_max_epochs(account):
    rows = make_corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_quotas(
        sizes, dict(zip(SOURCE_SIZES, (3, 1, 2, 3, 1))), 1.5 * sizes.total()
    )
    for (doc_id, text, _, source, _), actual in zip(rows, account, strict=True):
        size = len(split_words(text))
        assert actual[:4] == (
            doc_id,
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[4] <= 2 * size
        sampled_words[source] += actual[4]
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_and_match_sampled_word_counts(account, blocks):
    word_counts = Counter(word for *_, block in blocks for word in block)
    words_per_doc = Counter(int(word.split("/")[0]) for word in word_counts.elements())
    assert words_per_doc == {row[0]: row[-1] for row in account if row[-1]}
    assert (
        max(word_counts.values()) == 2 and max(len(block[-1]) for block in blocks) == 16
    )
    assert (
        max(Counter(block[2] for block in blocks if len(block[-1]) < 16).values()) <= 2
    )

    shard_sizes = Counter(block[0] for block in blocks)
    assert [block[:2] for block in blocks] == [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]
    assert all(
        len({block[2] for block in blocks if block[0] == shard}) > 1
        for shard in shard_sizes
    )


def test_documents_and_blocks_contain_same_words(mix, blocks):
    docs = mix.documents()
    originals = {row[0]: row[1] for row in make_corpus()}
    rows = rows_of(docs, "doc_id", "text", "n_chars", "size")
    assert docs.dtypes == mix.docs.dtypes
    assert Counter(word for row in rows for word in split_words(row[1])) == Counter(
        word for *_, block in blocks for word in block
    )
    for doc_id, text, n_chars, extra in rows:
        assert text == originals[doc_id] or len(text) < len(originals[doc_id])
        assert (n_chars, extra) == (len(text), "extra")


def test_result_is_independent_of_row_order(spark, account):
    assert rows_of(run_mix(spark, make_corpus()[::-1]).account()) == account


def test_unweighted_sources_are_excluded_and_caps_hold_when_all_are_reached(spark):
    rows = [(1, "a b c", "en", "x"), (2, "d e", "en", None), (3, "f " * 90, "en", "y")]
    weights = mixing.weights_by_source({"x": 1, None: 4})
    mix = mixing.mix_sources(table(spark, "documents", rows), weights)
    assert rows_of(mix.account(), "doc_id", "target", "taken") == [
        (1, 3, 3),
        (2, 2, 2),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = mixing.mix_sources(table(spark, "documents", []), mixing.cyclic_weights([1]))
    assert rows_of(mix.account()) == rows_of(mix.blocks()) == []


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000])
def test_permutations_are_bijective_and_differ_by_key(size):
    indexes = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    keys = (np.full(size + 1, key, np.uint64) for key in (7, 9))
    first, second = (mixing.permute_indexes(indexes, sizes, key) for key in keys)
    assert sorted(first) == list(indexes) and first[-1] == size
    assert size < 16 or list(first) not in (list(second), list(indexes))


def test_capped_multinomial_has_expected_moments_and_respects_caps():
    rng = np.random.default_rng(0)
    caps = np.array([3000, 999, 1])
    counts = np.array(
        [mixing.sample_capped_multinomial(rng, 400, caps) for _ in range(2000)]
    )
    assert (counts.sum(axis=1) == 400).all() and (counts <= caps).all()
    assert counts[:, 0].mean() == pytest.approx(300, rel=0.01)
    assert counts[:, 0].var() == pytest.approx(75, rel=0.15)


@pytest.mark.parametrize("n_runs", [1, 7, 10**9])
def test_split_quotas_covers_every_draw_without_empty_ranges(spark, n_runs):
    quotas = {-(2**63): 1, -3: 2, 0: 6, 5: 7, 6: 8, 2**63 - 1: 100}
    splits_df = mixing.split_quotas(
        make_df(spark, "source_key long, quota long", quotas.items()), n_runs
    )
    actual = rows_of(splits_df, "source_key", "run", "first_draw", "end_draw")
    assert all(0 <= run < n_runs and first < end for _, run, first, end in actual)
    draws = sorted(
        (key, draw) for key, _, first, end in actual for draw in range(first, end)
    )
    assert draws == [
        (key, draw) for key, quota in quotas.items() for draw in range(quota)
    ]


def test_slots_are_never_broadcast(spark):
    mix = mixing.mix_sources(
        table(spark, "documents", make_corpus()), mixing.weights_by_source({"a": 1})
    )
    joins = re.findall(
        r"(\w+Join) \[source_key#\w+, block#", get_physical_plan(mix.pieces)
    )
    assert joins == ["SortMergeJoin"]
