import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from planlens.llm import corpus
from planlens.llm.lsh_forest import LSHForest
from planlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from planlens.llm.shingles import minhash, build_shingle_sets, compute_signatures
from tests.builders import rows_of
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    min_id_per_component,
    random_words,
    words_of,
)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def make_near_duplicate_texts() -> list[str | None]:
    """Build near-duplicate clusters with and without their original, an edit chain, and texts sharing a prefix."""
    rng = random.Random(1)
    included_base = random_words(rng, 150)
    omitted_base = random_words(rng, 200)
    prefix = random_words(rng, 60)
    chain = [random_words(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    word_lists = [
        *(
            apply_random_edits(rng, included_base, rng.randint(1, 5))
            for _ in range(120)
        ),
        *(apply_random_edits(rng, omitted_base, rng.randint(2, 3)) for _ in range(80)),
        *(prefix + random_words(rng, rng.randint(3, 30)) for _ in range(60)),
        *(random_words(rng, rng.randint(1, 50)) for _ in range(30)),
        *[included_base] * 150,
        *chain,
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def brute_force_groups(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    ]
    roots = min_id_per_component(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert rows_of(
        find_near_duplicates(documents(spark, texts), 0.85)
    ) == brute_force_groups(texts, 85)


def test_groups_match_brute_force_with_broadcast_disabled(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    texts = make_near_duplicate_texts()
    assert rows_of(find_near_duplicates(documents(spark, texts))) == brute_force_groups(
        texts, 80
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(n_shingles + 4))

    shared_prefix = make_text("c", 30_000)
    texts = [
        make_text("a", 100),
        make_text("A", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    texts += [f"{shared_prefix} {make_text(ending, 5000)}" for ending in "de"] + [
        None,
        None,
    ]
    docs = documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        row for row in enumerate(texts) if row[0] != 1
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows_of(find_near_duplicates(documents(spark, []))) == []


def test_minhash_estimates_jaccard_similarity():
    words = [f"w{number}" for number in range(1004)]
    shingle_sets = build_shingle_sets(
        [" ".join(words[:n]).encode() for n in (1004, 704)], 5
    )
    first, second = minhash(shingle_sets, 4000)
    assert np.mean(first == second) == pytest.approx(0.7, abs=0.03)


def test_leaf_depth_increases_in_dense_regions():
    forest = LSHForest(min_depth=2, max_depth=6, leaf_size=2)
    assert forest.leaf_depths(np.array([3, 0, 2, 5, 4])).tolist() == [2, 2, 3, 5, 5, 5]


def test_candidate_pairs_grow_linearly_with_cluster_size(spark):
    rng, forest = random.Random(2), LSHForest()
    original = random_words(rng, 300)
    docs = documents(
        spark, [" ".join(apply_random_edits(rng, original, 1)) for _ in range(1500)]
    )
    signatures_df = compute_signatures(
        docs.dropna(subset=["doc_id", "text"]), 5, forest.n_symbols
    )
    assert (
        forest.neighbours(signatures_df, Fraction(4, 5)).count()
        <= 1500 * forest.n_trees
    )
