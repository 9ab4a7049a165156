import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from planlens.llm.cross_entropy import cross_entropy_difference
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, table, words_of


def generate_topic_texts(seed: int, first_word: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{number}" for number in range(first_word, first_word + 200)]
    weights = [1 / rank for rank in range(1, 201)]
    lengths = (rng.randint(20, 90) for _ in range(n_texts))
    return [" ".join(rng.choices(words, weights, k=length)) for length in lengths]


def brute_force_scores(
    rows: list[tuple], target: list, background: list
) -> list[tuple]:
    word_counts = Counter(word for text in target for word in words_of(text))
    vocab = {word for word, n in word_counts.items() if n >= 2}

    def extract_bigrams(texts: list) -> list[tuple]:
        tokens = (
            [word if word in vocab else " " for word in words_of(text)]
            for text in texts
        )
        return [pair for words in tokens for pair in pairwise(["", *words, ""])]

    def fit_bigram_model(texts: list):
        bigram_counts = Counter(extract_bigrams(texts))
        unigram_counts = Counter(first for first, _ in bigram_counts.elements())
        n_successors = Counter(first for first, _ in bigram_counts)

        def probability(first: str, second: str) -> float:
            unigram = (unigram_counts[second] + 1) / (
                unigram_counts.total() + len(vocab) + 2
            )
            if not unigram_counts[first]:
                return unigram
            return (
                max(bigram_counts[first, second] - 1, 0) + n_successors[first] * unigram
            ) / unigram_counts[first]

        assert sum(
            probability("w0", word) for word in (*vocab, "", " ")
        ) == pytest.approx(1)
        return probability

    models = (fit_bigram_model(target), fit_bigram_model(background))
    expected = []
    for doc_id in sorted({doc_id for doc_id, _ in rows} - {None}):
        bigrams = extract_bigrams([text for row_id, text in rows if row_id == doc_id])
        target_ce, background_ce = (
            -sum(math.log2(p(*pair)) for pair in bigrams) / len(bigrams) for p in models
        )
        expected.append(
            (doc_id, len(bigrams), target_ce, background_ce, target_ce - background_ce)
        )
    return [pytest.approx(row, abs=1e-5) for row in expected]


@pytest.mark.parametrize("min_share", [1e-6, 0.002])
def test_scores_match_brute_force(spark, min_share):
    target = generate_topic_texts(1, 0, 60) + [None]
    texts = [
        *generate_topic_texts(2, 0, 30),
        *generate_topic_texts(3, 100, 60),
        *EDGE_CASE_TEXTS,
        "W0 w1 " * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, "w5"), (None, "w0 w1")]
    docs = table(spark, "documents", rows)
    scores_df = cross_entropy_difference(
        docs, table(spark, "documents", enumerate(target)), min_share=min_share
    )
    actual = rows_of(scores_df)
    assert actual == brute_force_scores(rows, target, [text for _, text in rows])
    assert (
        max(row[-1] for row in actual[:30]) < sum(row[-1] for row in actual[30:90]) / 60
    )


def test_word_seen_twice_is_in_vocabulary_regardless_of_min_share(spark):
    target = [*generate_topic_texts(1, 0, 20), "rare pair", "rare pair"]
    background = generate_topic_texts(3, 100, 20)
    rows = [(0, "rare pair"), (1, "never seen"), (2, "w0 rare w150 pair never")]
    contents = rows, enumerate(target), enumerate(background)
    corpora = [table(spark, "documents", content) for content in contents]
    actual = rows_of(cross_entropy_difference(*corpora, min_share=1.0))
    assert actual == brute_force_scores(rows, target, background)
    assert actual[0][-1] < actual[1][-1]
    assert actual == rows_of(cross_entropy_difference(*corpora))


def test_empty_corpora_give_uniform_models_and_empty_input_gives_no_scores(spark):
    empty_df = table(spark, "documents", [])
    docs = table(spark, "documents", [(-3, "a b")])
    assert rows_of(cross_entropy_difference(docs, empty_df, empty_df)) == [
        (-3, 3, 1.0, 1.0, 0.0)
    ]
    assert rows_of(cross_entropy_difference(empty_df, docs)) == []
