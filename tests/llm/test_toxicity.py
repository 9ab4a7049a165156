import random

import numpy as np
import pytest

from planlens.llm import toxicity
from planlens.llm.toxicity import WINDOW_CHARS, drop_toxic, fit_toxicity
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_df, random_words, table

# Insults made up for the test.
INSULTS = ["zorblat", "Snurfwit", "пустомох"]
N_TRAINING = 400


def make_texts() -> list[str]:
    """Generate random texts, inserting an insult with varied case and suffix into every fifth."""
    rng, texts = random.Random(6), []
    for doc_id in range(N_TRAINING + 200):
        words = random_words(rng, rng.randint(5, 80))
        if doc_id % 5 == 0:
            insult = rng.choice(INSULTS) + rng.choice(["", "s", "ish!"])
            words.insert(
                rng.randrange(len(words)), rng.choice([insult, insult.upper()])
            )
        texts.append(" ".join(words))
    return texts


def labels(spark):
    label_rows = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(N_TRAINING)]
    return table(
        spark,
        "labels",
        label_rows + [label_rows[0], (1, 1, None), (None, 1, 1), (9999, 1, 1)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(documents(spark, make_texts()), labels(spark))


def score_texts(spark, model, texts: list) -> list[float]:
    docs_df = table(spark, "documents", enumerate(texts))
    return [row[1] for row in rows_of(docs_df.select("doc_id", model.score("text")))]


def test_held_out_texts_are_classified_correctly(spark, model):
    predicted = np.array(score_texts(spark, model, make_texts()[N_TRAINING:])) >= 0.5
    assert np.mean(predicted == (np.arange(200) % 5 == 0)) >= 0.99


def test_detects_insult_at_any_offset_in_long_text(spark, model):
    lengths = [20, *range(WINDOW_CHARS - 12, WINDOW_CHARS + 2), 500_000]
    scores = score_texts(
        spark, model, [f"{'q' * length} zorblat" for length in lengths]
    )
    assert scores == pytest.approx([scores[0]] * len(lengths)) and scores[0] > 0.5


def test_only_toxic_rows_are_dropped(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "you snurfwit"])
    non_toxic_df = docs_df.filter(f"NOT doc_id <=> {len(EDGE_CASE_TEXTS)}")
    assert rows_of(drop_toxic(docs_df, model)) == rows_of(non_toxic_df)


def test_model_is_independent_of_partitioning(spark, model):
    refit_model = fit_toxicity(
        documents(spark, make_texts()).repartition(3), labels(spark).repartition(5)
    )
    assert (refit_model.weights.tolist(), refit_model.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_detects_rare_insults_despite_many_common_ones(spark):
    # Synthetic insults built from random letters.
    common_insults = " ".join(random_words(random.Random(7), 400, "abcdefghijklm"))
    texts = [common_insults] * 40 + ["zorzust"] * 20 + ["quury"] * 100
    label_rows = [(doc_id, None, int(doc_id < 60)) for doc_id in range(len(texts))]
    large_vocab_model = fit_toxicity(
        documents(spark, texts), table(spark, "labels", label_rows)
    )
    rare_score, unseen_score = score_texts(
        spark, large_vocab_model, ["zorzust", "wywyw"]
    )
    assert len(large_vocab_model.grams) > 1000 and rare_score > max(unseen_score, 0.5)


def test_distributed_aggregation_matches_local_aggregation(spark, monkeypatch):
    rows = [(doc_id, doc_id % 3 == 0, list(range(doc_id % 4))) for doc_id in range(30)]
    features_df = make_df(spark, "doc_id long, toxic boolean, grams array<int>", rows)
    ratios = np.array([0.5, -1.0, 2.0])
    weights = np.array([0.3, 0.2, -0.4, 0.1])
    local_aggregator = toxicity._make_aggregator(features_df, ratios)
    monkeypatch.setattr(toxicity, "LOCAL_ENTRIES", 0)
    monkeypatch.setattr(toxicity, "BLOCK_ENTRIES", 10)
    distributed_aggregator = toxicity._make_aggregator(features_df, ratios)
    block_cls = toxicity._FeatureBlock
    for method, *extra_args in [
        (block_cls.misfit,),
        (block_cls.descent,),
        (block_cls.curvature, -weights),
    ]:
        expected = local_aggregator(method, weights, *extra_args)
        assert distributed_aggregator(method, weights, *extra_args) == pytest.approx(
            expected
        )


@pytest.mark.parametrize("known", [[], [(0, 1, 0)], [(0, 1, 0), (1, 1, 0), (2, 1, 1)]])
def test_flags_nothing_as_toxic_with_too_few_labels(spark, known):
    underfit_model = fit_toxicity(
        documents(spark, EDGE_CASE_TEXTS[: len(known)]), table(spark, "labels", known)
    )
    assert all(
        0 < score < 0.5 for score in score_texts(spark, underfit_model, EDGE_CASE_TEXTS)
    )
