"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Based on Wang and Manning, "Baselines and Bigrams" (ACL 2012). Features are binary indicators of
n-gram presence, so an insult has the same weight in a long text as in a short one. N-grams don't
cross word boundaries but may include the surrounding spaces; case and ASCII punctuation are
ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.llm.arrays import (
    MIX_MULTIPLIERS,
    Int64HashTable,
    distinct,
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_length_encode,
    to_list_array,
)
from planlens.llm.corpus import deduplicate_by_id, configure_python_tasks
from planlens.llm.words import iter_text_chunks
from planlens.storage import measured

SPACE_BYTE = ord(" ")
PUNCTUATION_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalnum() else SPACE_BYTE for c in range(256)
)
NGRAM_LENGTHS = range(4, 11, 2)
WINDOW_CHARS = 1 << 15
COUNT_CHUNK_BYTES = 1 << 20
# Chi-squared critical value for a false positive rate of about 1 in 2,000 n-grams.
MIN_G_STATISTIC = 12.0
L2_PENALTY = 1.0
NEWTON_STEPS = 25
CONJUGATE_GRADIENT_STEPS = 12
# Counted in (example, feature) pairs. Training runs on the driver up to LOCAL_ENTRIES; larger
# inputs are distributed in blocks of about BLOCK_ENTRIES.
LOCAL_ENTRIES = 1 << 23
BLOCK_ENTRIES = 1 << 20


def _to_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalised texts and each text's start offset."""
    decoded = (
        text.translate(PUNCTUATION_TO_SPACE).decode(errors="replace") for text in texts
    )
    padded = [f" {text.lower()} " for text in decoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in padded])


def _iter_ngram_hashes(
    code_points: np.ndarray,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (window start, n, n-gram hashes) for each window and n-gram length."""
    for start in range(0, len(code_points), WINDOW_CHARS):
        window = code_points[start : start + WINDOW_CHARS + NGRAM_LENGTHS[-1]].astype(
            np.uint64
        )
        hashes = bigram_hashes = window[:-1] * MIX_MULTIPLIERS[0] + window[1:]
        for length in NGRAM_LENGTHS:
            hashes = hashes[:-2] * MIX_MULTIPLIERS[1]
            hashes += bigram_hashes[length - 2 :]
            yield start, length, hashes[:WINDOW_CHARS]


def _distinct_ngrams(text: bytes) -> np.ndarray:
    """Return the distinct n-gram hashes of one text."""
    code_points, _ = _to_code_points([text])
    space_counts = np.cumsum(code_points == SPACE_BYTE, dtype=np.int32)
    ngrams = []
    for start, length, hashes in _iter_ngram_hashes(code_points):
        first_word, last_word = (
            space_counts[offset : offset + len(hashes)]
            for offset in (start, start + length - 2)
        )
        ngrams.append(hashes[first_word == last_word])
    return distinct(np.concatenate(ngrams))


def _find_ngram_occurrences(
    texts: list[bytes], vocabulary: Int64HashTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs of all matches, sorted by text."""
    code_points, text_offsets = _to_code_points(texts)
    pairs = []
    for start, _, hashes in _iter_ngram_hashes(code_points):
        ngram_indices = vocabulary.find(hashes)
        hits = np.flatnonzero(ngram_indices >= 0)
        pairs.append(
            (np.searchsorted(text_offsets, start + hits, "right") - 1) << 32
            | ngram_indices[hits]
        )
    return np.divmod(distinct(np.concatenate(pairs)), 1 << 32)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, their weights premultiplied by the ratios, and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        configure_python_tasks()

        def toxicity(texts: pa.Array) -> pa.Array:
            vocabulary = Int64HashTable(self.grams, slots_per_key=16)
            scores = []
            for chunk in iter_text_chunks(texts):
                text_indices, ngram_indices = _find_ngram_occurrences(chunk, vocabulary)
                margins = (
                    np.bincount(text_indices, self.weights[ngram_indices], len(chunk))
                    + self.bias
                )
                scores.append(_sigmoid(margins))
            return pa.chunked_array(scores, pa.float64()).combine_chunks()

        return F.arrow_udf(toxicity, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on the texts in ``docs``, joined by ``doc_id`` to ``labels`` with ``toxic`` 0 or 1.

    At most ``max_examples`` labels are used, sampled by hash. Spark counts all their n-grams, and
    those that pass the G-test become features. Other label values and null ids are ignored. An id
    with conflicting labels is treated as toxic, and duplicate ids keep the longest text. If either
    class is missing, all texts get the same score, which is below 0.5 unless only toxic examples
    are present.
    """
    configure_python_tasks()
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = deduplicate_by_id(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    examples = measured(
        labelled.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        prior = np.log((n_toxic + 0.5) / (n_clean + 1))
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)

    selected = _select_ngrams(examples, n_toxic, n_clean)
    ngrams = selected["gram"].to_numpy()
    ratios = selected["ratio"].to_numpy()
    aggregate = _make_aggregator(measured(_extract_features(examples, ngrams)), ratios)
    weights, bias = _fit_logistic_regression(aggregate, len(ngrams))
    return ToxicityModel(ngrams, weights * ratios, bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and return those below ``threshold``, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            texts = batch["text"].filter(batch["toxic"].to_numpy(False) == is_toxic)
            for chunk in iter_text_chunks(texts, COUNT_CHUNK_BYTES):
                ngrams, counts = run_length_encode(
                    np.sort(np.concatenate([_distinct_ngrams(text) for text in chunk]))
                )
                yield pa.record_batch(
                    {
                        "gram": ngrams.view(np.int64),
                        "toxic": counts * is_toxic,
                        "clean": counts * (not is_toxic),
                    }
                )


def _select_ngrams(examples: DataFrame, n_toxic: int, n_clean: int) -> pa.Table:
    """Select the n-grams that the G-test associates with the label, with their log-count ratios."""
    counts = (
        examples.mapInArrow(_count_ngrams, "gram long, toxic long, clean long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(hits: Column, n: int) -> Column:
        return sum(F.zeroifnull(count * F.log(count / n)) for count in (hits, n - hits))

    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood - log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    return (
        counts.select("gram", g_statistic.alias("evidence"), ratio.alias("ratio"))
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .toArrow()
        .sort_by([("evidence", "descending"), ("gram", "ascending")])
    )


def _extract_features(examples: DataFrame, ngrams: np.ndarray) -> DataFrame:
    """Encode each example as the indices into ``ngrams`` of the n-grams it contains."""

    def encode_texts(texts: pa.Array) -> pa.Array:
        vocabulary = Int64HashTable(ngrams, slots_per_key=16)
        arrays = []
        for chunk in iter_text_chunks(texts):
            text_indices, ngram_indices = _find_ngram_occurrences(chunk, vocabulary)
            arrays.append(
                to_list_array(
                    ngram_indices.astype(np.int32),
                    np.bincount(text_indices, minlength=len(chunk)),
                )
            )
        return pa.concat_arrays(arrays)

    feature_indices = F.arrow_udf(encode_texts, "array<int>")("text")
    return examples.select("doc_id", "toxic", feature_indices.alias("grams"))


class _FeatureBlock:
    """Scaled sparse features for a block of examples, with partial sums for Newton's method.

    ``misfit`` computes the log loss, ``descent`` its negative gradient and ``curvature`` the
    Hessian-vector product.
    """

    def __init__(self, features: pa.Table, ratios: np.ndarray):
        self.grams, lengths = from_list_array(features["grams"])
        self.rows, self.values = lengths_to_segment_ids(lengths), ratios[self.grams]
        self.toxic = features["toxic"].to_numpy()
        self.n_features = len(ratios)

    def _margins(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.rows, self.values * weights[self.grams], len(self.toxic)
        )
        return sums + weights[-1]

    def _per_weight(self, errors: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.grams, self.values * errors[self.rows], self.n_features)
        return np.append(sums, errors.sum())

    def misfit(self, weights: np.ndarray) -> np.ndarray:
        signed_margins = np.where(self.toxic, -1, 1) * self._margins(weights)
        return np.logaddexp(0, signed_margins).sum(keepdims=True)

    def descent(self, weights: np.ndarray) -> np.ndarray:
        return self._per_weight(self.toxic - _sigmoid(self._margins(weights)))

    def curvature(self, weights: np.ndarray, direction: np.ndarray) -> np.ndarray:
        probabilities = _sigmoid(self._margins(weights))
        return self._per_weight(
            probabilities * (1 - probabilities) * self._margins(direction)
        )


def _make_aggregator(
    features: DataFrame, ratios: np.ndarray
) -> Callable[..., np.ndarray]:
    """Return a function that sums a :class:`_FeatureBlock` method over all examples.

    The summation order is deterministic. Small feature sets are collected to the driver once;
    larger ones stay distributed, and each call runs a Spark job.
    """
    n_entries = features.agg(F.sum(F.size("grams"))).first()[0]
    if n_entries <= LOCAL_ENTRIES:
        local_block = _FeatureBlock(features.toArrow().sort_by("doc_id"), ratios)
        return lambda method, *args: method(local_block, *args)

    block_id = F.pmod(
        F.xxhash64("doc_id"), F.lit(n_entries // BLOCK_ENTRIES + 1)
    ).alias("block")
    block_examples = F.sort_array(F.collect_list(F.struct("doc_id", "toxic", "grams")))
    blocks = measured(features.groupBy(block_id).agg(block_examples.alias("members")))

    def aggregate(method: Callable[..., np.ndarray], *args: np.ndarray) -> np.ndarray:
        def evaluate_blocks(batch: pa.Array) -> pa.Array:
            feature_blocks = (
                _FeatureBlock(pa.Table.from_struct_array(rows.values), ratios)
                for rows in batch
            )
            return pa.array(
                [method(block, *args) for block in feature_blocks],
                pa.list_(pa.float64()),
            )

        partial_sum = F.arrow_udf(evaluate_blocks, "array<double>")("members").alias(
            "terms"
        )
        partials = blocks.select("block", partial_sum).toArrow().sort_by("block")
        return sum(partial.values.to_numpy() for partial in partials["terms"])

    return aggregate


def _fit_logistic_regression(
    total: Callable[..., np.ndarray], n_features: int
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights for the scaled features, and a bias, using Newton's method."""
    penalties = np.append(np.full(n_features, L2_PENALTY), 0)

    def loss(weights: np.ndarray) -> float:
        return total(_FeatureBlock.misfit, weights)[0] + penalties @ weights**2 / 2

    weights = np.zeros(n_features + 1)
    for _ in range(NEWTON_STEPS):
        step = _conjugate_gradient(
            lambda direction: total(_FeatureBlock.curvature, weights, direction)
            + penalties * direction,
            total(_FeatureBlock.descent, weights) - penalties * weights,
        )
        while loss(weights + step) > loss(weights) + 1e-9:
            step /= 2
        weights += step
    return weights[:-1], weights[-1]


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system by the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        if (squared_norm := residual @ residual) < 1e-10:
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution
