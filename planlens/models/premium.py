"""Predict a plan's premium from its location, metal level, issuer and cost sharing."""

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions.charges import round_to_cents, clip
from planlens.models.features import (
    COST_FEATURES,
    build_cost_features,
    exact_sum,
    is_held_out,
)
from planlens.operators.keyed import join_null_safe
from planlens.plans.listings import get_latest_county_premiums
from planlens.schemas import PLAN_YEAR_KEY
from planlens.sinks.files import write_parquet
from planlens.sources.tables import join_search_columns
from planlens.storage import measured

EXAMPLE_KEYS = ("year", "fips", "plan_id")
PLAN_ATTRIBUTES = ("metal_level", "plan_type", "issuer_id", "hsa_eligible")
# Low-cardinality categories use feature hashing. Each of the others gets a table of group effects.
HASHED_CATEGORIES = (
    "year",
    "metal_level",
    "plan_type",
    "hsa_eligible",
    "unknown_features",
)
GROUP_CATEGORIES = ("state", "issuer_id", "fips")
N_WEIGHTS = 1024
MAX_FEATURE = 1e6
# Regularisation strength, in pseudo-observations, for shrinking weights and effects towards 0.
SHRINKAGE = 2.0
# Cap the predicted log premium, since a linear model can extrapolate without bound.
MAX_LOG_PREMIUM = 20.0
OUTLIER_FACTOR = 4


def build_premium_examples(
    searches: DataFrame, plans: DataFrame, benefits: DataFrame, deductibles: DataFrame
) -> DataFrame:
    """Return the latest ``premium`` per plan, county and year, with features that don't leak it."""
    premiums = get_latest_county_premiums(
        searches, plans.withColumn("issuer_id", F.col("issuer.id")), *PLAN_ATTRIBUTES
    )
    features = build_cost_features(searches, benefits, deductibles)
    missing_features = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in COST_FEATURES)
    )
    return (
        join_search_columns(premiums, searches, "state")
        .join(features, list(PLAN_YEAR_KEY), "left")
        .withColumn("unknown_features", missing_features)
    )


def train_premium_model(examples: DataFrame, model_dir: str) -> None:
    """Fit the log premium, since price effects are multiplicative, and save the model as Parquet.

    A ridge regression is fitted on the cost features and low-cardinality categories. State, issuer
    and county effects are then fitted in turn as shrunken mean residuals, which scales to any
    cardinality. Outliers, such as annual premiums reported as monthly, are clipped so that they
    don't distort the fit.
    """
    mean_log_premium = examples.agg(exact_sum(F.log("premium")) / F.count("*")).first()[
        0
    ]
    if mean_log_premium is None:
        raise ValueError("There are no priced plans to learn from")
    label = clip(
        F.log("premium"),
        mean_log_premium - log(OUTLIER_FACTOR),
        mean_log_premium + log(OUTLIER_FACTOR),
    )
    weights = _fit_ridge_weights(examples, label - mean_log_premium)
    weights[0] += mean_log_premium
    weights_df = examples.sparkSession.range(1, numPartitions=1).select(
        _weights_to_map(weights)
    )
    write_parquet(weights_df.toDF("weights"), f"{model_dir}/weights")

    df = examples.withColumn("rest", label - _linear_predictor(weights))
    residual = F.col("rest")
    for name in GROUP_CATEGORIES:
        effect = (exact_sum(residual) / (F.count("*") + SHRINKAGE)).alias("effect")
        effects = write_parquet(df.groupBy(name).agg(effect), f"{model_dir}/{name}")
        df = join_null_safe(df, effects, [name])
        df = df.withColumn("rest", residual - F.col("effect")).drop("effect")


def predict_premiums(model_dir: str, examples: DataFrame) -> DataFrame:
    """Return each example's ``premium`` and ``predicted_premium``. Unseen values have no effect."""
    read_parquet = examples.sparkSession.read.parquet
    df = examples
    log_premium = _linear_predictor(
        read_parquet(f"{model_dir}/weights").first().weights
    )
    for name in GROUP_CATEGORIES:
        effects = read_parquet(f"{model_dir}/{name}").toDF(name, f"{name}_effect")
        df = join_null_safe(df, effects, [name], "left")
        log_premium += F.zeroifnull(f"{name}_effect")
    predicted = round_to_cents(
        F.exp(clip(F.col("estimate"), -MAX_LOG_PREMIUM, MAX_LOG_PREMIUM))
    )
    df = df.withColumn("estimate", log_premium)
    return df.select(*EXAMPLE_KEYS, "premium", predicted.alias("predicted_premium"))


def _hashed_features() -> Column:
    """Build a sparse feature vector: an array of ``slot`` (weight index) and ``value`` structs."""
    numeric_features = [
        F.lit(1.0),
        *(clip(F.zeroifnull(name), 0.0, MAX_FEATURE) for name in COST_FEATURES),
    ]
    terms = [(F.lit(slot), value) for slot, value in enumerate(numeric_features)]
    for name in HASHED_CATEGORIES:
        slot = F.pmod(
            F.hash(F.lit(name), name), F.lit(N_WEIGHTS - len(numeric_features))
        ) + len(numeric_features)
        terms.append((slot, F.lit(1.0)))
    return F.array(
        *(F.struct(slot.alias("slot"), value.alias("value")) for slot, value in terms)
    )


def _fit_ridge_weights(examples: DataFrame, label: Column) -> dict[int, float]:
    """Solve the normal equations for the weight of each slot in use (at most ``N_WEIGHTS``)."""
    label_term = F.struct(F.lit(N_WEIGHTS).alias("slot"), label.alias("value"))
    cross_products = (
        examples.select(label_term.alias("outcome"), _hashed_features().alias("terms"))
        .select(
            "terms",
            F.inline(F.array_append("terms", F.col("outcome"))).alias("column", "y"),
        )
        .select("column", "y", F.inline("terms").alias("row", "x"))
        .groupBy("row", "column")
        .agg(exact_sum(F.col("x") * F.col("y")))
        .toArrow()
    )
    rows, columns, products = (column.to_numpy() for column in cross_products.columns)
    augmented_matrix = np.zeros((N_WEIGHTS, N_WEIGHTS + 1))
    augmented_matrix[rows, columns] = products
    active_slots = np.unique(rows)
    gram_matrix = augmented_matrix[
        np.ix_(active_slots, active_slots)
    ] + SHRINKAGE * np.eye(len(active_slots))
    return dict(
        zip(
            active_slots.tolist(),
            np.linalg.solve(gram_matrix, augmented_matrix[active_slots, -1]).tolist(),
        )
    )


def _weights_to_map(weights: dict[int, float]) -> Column:
    return F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))


def _linear_predictor(weights: dict[int, float]) -> Column:
    def add_term(acc: Column, term: Column) -> Column:
        weight = F.try_element_at(_weights_to_map(weights), term["slot"])
        return acc + F.zeroifnull(weight) * term["value"]

    return F.aggregate(_hashed_features(), F.lit(0.0), add_term)


def premium_model(
    searches: DataFrame,
    plans: DataFrame,
    benefits: DataFrame,
    deductibles: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Fit the model on the training plans and return predictions for the held-out plans.

    The model is saved to ``out_dir/premium_model``. To score new plans, pass that directory to
    :func:`predict_premiums` with the output of :func:`build_premium_examples`.
    """
    examples = measured(build_premium_examples(searches, plans, benefits, deductibles))
    if examples.isEmpty():
        return examples.select(
            *EXAMPLE_KEYS, "premium", F.col("premium").alias("predicted_premium")
        )
    model_dir = f"{out_dir}/premium_model"
    train_premium_model(examples.filter(~is_held_out()), model_dir)
    return predict_premiums(model_dir, examples.filter(is_held_out()))
