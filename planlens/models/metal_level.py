"""Predict missing metal levels from each plan's deductible and cost sharing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.models.features import (
    COST_FEATURES,
    build_cost_features,
    exact_sum,
    is_held_out,
)
from planlens.operators.keyed import latest_per_key
from planlens.schemas import PLAN_YEAR_KEY
from planlens.sources.tables import join_search_columns
from planlens.storage import measured

OUTPUT_COLUMNS = (*PLAN_YEAR_KEY, "metal_level", "predicted_level")
FEATURES = [*COST_FEATURES, "lowest_premium"]
BINS_PER_DOUBLING = 4
# Additive smoothing: add PSEUDO_COUNT per level and bin, assuming TYPICAL_BINS bins per feature.
PSEUDO_COUNT, TYPICAL_BINS = 0.2, 20


def metal_level_model(
    searches: DataFrame, plans: DataFrame, benefits: DataFrame, deductibles: DataFrame
) -> DataFrame:
    """Return a ``predicted_level`` for each plan and year that is unlabelled or held out.

    The model is naive Bayes on log-scale feature bins, with a separate bin for missing values.
    Held-out rows keep their true ``metal_level`` so that accuracy can be evaluated.
    """
    lowest_premium = F.min(F.when(F.col("premium") > 0, F.col("premium")))
    examples = measured(
        join_search_columns(plans.filter(F.isnotnull("plan_id")), searches, "year")
        .groupBy(*PLAN_YEAR_KEY)
        .agg(
            F.min("metal_level").alias("metal_level"),
            lowest_premium.alias("lowest_premium"),
        )
        .join(
            build_cost_features(searches, benefits, deductibles),
            list(PLAN_YEAR_KEY),
            "left",
        )
    )
    if examples.isEmpty():
        return examples.withColumn("predicted_level", F.col("metal_level")).select(
            *OUTPUT_COLUMNS
        )
    is_training = F.isnotnull("metal_level") & ~is_held_out()
    counts = measured(
        _bin_features(examples.filter(is_training))
        .groupBy("metal_level", "clue")
        .count()
    )
    if counts.isEmpty():
        raise ValueError("There are no plans with a metal level to learn from")

    n = F.col("count")
    intercept = F.log(n) - len(FEATURES) * F.log(n / PSEUDO_COUNT + TYPICAL_BINS)
    weight = F.when(F.col("clue") == "any", intercept).otherwise(
        F.log1p(n / PSEUDO_COUNT)
    )
    weights = counts.select(
        "clue", F.col("metal_level").alias(OUTPUT_COLUMNS[-1]), weight.alias("weight")
    )
    scores = (
        _bin_features(examples.filter(~is_training))
        .join(weights, "clue")
        .groupBy(*OUTPUT_COLUMNS)
        .agg(exact_sum(F.col("weight")).alias("log_likelihood"))
    )
    return latest_per_key(
        scores, PLAN_YEAR_KEY, ["log_likelihood", "predicted_level"]
    ).select(*OUTPUT_COLUMNS)


def _bin_features(examples: DataFrame) -> DataFrame:
    """Explode each example into one ``clue`` row per binned feature, plus the intercept ``any``."""
    bins = (
        F.concat_ws(
            ":", F.lit(name), F.floor(F.log2(F.col(name) + 1) * BINS_PER_DOUBLING)
        )
        for name in FEATURES
    )
    feature_bin = F.explode(F.array(F.lit("any"), *bins)).alias("clue")
    return examples.select(*PLAN_YEAR_KEY, "metal_level", feature_bin)
