"""Single-pass approximate aggregates over the benefits table, using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.schemas import PLACE_KEY
from planlens.sources.tables import join_search_columns

# 2**13 HyperLogLog registers give a standard error of about 1.1%.
SKETCH_BITS = 13
# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def approx_distinct_offers(searches_df: DataFrame, benefits_df: DataFrame) -> DataFrame:
    """Estimate the distinct plans and offers (plan-location pairs) that cover each benefit type.

    Returns one row per year, type and state, plus national totals with a null state. The totals
    merge the state-level sketches to avoid a second scan.
    """
    locations_df = searches_df.dropna(subset=PLACE_KEY).withColumn(
        "place", F.xxhash64(*PLACE_KEY)
    )
    covered_df = benefits_df.filter(
        F.col("covered") & F.isnotnull("plan_id") & F.isnotnull("benefit_type")
    )
    state_sketches_df = (
        join_search_columns(covered_df, locations_df, "place", "state", "year")
        .groupBy("year", "benefit_type", "state")
        .agg(
            F.hll_sketch_agg(F.xxhash64("plan_id"), SKETCH_BITS).alias("plans"),
            F.hll_sketch_agg(F.xxhash64("place", "plan_id"), SKETCH_BITS).alias(
                "offers"
            ),
        )
    )
    return (
        state_sketches_df.withColumn("state", F.explode(F.array("state", F.lit(None))))
        .groupBy("year", "benefit_type", "state")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("plans")).alias("n_plans"),
            F.hll_sketch_estimate(F.hll_union_agg("offers")).alias("n_offers"),
        )
    )


def approx_copay_percentiles(benefits_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive copays per covered benefit type and network tier."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("copay", list(percentiles.values()), RANK_ACCURACY)
    return (
        benefits_df.filter(F.col("covered") & (F.col("copay") > 0))
        .groupBy("benefit_type", "network_tier")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("copay").alias("min_copay"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
            F.max("copay").alias("max_copay"),
        )
    )
