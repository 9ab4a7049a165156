"""Feature engineering and helpers shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.plans.listings import get_individual_deductibles, aggregate_by_listing
from planlens.schemas import PLAN_YEAR_KEY
from planlens.sources.tables import join_search_columns

COST_FEATURES = ("deductible", "coinsurance", "primary_care_copay", "therapy_copay")
EXACT_DECIMAL_TYPE = "decimal(28,9)"


def is_held_out() -> Column:
    """Flag the test set: about 20% of plans, each held out across all its years and locations."""
    return F.col("plan_id").endswith("0") | F.col("plan_id").endswith("5")


def build_cost_features(
    searches: DataFrame, benefits: DataFrame, deductibles: DataFrame
) -> DataFrame:
    """Return the mean in-network ``COST_FEATURES`` per plan and year, or null where unknown.

    Placeholders such as a copay of -1 or a rate given in percent are excluded. Values are rounded
    to whole dollars and percentages before averaging, so the result is independent of row order.
    """
    copay = F.col("copay")
    rate = F.col("coinsurance_rate")
    benefit_type = F.col("benefit_type")
    cost_sharing = aggregate_by_listing(
        benefits.filter(F.col("covered") & (F.col("network_tier") == codes.IN_NETWORK)),
        F.avg(F.when((rate > 0) & (rate < 1), F.rint(rate * 100))).alias("coinsurance"),
        F.min(F.when((copay > 0) & (benefit_type == codes.PRIMARY_CARE), copay)).alias(
            "primary_care_copay"
        ),
        F.min(
            F.when((copay > 0) & (benefit_type == codes.MENTAL_OUTPATIENT), copay)
        ).alias("therapy_copay"),
    )

    def average_by_plan_year(listings: DataFrame) -> DataFrame:
        means = (
            F.avg(F.rint(name)).alias(name)
            for name in COST_FEATURES
            if name in listings.columns
        )
        return (
            join_search_columns(listings, searches, "year")
            .groupBy(*PLAN_YEAR_KEY)
            .agg(*means)
        )

    valid_deductibles = get_individual_deductibles(deductibles).filter(
        F.col("deductible") >= 0
    )
    return average_by_plan_year(cost_sharing).join(
        average_by_plan_year(valid_deductibles), list(PLAN_YEAR_KEY), "full"
    )


def exact_sum(value: Column) -> Column:
    """Sum as decimals with nine places, which unlike a floating-point sum is order-independent."""
    return F.sum(value.cast(EXACT_DECIMAL_TYPE)).cast("double")
