"""Comparison of one plan with competing plans sold in the same county."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import is_covered_in_network, min_charge
from planlens.operators.keyed import latest_per_key
from planlens.plans.listings import RECENCY_ORDER, aggregate_by_listing
from planlens.sources.tables import join_search_columns
from planlens.storage import measured

COUNTY_YEAR_KEY = ("fips", "year")


def _aggregate_offers(benefits: DataFrame) -> DataFrame:
    """Return each listing's lowest positive ``premium`` and ``charges`` per mental-health type."""
    min_premium = F.min(F.when(F.col("premium") > 0, F.col("premium")))
    min_charges = (
        min_charge(is_covered_in_network(benefit_type))
        for benefit_type in codes.MENTAL_HEALTH_TYPES
    )
    return aggregate_by_listing(
        benefits, min_premium.alias("premium"), F.array(*min_charges).alias("charges")
    )


def compare_plan_with_rivals(
    searches: DataFrame, benefits: DataFrame, plan_id: str
) -> DataFrame:
    """Compare a plan's charge with its rivals' per county, year and mental-health benefit type.

    Rivals are the other plans in the county's latest search that lists the plan. ``n_better``
    counts the rivals that charge less, or have a charge where the plan has none.
    ``n_better_cheaper`` counts those among them that also have a lower premium.
    """
    own_offers = _aggregate_offers(benefits.filter(F.col("plan_id") == plan_id)).drop(
        "plan_id"
    )
    own_county_offers = join_search_columns(
        own_offers, searches, *COUNTY_YEAR_KEY, "requested_at"
    ).dropna(subset="fips")
    latest_own_offers = measured(
        latest_per_key(
            own_county_offers, COUNTY_YEAR_KEY, RECENCY_ORDER
        ).withColumnsRenamed({"premium": "own_premium", "charges": "own_charges"})
    )
    market_offers = _aggregate_offers(
        benefits.join(latest_own_offers.select("search_id"), "search_id", "semi")
    )

    own_charge = F.get("own_charges", "type_no")
    rival_charge = F.when(F.col("plan_id") != plan_id, F.col("charge"))
    is_better = rival_charge.isNotNull() & (
        own_charge.isNull() | (rival_charge < own_charge)
    )
    is_cheaper = F.col("premium") < F.col("own_premium")
    return (
        market_offers.join(latest_own_offers, "search_id")
        .select("*", F.posexplode("charges").alias("type_no", "charge"))
        .groupBy(
            *COUNTY_YEAR_KEY,
            F.get(F.lit(list(codes.MENTAL_HEALTH_TYPES)), "type_no").alias(
                "benefit_type"
            )
        )
        .agg(
            F.min(own_charge).alias("own_charge"),
            F.count(rival_charge).alias("n_rivals"),
            F.min(rival_charge).alias("best_rival_charge"),
            F.count_if(is_better).alias("n_better"),
            F.count_if(is_better & is_cheaper).alias("n_better_cheaper"),
        )
    )
