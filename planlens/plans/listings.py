"""Listing-level transformations shared by most analyses. A listing is one plan in one search.

Grouping by search and plan together avoids skew from both nationwide plans and very large searches.
Analyses therefore aggregate benefit rows to one row per listing before joining to other tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import is_covered_in_network, min_charge
from planlens.operators.keyed import latest_per_key
from planlens.schemas import LISTING_KEY, PLAN_YEAR_KEY
from planlens.sources.tables import join_search_columns

RECENCY_ORDER = ("requested_at", "search_id")


def aggregate_by_listing(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate stored rows by listing, dropping rows with a null plan id."""
    with_plan_id = df.filter(F.col("plan_id").isNotNull())
    if not aggregates:
        return with_plan_id.select(*LISTING_KEY).distinct()
    return with_plan_id.groupBy(*LISTING_KEY).agg(*aggregates)


def deduplicate_listings(plans: DataFrame, *columns: str) -> DataFrame:
    """Return one row per listing, keeping the first occurrence of a plan within each search."""
    return aggregate_by_listing(
        plans, *(F.min_by(name, "plan_pos").alias(name) for name in columns)
    )


def get_priced_listings(plans: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated listings with a positive ``premium``."""
    return deduplicate_listings(plans, "premium", *columns).filter(F.col("premium") > 0)


def get_latest_per_plan_year(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the row from the latest search per plan and year. Expects one row per listing."""
    with_search_time = join_search_columns(listings, searches, "year", "requested_at")
    return latest_per_key(with_search_time, PLAN_YEAR_KEY, RECENCY_ORDER).drop(
        "requested_at"
    )


def get_latest_county_premiums(
    searches: DataFrame,
    plans: DataFrame,
    *columns: str,
    county: tuple[str, ...] = ("fips",)
) -> DataFrame:
    """Return the latest priced listing per plan, year and non-null county, with ``columns``."""
    listings = join_search_columns(
        get_priced_listings(plans, *columns), searches, *county, "year", "requested_at"
    )
    return latest_per_key(
        listings.dropna(subset=county), (*PLAN_YEAR_KEY, *county), RECENCY_ORDER
    ).drop("requested_at")


def get_visit_charges(benefits: DataFrame) -> DataFrame:
    """Return the lowest in-network therapy ``visit_charge`` for each listing that has one."""
    is_covered_therapy = is_covered_in_network(codes.MENTAL_OUTPATIENT)
    charges = aggregate_by_listing(
        benefits.filter(is_covered_therapy),
        min_charge(is_covered_therapy).alias("visit_charge"),
    )
    return charges.dropna(subset="visit_charge")


def get_individual_deductibles(deductibles: DataFrame) -> DataFrame:
    """Return the highest individual in-network medical ``deductible`` per listing that has one."""
    individual_deductibles = deductibles.filter(
        (F.col("network_tier") == codes.IN_NETWORK)
        & (F.col("family_cost") == "Individual")
        & F.col("deductible_type").isin("Medical", "Combined")
        & F.col("deductible_amount").isNotNull()
    )
    return aggregate_by_listing(
        individual_deductibles, F.max("deductible_amount").alias("deductible")
    )
