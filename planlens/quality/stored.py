"""Consistency checks within and across the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions import cost_text
from planlens.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    multiset_fingerprint,
)
from planlens.operators.keyed import top_n_per_key, join_null_safe
from planlens.operators.quantiles import aggregate_with_quantiles
from planlens.plans.listings import deduplicate_listings, aggregate_by_listing
from planlens.schemas import LISTING_KEY, PLAN_YEAR_KEY
from planlens.sources.tables import join_search_columns
from planlens.storage import materialize, measured

BENEFIT_KEY = ["year", "plan_id", "benefit_type", "network_tier"]
TERM_COLUMNS = ("covered", "copay", "coinsurance_rate")
COST_TEXT_TOLERANCE = 0.001


def reconcile_stored_tables(
    plans: DataFrame, benefits: DataFrame, deductibles: DataFrame
) -> DataFrame:
    """Count, per search, duplicate rows and plans present in one table but missing from another."""

    def count_duplicates(df: DataFrame, output_col: str) -> DataFrame:
        row_fingerprint = fingerprint(
            *(column for column in df.columns if column != "search_id")
        )
        duplicates = (
            df.groupBy("search_id", *row_fingerprint).count().filter(F.col("count") > 1)
        )
        return duplicates.groupBy("search_id").agg(
            F.sum(F.col("count") - 1).alias(output_col)
        )

    tables = {"plans": plans, "benefits": benefits, "deductibles": deductibles}
    tagged_keys = (
        df.select(*LISTING_KEY, F.lit(name).alias("table"))
        for name, df in tables.items()
    )
    has_plan_id = F.col("plan_id").isNotNull()
    is_listed = has_plan_id & F.col("in_plans")
    return (
        reduce(DataFrame.unionByName, tagged_keys)
        .groupBy(*LISTING_KEY)
        .agg(
            *(F.bool_or(F.col("table") == name).alias(f"in_{name}") for name in tables)
        )
        .groupBy("search_id")
        .agg(
            F.count_if(is_listed).alias("n_plans"),
            F.count_if(is_listed & ~F.col("in_benefits")).alias("n_without_benefits"),
            F.count_if(is_listed & ~F.col("in_deductibles")).alias(
                "n_without_deductibles"
            ),
            F.count_if(has_plan_id & ~F.col("in_plans")).alias("n_orphan_plans"),
        )
        .join(count_duplicates(benefits, "n_extra_benefit_rows"), "search_id", "left")
        .join(
            count_duplicates(deductibles, "n_extra_deductible_rows"),
            "search_id",
            "left",
        )
        .fillna(0)
    )


def cost_sharing_conflicts(searches: DataFrame, benefits: DataFrame) -> DataFrame:
    """Find benefits for which a plan has more than one set of terms within a plan year.

    ``within_search`` distinguishes a conflict within a single search from a change over time, and
    ``second_seen`` is when the second variant first appeared.
    """
    has_conflict = F.greatest(*map(_has_multiple_values, TERM_COLUMNS)).alias("varies")
    listing_terms = materialize(_deduplicate_listing_terms(searches, benefits))
    conflict_keys = measured(
        listing_terms.groupBy(*BENEFIT_KEY).agg(has_conflict).filter("varies")
    )
    conflicting_terms = listing_terms.join(conflict_keys, BENEFIT_KEY, "left_semi")

    variants = conflicting_terms.groupBy(*BENEFIT_KEY, *TERM_COLUMNS).agg(
        F.min("first_seen").alias("seen")
    )
    variant_counts = variants.groupBy(*BENEFIT_KEY).agg(
        F.count("*").alias("n_variants")
    )
    second_variants = top_n_per_key(variants, BENEFIT_KEY, ["seen"], 2, "nth").filter(
        F.col("nth") == 2
    )
    search_stats = (
        conflicting_terms.groupBy(*BENEFIT_KEY, "search_id", "n_alike")
        .agg(has_conflict)
        .groupBy(*BENEFIT_KEY)
        .agg(
            F.sum("n_alike").alias("n_searches"),
            F.bool_or("varies").alias("within_search"),
        )
    )
    second_seen = F.col("seen").alias("second_seen")
    return (
        second_variants.join(variant_counts, BENEFIT_KEY)
        .join(search_stats, BENEFIT_KEY)
        .select(*BENEFIT_KEY, "n_variants", "n_searches", "within_search", second_seen)
    )


def _deduplicate_listing_terms(searches: DataFrame, benefits: DataFrame) -> DataFrame:
    """Keep the rows of one representative listing per plan, year and identical set of terms.

    Most searches return the same terms for a plan, so few rows are left to compare. ``n_alike``
    counts the listings in each group, and ``first_seen`` is the time of their earliest search.
    """
    compared_columns = ("benefit_type", "network_tier", *TERM_COLUMNS)
    terms = benefits.select(*LISTING_KEY, *compared_columns).dropna(
        subset=["benefit_type", "network_tier"]
    )
    listing_fingerprints = aggregate_by_listing(
        terms.select(*LISTING_KEY, *fingerprint(*compared_columns)),
        *multiset_fingerprint(),
    )
    representative_listings = (
        join_search_columns(listing_fingerprints, searches, "year", "requested_at")
        .groupBy(*PLAN_YEAR_KEY, *FINGERPRINT_COLUMNS)
        .agg(
            F.min("search_id").alias("search_id"),
            F.min("requested_at").alias("first_seen"),
            F.count("*").alias("n_alike"),
        )
    )
    return terms.join(
        measured(representative_listings.drop(*FINGERPRINT_COLUMNS)), list(LISTING_KEY)
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple values, including null, without a distinct count."""
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(column) != F.max(column))
    )


def premium_outliers(
    searches: DataFrame, plans: DataFrame, factor: float = 3
) -> DataFrame:
    """Find listings priced more than ``factor`` times above or below their peer group's median.

    Peers are listings with the same state, year and metal level. Typical outliers are zero premiums
    and annual amounts reported as monthly.
    """
    peer_key = ("state", "year", "metal_level")
    priced_listings = deduplicate_listings(plans, "premium", "metal_level").dropna(
        subset="premium"
    )
    listings = materialize(
        join_search_columns(priced_listings, searches, "state", "year")
    )
    peer_medians = aggregate_with_quantiles(
        listings,
        peer_key,
        "premium",
        {"peer_median": 0.5},
        [F.count("*").alias("n_peers")],
    )
    premium = F.col("premium")
    median = F.col("peer_median")
    direction = F.when(premium > factor * median, "high").when(
        premium < median / factor, "low"
    )
    return (
        join_null_safe(listings, measured(peer_medians), peer_key)
        .select(
            *LISTING_KEY,
            "premium",
            "peer_median",
            "n_peers",
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def parse_cost_text(benefits: DataFrame) -> DataFrame:
    """Parse the copay and rate from each display string and flag mismatches with stored values.

    Display strings repeat heavily, so rows are aggregated first to parse each combination once.
    """
    text = F.col("display_string")
    parsed = (
        benefits.filter(text.isNotNull())
        .groupBy("display_string", "copay", "coinsurance_rate")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "text_copay": cost_text.extract_dollar_amount(text),
                "text_rate": cost_text.extract_percent_rate(text),
            }
        )
    )
    max_abs_diff = F.greatest(
        F.abs(F.col("text_copay") - F.zeroifnull("copay")),
        F.abs(F.col("text_rate") - F.zeroifnull("coinsurance_rate")),
    )
    return parsed.select(
        "display_string",
        "copay",
        "coinsurance_rate",
        "text_copay",
        "text_rate",
        cost_text.is_after_deductible(text).alias("after_deductible"),
        (F.zeroifnull(max_abs_diff) > COST_TEXT_TOLERANCE).alias("mismatch"),
        "n_rows",
    )
