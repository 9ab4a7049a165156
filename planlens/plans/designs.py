"""Plan similarity. A plan's design is the set of benefit terms in its latest listing of the year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import has_charge
from planlens.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    set_fingerprint,
)
from planlens.operators.keyed import join_null_safe
from planlens.operators.neighbours import find_nearest_sets
from planlens.plans.listings import (
    get_latest_per_plan_year,
    deduplicate_listings,
    aggregate_by_listing,
)
from planlens.schemas import LISTING_KEY, PLAN_YEAR_KEY
from planlens.storage import materialize, measured

TERM_COLUMNS = ("benefit_type", "network_tier", "covered", "copay", "coinsurance_rate")
DESIGN_KEY = ("year", "n_terms", *FINGERPRINT_COLUMNS)


def _fingerprint_terms(searches_df: DataFrame, benefits_df: DataFrame) -> DataFrame:
    """Return one row per plan, year and distinct term fingerprint."""
    latest_df = measured(
        get_latest_per_plan_year(aggregate_by_listing(benefits_df), searches_df)
    )
    return (
        benefits_df.join(latest_df, list(LISTING_KEY))
        .select(*PLAN_YEAR_KEY, *fingerprint(*TERM_COLUMNS))
        .distinct()
    )


def _add_design_group_stats(terms_df: DataFrame) -> DataFrame:
    """Return each plan and year with its design group's size and minimum and maximum plan ID."""
    designs_df = materialize(
        terms_df.groupBy(*PLAN_YEAR_KEY).agg(
            F.count("*").alias("n_terms"), *set_fingerprint()
        )
    )
    group_stats_df = designs_df.groupBy(*DESIGN_KEY).agg(
        F.min("plan_id").alias("group_plan_id"),
        F.max("plan_id").alias("last_plan_id"),
        F.count("*").alias("group_size"),
    )
    return join_null_safe(designs_df, group_stats_df, DESIGN_KEY)


def identical_benefit_designs(
    searches_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Assign each plan to the group of plans with identical benefit terms in the same year."""
    grouped_df = _add_design_group_stats(_fingerprint_terms(searches_df, benefits_df))
    return grouped_df.select(*PLAN_YEAR_KEY, "n_terms", "group_plan_id", "group_size")


def nearest_benefit_design(
    searches_df: DataFrame,
    benefits_df: DataFrame,
    threshold: float = 0.7,
    tolerance: float = 0.0,
) -> DataFrame:
    """Find each plan's most similar other plan in the same year, if any reaches ``threshold``.

    Designs are compared by the Jaccard similarity of their terms. Plans with identical designs are
    matched directly, and designs are deduplicated before the nearest-neighbour search.
    """
    terms_df = materialize(_fingerprint_terms(searches_df, benefits_df))
    plans_df = _add_design_group_stats(terms_df)
    is_representative = F.col("plan_id") == F.col("group_plan_id")

    exact_match_id = F.when(is_representative, F.col("last_plan_id")).otherwise(
        F.col("group_plan_id")
    )
    exact_matches_df = plans_df.filter(F.col("group_size") > 1).select(
        *PLAN_YEAR_KEY,
        exact_match_id.alias("neighbour_id"),
        F.lit(1.0).alias("similarity"),
    )

    members_df = terms_df.join(
        plans_df.filter(is_representative), list(PLAN_YEAR_KEY), "left_semi"
    ).select(
        "year",
        F.col("plan_id").alias("set_id"),
        F.col(FINGERPRINT_COLUMNS[0]).alias("token"),
    )
    nearest_df = find_nearest_sets(members_df, ["year"], threshold, tolerance).toDF(
        *exact_matches_df.columns
    )
    return exact_matches_df.unionByName(
        nearest_df.join(exact_matches_df, list(PLAN_YEAR_KEY), "left_anti")
    )


def standard_design_deviations(
    searches_df: DataFrame, plans_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Return the in-network terms that deviate from each plan's declared standard design.

    Peers are the plans with terms for the same year, design and benefit type. The baseline is the
    term shared by more than half of them; groups without exactly one such term are skipped.
    """
    listings_df = deduplicate_listings(plans_df, "design_type").join(
        aggregate_by_listing(benefits_df), list(LISTING_KEY), "semi"
    )
    is_standard = F.col("design_type").isin(*codes.STANDARD_DESIGNS)
    latest_df = measured(
        get_latest_per_plan_year(listings_df, searches_df).filter(is_standard)
    )

    peer_keys = ("year", "design_type", "benefit_type")
    term_cols = ("covered", "copay", "coinsurance_rate")
    plan_terms_df = measured(
        benefits_df.filter((F.col("network_tier") == codes.IN_NETWORK) & has_charge())
        .dropna(subset=["benefit_type", "covered"])
        .fillna(0.0, subset=["copay", "coinsurance_rate"])
        .join(latest_df, list(LISTING_KEY))
        .select(*peer_keys, "plan_id", *term_cols)
        .distinct()
    )
    peer_counts_df = plan_terms_df.groupBy(*peer_keys).agg(
        F.count_distinct("plan_id").alias("n_peers")
    )
    majority_terms_df = (
        plan_terms_df.groupBy(*peer_keys, F.struct(*term_cols).alias("usual"))
        .agg(F.count("*").alias("n_usual"))
        .join(peer_counts_df, list(peer_keys))
        .filter(2 * F.col("n_usual") > F.col("n_peers"))
        .groupBy(*peer_keys, "n_peers")
        .agg(
            *(F.max(name).alias(name) for name in ("usual", "n_usual")),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == 1)
    )
    majority_cols = ("usual_covered", "usual_copay", "usual_rate")
    return (
        join_null_safe(plan_terms_df, majority_terms_df, peer_keys)
        .filter(F.struct(*term_cols) != F.col("usual"))
        .select(
            *PLAN_YEAR_KEY,
            "benefit_type",
            *term_cols,
            "design_type",
            *(
                F.col("usual")[field].alias(name)
                for field, name in zip(term_cols, majority_cols)
            ),
            "n_usual",
            "n_peers",
        )
    )
