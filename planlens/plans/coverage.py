"""Mental-health coverage analyses. A plan has full coverage if it covers all four benefit types."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import (
    TYPE_BITS,
    round_to_cents,
    covered_type_bit,
    covers_all_types,
    is_mental_health,
    min_cost_sharing_aggs,
)
from planlens.functions.json_text import string_value
from planlens.operators.keyed import top_n_per_key
from planlens.operators.ordered import add_lower_value_count, has_large_group
from planlens.plans.listings import (
    deduplicate_listings,
    aggregate_by_listing,
    get_priced_listings,
)
from planlens.schemas import (
    VARIANT,
    BOOLEAN,
    LISTING_KEY,
    DOUBLE,
    PLAN_YEAR_KEY,
    TEXT,
    struct_of,
    array_of_structs,
)
from planlens.sources.flatten import explode_plans
from planlens.sources.pages import decode_pages
from planlens.sources.tables import join_search_columns

REPORT_FIELDS = struct_of(
    id=VARIANT,
    benefits=array_of_structs(
        type=TEXT,
        covered=BOOLEAN,
        cost_sharings=array_of_structs(
            network_tier=TEXT, copay_amount=DOUBLE, coinsurance_rate=DOUBLE
        ),
    ),
)

# The bit each dimension sets in a subtotal's level (its grouping ID) when it is rolled up.
ROLLUP_LEVELS = {"state": 4, "metal_level": 2, "plan_type": 1}


def _covered_types_bitmask() -> Column:
    return F.bit_or(covered_type_bit()).alias("type_bits")


def _full_coverage_share() -> Column:
    return F.col("n_full") / F.col("n_plans")


def listing_coverage(benefits_df: DataFrame) -> DataFrame:
    """Return a ``full`` coverage flag for each listing that has benefit rows."""
    return aggregate_by_listing(
        benefits_df, covers_all_types(F.bit_or(covered_type_bit())).alias("full")
    )


def mental_health_summary(plans_df: DataFrame, benefits_df: DataFrame) -> DataFrame:
    """Return each listing's number of covered mental-health types and the range of their charges."""
    coverage_df = aggregate_by_listing(
        benefits_df.filter(is_mental_health() & F.col("covered")),
        F.bit_count(F.bit_or(covered_type_bit())).cast("long").alias("n_covered_types"),
        F.min("copay").alias("min_copay"),
        F.max("copay").alias("max_copay"),
        F.min("coinsurance_rate").alias("min_coinsurance"),
        F.max("coinsurance_rate").alias("max_coinsurance"),
    )
    summary_df = deduplicate_listings(plans_df, "premium").join(
        coverage_df, list(LISTING_KEY), "left"
    )
    return summary_df.fillna(0, subset="n_covered_types")


def mental_health_report(searches_df: DataFrame, raw_pages_df: DataFrame) -> DataFrame:
    """Return the share of plans with coverage and their mean cost per state, year and benefit type.

    Each plan counts once, with its lowest in-network copay and rate. The page-level aggregates are
    idempotent, so pages need no deduplication and response bodies are never shuffled.
    """
    covered_cost_sharings = F.when(
        is_mental_health() & F.col("covered"), F.col("sharings")
    )
    benefits_df = (
        explode_plans(decode_pages(raw_pages_df, REPORT_FIELDS))
        .select("search_id", string_value(F.col("id")).alias("plan_id"), "benefits")
        .select(
            *LISTING_KEY,
            F.inline_outer("benefits").alias("benefit_type", "covered", "sharings"),
        )
        .select(
            "*",
            F.inline_outer(covered_cost_sharings).alias(
                "network_tier", "copay", "coinsurance_rate"
            ),
        )
    )
    cost_aggs = min_cost_sharing_aggs()
    listings_df = aggregate_by_listing(
        benefits_df,
        _covered_types_bitmask(),
        *(agg.alias(name) for name, agg in cost_aggs.items()),
    )
    plans_df = (
        join_search_columns(listings_df, searches_df, "state", "year")
        .groupBy("state", *PLAN_YEAR_KEY)
        .agg(
            F.bit_or("type_bits").alias("type_bits"),
            *(F.min(name).alias(name) for name in cost_aggs),
        )
    )

    def build_report_row(benefit_type: str) -> Column:
        prefix = codes.MENTAL_HEALTH_COLUMNS[benefit_type]
        n_covering = F.count_if(
            F.col("type_bits").bitwiseAND(TYPE_BITS[benefit_type]) > 0
        )
        return F.struct(
            F.lit(benefit_type).alias("benefit_type"),
            F.count("*").alias("n_plans"),
            n_covering.alias("n_covering"),
            (n_covering / F.count("*")).alias("covered_share"),
            F.avg(f"{prefix}_copay").alias("avg_copay"),
            F.avg(f"{prefix}_rate").alias("avg_coinsurance"),
        )

    report_rows = F.array(*map(build_report_row, codes.MENTAL_HEALTH_TYPES)).alias(
        "lines"
    )
    return (
        plans_df.groupBy("state", "year")
        .agg(report_rows)
        .select("state", "year", F.inline("lines"))
    )


def county_coverage_gaps(searches_df: DataFrame, benefits_df: DataFrame) -> DataFrame:
    """Return the count and lowest premium of full-coverage plans per county and year.

    ``is_gap`` is true where there are no such plans.
    """
    valid_premium = F.when(F.col("premium") > 0, F.col("premium"))
    listings_df = aggregate_by_listing(
        benefits_df, _covered_types_bitmask(), F.min(valid_premium).alias("premium")
    )
    has_full_coverage = covers_all_types("type_bits")
    return (
        join_search_columns(listings_df, searches_df, "fips", "year")
        .groupBy("fips", *PLAN_YEAR_KEY)
        .agg(
            F.bit_or("type_bits").alias("type_bits"), F.min("premium").alias("premium")
        )
        .groupBy("fips", "year")
        .agg(
            F.count("*").alias("n_plans"),
            F.count_if(has_full_coverage).alias("n_full"),
            F.bit_count(F.bit_or("type_bits")).alias("n_types"),
            F.min(F.when(has_full_coverage, F.col("premium"))).alias(
                "min_full_premium"
            ),
        )
        .withColumn("is_gap", F.col("n_full") == 0)
    )


def cheapest_full_coverage(
    plans_df: DataFrame, benefits_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` cheapest full-coverage plans per search.

    ``surcharge`` is the difference from the lowest premium of any plan in the search.
    """
    coverage_df = listing_coverage(
        benefits_df.filter(is_mental_health() & F.col("covered"))
    )
    full_coverage_df = get_priced_listings(plans_df, "plan_name").join(
        coverage_df.filter("full"), list(LISTING_KEY)
    )
    min_premiums_df = (
        get_priced_listings(plans_df)
        .groupBy("search_id")
        .agg(F.min("premium").alias("lowest"))
    )
    surcharge = round_to_cents(F.col("premium") - F.col("lowest")).alias("surcharge")
    return (
        top_n_per_key(
            full_coverage_df, ["search_id"], ["premium", "plan_id"], top_n, "choice_no"
        )
        .join(min_premiums_df, "search_id")
        .select("search_id", "choice_no", "plan_id", "plan_name", "premium", surcharge)
    )


def issuer_scorecard(
    searches_df: DataFrame, plans_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Rank issuers within each year by their share of full-coverage plans.

    Listings without benefit rows are excluded because their coverage is unknown.
    """
    issuer_plans_df = plans_df.withColumns(
        {"issuer_id": F.col("issuer.id"), "issuer_name": F.col("issuer.name")}
    )
    coverage_df = (
        deduplicate_listings(issuer_plans_df, "issuer_id", "issuer_name")
        .dropna(subset="issuer_id")
        .join(listing_coverage(benefits_df), list(LISTING_KEY))
    )
    issuers_df = (
        join_search_columns(coverage_df, searches_df, "fips", "year")
        .groupBy("year", "issuer_id")
        .agg(
            F.mode("issuer_name", deterministic=True).alias("issuer_name"),
            F.count_distinct("plan_id").alias("n_plans"),
            F.count_distinct("fips").alias("n_counties"),
            F.count_distinct(F.when(F.col("full"), F.col("plan_id"))).alias("n_full"),
        )
        .withColumn("full_share", _full_coverage_share())
    )
    split = has_large_group(issuer_plans_df.select("issuer_id").distinct())
    ranked_df = add_lower_value_count(
        issuers_df, ["year"], -F.col("full_share"), "n_better", split=split
    )
    return ranked_df.select(
        *issuers_df.columns, (F.col("n_better") + 1).cast("int").alias("share_rank")
    )


def coverage_rollup(
    searches_df: DataFrame, plans_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Count full-coverage plans per year by state, metal level and plan type, with all subtotals.

    A plan counts once in each group it is sold in. ``level`` distinguishes a subtotal from a group
    whose dimension value is null; see ``ROLLUP_LEVELS``.
    """
    dimensions = list(ROLLUP_LEVELS)
    listings_df = deduplicate_listings(plans_df, "metal_level", "plan_type")
    coverage_df = listings_df.join(listing_coverage(benefits_df), list(LISTING_KEY))
    grouping_sets = [
        [*PLAN_YEAR_KEY, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    level = sum(F.grouping(name) * weight for name, weight in ROLLUP_LEVELS.items())
    return (
        join_search_columns(coverage_df, searches_df, "state", "year")
        .groupBy(*PLAN_YEAR_KEY, *dimensions)
        .agg(F.bool_or("full").alias("full"))
        .groupingSets(grouping_sets, *PLAN_YEAR_KEY, *dimensions)
        .agg(level.alias("level"), F.bool_or("full").alias("full"))
        .groupBy("year", "level", *dimensions)
        .agg(F.count("*").alias("n_plans"), F.count_if("full").alias("n_full"))
        .withColumn("full_share", _full_coverage_share())
    )
