"""Jobs that query and analyse plan data."""

from pyspark.sql import DataFrame, SparkSession

from planlens import codes
from planlens.plans import (
    costs,
    coverage,
    designs,
    estimates,
    lookups,
    markets,
    premiums,
    rivals,
    scores,
)
from planlens.schemas import LISTING_COLUMNS
from planlens.sinks.files import write_csv, write_parquet
from planlens.sources.tables import STORED_TABLES, read_table, read_tables
from planlens.storage import materialize, resolve_output_dir

PLANS, BENEFITS, DEDUCTIBLES = STORED_TABLES
SEARCHES_TABLE = "searches"
DEFAULT_PLAN_ID = "99990ZZ0010001"


def filter_by_search(
    spark: SparkSession,
    data_dir: str,
    fips: str = "00417",
    state: str = "AV",
    zipcode: str = "00233",
    year: int = codes.DEFAULT_YEAR,
) -> DataFrame:
    """Return the stored plans that match a search for one location and year."""
    plans, searches = read_tables(spark, data_dir, PLANS, SEARCHES_TABLE)
    return lookups.filter_by_search(
        plans.select(*LISTING_COLUMNS), searches, fips, state, zipcode, year
    )


def page_by_premium(
    spark: SparkSession, data_dir: str, limit: int = codes.PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of plans per search, ordered by ascending premium."""
    return lookups.page_by_premium(read_table(spark, data_dir, PLANS), limit, offset)


def filter_mental_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benefit rows for mental-health and substance-abuse care."""
    return lookups.filter_mental_health(read_table(spark, data_dir, BENEFITS))


def filter_standard_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans that follow a standard design."""
    return lookups.filter_standard_designs(
        read_table(spark, data_dir, PLANS).select(*LISTING_COLUMNS)
    )


def lookup_plan(
    spark: SparkSession, data_dir: str, plan_id: str = DEFAULT_PLAN_ID
) -> DataFrame:
    """Return all benefit rows for one plan."""
    return lookups.lookup_plan(read_table(spark, data_dir, BENEFITS), plan_id)


def compare_plan_with_rivals(
    spark: SparkSession, data_dir: str, plan_id: str = DEFAULT_PLAN_ID
) -> DataFrame:
    """Compare one plan's mental-health charges and premium with competing plans, by county."""
    searches, benefits = read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    return rivals.compare_plan_with_rivals(searches, benefits, plan_id)


def mental_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how many mental-health types each listed plan covers, and at what charges."""
    return coverage.mental_health_summary(
        *read_tables(spark, data_dir, PLANS, BENEFITS)
    )


def mental_health_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV report of mental-health coverage and cost per state and year from raw pages."""
    searches, raw_pages = read_tables(spark, data_dir, SEARCHES_TABLE, "raw_pages")
    report = materialize(coverage.mental_health_report(searches, raw_pages))
    write_csv(report, f"{resolve_output_dir(spark, out_dir)}/mental_health_report")
    return report


def coverage_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table of full coverage by state, metal level and plan type, with all subtotals."""
    rollup = coverage.coverage_rollup(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS, BENEFITS)
    )
    return write_parquet(
        rollup, f"{resolve_output_dir(spark, out_dir)}/coverage_rollup"
    )


def county_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counties where few or no plans cover all four mental-health types."""
    return coverage.county_coverage_gaps(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    )


def cheapest_full_coverage(
    spark: SparkSession, data_dir: str, choices: int = 3
) -> DataFrame:
    """Find each search's cheapest plans that cover all four mental-health types."""
    return coverage.cheapest_full_coverage(
        *read_tables(spark, data_dir, PLANS, BENEFITS), choices
    )


def issuer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank issuers per year by the share of their plans that cover all four mental-health types."""
    return coverage.issuer_scorecard(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS, BENEFITS)
    )


def mental_health_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each plan's in-network copays and rates by mental-health type."""
    return costs.mental_health_cost_matrix(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    )


def mental_health_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's charges for mental-health care with those for matching medical care."""
    return costs.mental_health_parity(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    )


def mental_health_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mental-health benefits that plans added, removed or repriced year over year."""
    return costs.mental_health_yearly_changes(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    )


def network_tier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-network and out-of-network mental-health costs per state."""
    return costs.network_tier_gap(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    )


def therapy_year_cost(
    spark: SparkSession, data_dir: str, visits: int = 20
) -> DataFrame:
    """Rank each search's plans by annual cost, assuming regular therapy visits."""
    return costs.therapy_year_cost(
        *read_tables(spark, data_dir, *STORED_TABLES), visits
    )


def premium_visit_cost_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's plans on the Pareto frontier of premium and therapy charge."""
    return costs.premium_visit_cost_frontier(
        *read_tables(spark, data_dir, PLANS, BENEFITS)
    )


def standard_design_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard designs with the other plans of their metal level."""
    return costs.standard_design_comparison(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS, BENEFITS)
    )


def standard_design_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans that deviate from the typical terms of their declared standard design."""
    tables = read_tables(spark, data_dir, SEARCHES_TABLE, PLANS, BENEFITS)
    return designs.standard_design_deviations(*tables)


def extract_benefit_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visit and day limits, approvals and referrals from mental-health cost texts."""
    return costs.extract_benefit_limits(read_table(spark, data_dir, BENEFITS))


def mental_health_plan_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an overall score for each plan's mental-health benefits."""
    return scores.mental_health_plan_score(
        *read_tables(spark, data_dir, *STORED_TABLES)
    )


def premium_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year premium change of matching offers, per state."""
    return premiums.premium_yearly_change(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS)
    )


def plan_premium_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of each plan's premium across counties."""
    return premiums.plan_premium_spread(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS)
    )


def deductible_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deductible percentiles by year, metal level, tier and deductible type."""
    return premiums.deductible_percentiles(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS, DEDUCTIBLES)
    )


def premium_deductible_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per state and year how much premium a higher deductible saves."""
    tables = read_tables(spark, data_dir, SEARCHES_TABLE, PLANS, DEDUCTIBLES)
    return premiums.premium_deductible_tradeoff(*tables)


def plan_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plans that appeared or disappeared between consecutive searches of a location."""
    return markets.plan_entries_and_exits(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS)
    )


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counties into markets connected by shared, locally sold plans."""
    return markets.market_regions(*read_tables(spark, data_dir, SEARCHES_TABLE, PLANS))


def covering_search_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of locations whose searches cover every known plan (set cover)."""
    return markets.covering_search_places(
        *read_tables(spark, data_dir, SEARCHES_TABLE, PLANS)
    )


def identical_benefit_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plans that have identical benefits but different ids."""
    return designs.identical_benefit_designs(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    )


def nearest_benefit_design(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find each plan's nearest neighbour by benefit similarity."""
    return designs.nearest_benefit_design(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS), threshold
    )


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many plans and offers cover each benefit type, per state and nationwide."""
    return estimates.approx_distinct_offers(
        *read_tables(spark, data_dir, SEARCHES_TABLE, BENEFITS)
    )


def approx_copay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate copay percentiles per benefit type and network tier."""
    return estimates.approx_copay_percentiles(read_table(spark, data_dir, BENEFITS))
