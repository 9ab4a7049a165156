"""Member costs for mental-health care."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions import cost_text
from planlens.functions.charges import (
    round_to_cents,
    is_covered_in_network,
    has_charge,
    is_mental_health,
    min_charge,
    min_cost_sharing_aggs,
)
from planlens.operators.ordered import (
    add_lower_value_count,
    has_large_group,
    add_running_aggregates,
    running_min,
)
from planlens.operators.quantiles import aggregate_with_quantiles
from planlens.plans.listings import (
    get_individual_deductibles,
    get_latest_per_plan_year,
    aggregate_by_listing,
    get_priced_listings,
    get_visit_charges,
)
from planlens.schemas import LISTING_KEY, PLAN_YEAR_KEY
from planlens.sources.tables import join_search_columns
from planlens.storage import materialize, measured


def mental_health_cost_matrix(
    searches_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Return the minimum in-network copay and coinsurance rate of the four mental-health types.

    Uses the latest listing of each plan and year.
    """
    cost_aggs = (agg.alias(name) for name, agg in min_cost_sharing_aggs().items())
    return get_latest_per_plan_year(
        aggregate_by_listing(benefits_df, *cost_aggs), searches_df
    )


def _pivot_latest_charges(
    searches_df: DataFrame, benefits_df: DataFrame, *benefit_types: str
) -> DataFrame:
    """Pivot the latest in-network charges per plan and year into one column per benefit type."""
    charge_aggs = (
        min_charge(is_covered_in_network(name)).alias(name) for name in benefit_types
    )
    return get_latest_per_plan_year(
        aggregate_by_listing(benefits_df, *charge_aggs), searches_df
    )


def mental_health_parity(searches_df: DataFrame, benefits_df: DataFrame) -> DataFrame:
    """Compare each plan's mental-health charges with those for the corresponding medical care."""
    charges_df = _pivot_latest_charges(
        searches_df,
        benefits_df,
        *codes.MENTAL_HEALTH_TYPES,
        codes.PRIMARY_CARE,
        codes.HOSPITAL_STAY,
    )
    charge_pairs = (
        F.struct(
            F.lit(mental_type).alias("benefit_type"),
            F.col(mental_type).alias("mental_charge"),
            F.col(medical_type).alias("medical_charge"),
        )
        for mental_type, medical_type in codes.MEDICAL_COUNTERPART.items()
    )
    parity_status = (
        F.when(F.isnull("mental_charge"), "missing")
        .when(F.col("mental_charge") > F.col("medical_charge"), "worse")
        .when(F.col("mental_charge") < F.col("medical_charge"), "better")
        .otherwise("equal")
    )
    return (
        charges_df.select(*PLAN_YEAR_KEY, F.inline(F.array(*charge_pairs)))
        .dropna(subset="medical_charge")
        .withColumn("verdict", parity_status)
    )


def mental_health_yearly_changes(
    searches_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Return the mental-health benefits that each plan added, dropped or repriced year over year."""
    window = Window.partitionBy("plan_id", "benefit_type").orderBy("year")
    old_charge = F.col("old_charge")
    new_charge = F.col("new_charge")
    change_type = (
        F.when(old_charge.isNull(), "gained")
        .when(new_charge.isNull(), "lost")
        .when(new_charge > old_charge, "dearer")
        .otherwise("cheaper")
    )
    return (
        _pivot_latest_charges(searches_df, benefits_df, *codes.MENTAL_HEALTH_TYPES)
        .unpivot(PLAN_YEAR_KEY, codes.MENTAL_HEALTH_TYPES, "benefit_type", "new_charge")
        .withColumn("old_charge", F.lag("new_charge").over(window))
        .withColumn("old_year", F.lag("year").over(window))
        .filter(
            (F.col("old_year") + 1 == F.col("year"))
            & ~old_charge.eqNullSafe(new_charge)
        )
        .select(
            *PLAN_YEAR_KEY,
            "benefit_type",
            old_charge,
            new_charge,
            change_type.alias("change"),
        )
    )


def network_tier_gap(searches_df: DataFrame, benefits_df: DataFrame) -> DataFrame:
    """Count plans that also pay out of network, with average charges, per state, year and type.

    A coinsurance rate of 1 means that the plan pays nothing in that tier.
    """
    is_paid_benefit = (
        is_mental_health() & F.col("covered") & (F.zeroifnull("coinsurance_rate") < 1)
    )
    tiers = {"inside": codes.IN_NETWORK, "outside": codes.OUT_OF_NETWORK}
    pivot_conditions = {
        f"{name}_{suffix}": (F.col("benefit_type") == benefit_type)
        & (F.col("network_tier") == tier)
        for benefit_type, name in codes.MENTAL_HEALTH_COLUMNS.items()
        for suffix, tier in tiers.items()
    }
    charge_aggs = (
        min_charge(condition).alias(col_name)
        for col_name, condition in pivot_conditions.items()
    )
    charges_by_type = (
        F.struct(
            F.lit(benefit_type),
            *(F.col(f"{name}_{suffix}").alias(suffix) for suffix in tiers),
        )
        for benefit_type, name in codes.MENTAL_HEALTH_COLUMNS.items()
    )
    return (
        join_search_columns(
            aggregate_by_listing(benefits_df.filter(is_paid_benefit), *charge_aggs),
            searches_df,
            "state",
            "year",
        )
        .groupBy("state", *PLAN_YEAR_KEY)
        .agg(*(F.min(col_name).alias(col_name) for col_name in pivot_conditions))
        .select(
            "state",
            "year",
            F.inline(F.array(*charges_by_type)).alias("benefit_type", *tiers),
        )
        .dropna(subset="inside")
        .groupBy("state", "year", "benefit_type")
        .agg(
            F.count("*").alias("n_plans"),
            F.count("outside").alias("n_both"),
            F.avg(F.when(F.isnotnull("outside"), F.col("inside"))).alias("avg_inside"),
            F.avg("outside").alias("avg_outside"),
        )
    )


def therapy_year_cost(
    plans_df: DataFrame,
    benefits_df: DataFrame,
    deductibles_df: DataFrame,
    visits: int = 20,
) -> DataFrame:
    """Rank each search's plans by annual member cost: premiums plus ``visits`` therapy visits.

    If a charge applies only after the deductible, visits cost full price until the deductible is met.
    """
    is_after_deductible = cost_text.is_after_deductible(F.col("display_string"))
    charges_df = aggregate_by_listing(
        benefits_df.filter(
            is_covered_in_network(codes.MENTAL_OUTPATIENT) & has_charge()
        ),
        min_charge(is_after_deductible).alias("charge_after_deductible"),
        min_charge(~is_after_deductible).alias("charge_at_once"),
    )
    full_price = visits * codes.ASSUMED_VISIT_PRICE

    def compute_annual_care_cost(deductible_paid: Column, charge_col: str) -> Column:
        return deductible_paid + (
            full_price - deductible_paid
        ) / codes.ASSUMED_VISIT_PRICE * F.col(charge_col)

    deductible = F.least(F.greatest("deductible", F.lit(0.0)), F.lit(full_price))
    care_cost = F.least(
        compute_annual_care_cost(deductible, "charge_after_deductible"),
        compute_annual_care_cost(F.lit(0.0), "charge_at_once"),
    )
    costs_df = (
        get_priced_listings(plans_df)
        .join(charges_df, list(LISTING_KEY))
        .join(get_individual_deductibles(deductibles_df), list(LISTING_KEY), "left")
        .select(
            *LISTING_KEY,
            round_to_cents(care_cost).alias("care_cost"),
            round_to_cents(12 * F.col("premium") + care_cost).alias("total_cost"),
        )
    )
    split = has_large_group(plans_df, "search_id")
    ranked_df = add_lower_value_count(
        costs_df, ["search_id"], F.col("total_cost"), "n_cheaper", split=split
    )
    return ranked_df.select(
        *costs_df.columns, (F.col("n_cheaper") + 1).cast("int").alias("cost_rank")
    )


def premium_visit_cost_frontier(
    plans_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Return each search's listings on the Pareto frontier of premium and visit charge.

    Two sorts replace an all-pairs comparison. In premium order, a listing is non-dominated if every
    preceding listing has a higher charge or ties on both values. It then dominates all listings
    that follow it in charge order, except those that precede it in premium order.
    """
    premium = F.col("premium")
    charge = F.col("visit_charge")
    search_key = ["search_id"]
    split = has_large_group(plans_df, *search_key)

    points_df = get_priced_listings(plans_df).join(
        get_visit_charges(benefits_df), list(LISTING_KEY)
    )
    points_df = points_df.withColumn("point", F.struct(charge, premium))
    points_df = add_lower_value_count(
        points_df, search_key, F.struct(premium, charge), "n_earlier", split=split
    )
    points_df = add_lower_value_count(
        points_df, search_key, F.struct(-charge, -premium), "n_after", split=split
    )
    points_df = add_running_aggregates(
        points_df,
        search_key,
        [premium, charge, "plan_id"],
        split=split,
        best_earlier=running_min("point"),
    )
    is_pareto_optimal = F.col("best_earlier").isNull() | (
        F.col("best_earlier") >= F.col("point")
    )
    n_dominated = (F.col("n_after") - F.col("n_earlier")).alias("n_beaten")
    return points_df.filter(is_pareto_optimal).select(
        *LISTING_KEY, premium, charge, n_dominated
    )


def standard_design_comparison(
    searches_df: DataFrame, plans_df: DataFrame, benefits_df: DataFrame
) -> DataFrame:
    """Compare premiums and therapy charges of standard and nonstandard designs by metal level."""
    group_keys = ("year", "metal_level", "design")
    is_standard = F.col("design_type").isin(*codes.STANDARD_DESIGNS)
    listing_charges_df = get_priced_listings(
        plans_df, "metal_level", "design_type"
    ).join(get_visit_charges(benefits_df), list(LISTING_KEY))
    plan_costs_df = materialize(
        join_search_columns(listing_charges_df, searches_df, "year")
        .withColumn(
            "design", F.when(is_standard, F.col("design_type")).otherwise("NONSTANDARD")
        )
        .groupBy(*group_keys, "plan_id")
        .agg(F.avg("premium").alias("premium"), F.min("visit_charge").alias("charge"))
    )
    aggregates = [
        F.count("*").alias("n_plans"),
        F.avg("premium").alias("avg_premium"),
        F.min("charge").alias("min_charge"),
        F.max("charge").alias("max_charge"),
    ]
    stats_df = aggregate_with_quantiles(
        plan_costs_df, group_keys, "charge", {"median_charge": 0.5}, aggregates
    )
    return stats_df.select(
        *group_keys,
        "n_plans",
        "avg_premium",
        "min_charge",
        "median_charge",
        "max_charge",
    )


def extract_benefit_limits(benefits_df: DataFrame) -> DataFrame:
    """Extract mental-health benefit limits and requirements from English or Spanish cost text.

    Returns one row per plan, benefit type, tier and text that states a limit or requirement. A limit
    without a unit is treated as days for inpatient care and visits for outpatient care. Each
    distinct text is parsed only once.
    """
    text = F.col("display_string")
    mental_health_df = benefits_df.filter(is_mental_health() & text.isNotNull())
    parsed_fields = {
        "visits": cost_text.extract_limit(text, cost_text.VISITS_PATTERN),
        "days": cost_text.extract_limit(text, cost_text.DAYS_PATTERN),
        "unitless": cost_text.extract_unitless_limit(text),
        "limit_period": cost_text.extract_limit_period(text),
        "review_lifts_limit": cost_text.is_limit_extendable_by_review(text),
        "needs_approval": cost_text.mentions_requirement(
            text, cost_text.APPROVAL_PATTERN
        ),
        "needs_referral": cost_text.mentions_requirement(
            text, cost_text.REFERRAL_PATTERN
        ),
    }
    has_limit = F.coalesce("visits", "days", "unitless").isNotNull()
    restrictions_df = measured(
        mental_health_df.select(text)
        .distinct()
        .select(
            text,
            F.inline(F.array(F.struct(*parsed_fields.values()))).alias(*parsed_fields),
        )
        .filter(has_limit | F.col("needs_approval") | F.col("needs_referral"))
    )

    is_inpatient = F.col("benefit_type").isin(*codes.INPATIENT_TYPES)
    return (
        mental_health_df.join(restrictions_df, "display_string")
        .groupBy(
            "plan_id",
            "benefit_type",
            "network_tier",
            "display_string",
            F.coalesce("visits", F.when(~is_inpatient, F.col("unitless"))).alias(
                "visit_limit"
            ),
            F.coalesce("days", F.when(is_inpatient, F.col("unitless"))).alias(
                "day_limit"
            ),
            "limit_period",
            "review_lifts_limit",
            "needs_approval",
            "needs_referral",
        )
        .agg(F.count("*").alias("n_rows"))
    )
