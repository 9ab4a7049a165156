"""Premium and deductible analyses across places and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlens.operators.ordered import (
    has_large_group,
    add_running_aggregates,
    last_non_null,
    total,
)
from planlens.operators.quantiles import aggregate_with_quantiles
from planlens.plans.listings import (
    get_latest_county_premiums,
    get_individual_deductibles,
    deduplicate_listings,
    get_priced_listings,
)
from planlens.schemas import LISTING_KEY, PLAN_YEAR_KEY, PLACE_YEAR_KEY
from planlens.sources.tables import with_default_plan_year, join_search_columns
from planlens.storage import materialize


def premium_history(searches: DataFrame, plans: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each plan's premium per place and year.

    A version is valid from the first search that returned its premium until the next search that
    returned a different one. The current version has a null ``valid_to``.
    """
    series_key = (*PLACE_YEAR_KEY, "plan_id")
    priced_listings = deduplicate_listings(plans, "premium").dropna(subset="premium")
    observations = (
        join_search_columns(priced_listings, searches, *PLACE_YEAR_KEY, "requested_at")
        .groupBy(*series_key, "requested_at")
        .agg(F.max_by("premium", "search_id").alias("premium"))
    )

    # A series has at most one observation per search of its place and year.
    needs_split = has_large_group(with_default_plan_year(searches), *PLACE_YEAR_KEY)
    time_order = ["requested_at"]
    with_previous = add_running_aggregates(
        observations,
        series_key,
        time_order,
        split=needs_split,
        before=last_non_null("premium"),
    )
    is_changed = ~F.col("premium").eqNullSafe(F.col("before"))
    with_change_flag = with_previous.withColumn("opens", is_changed.cast("int"))
    versions = (
        add_running_aggregates(
            with_change_flag,
            series_key,
            time_order,
            split=needs_split,
            n_opened=total("opens"),
        )
        .withColumn("version", (F.col("n_opened") + F.col("opens")).cast("int"))
        .groupBy(*series_key, "version", "premium")
        .agg(F.min("requested_at").alias("valid_from"), F.count("*").alias("n_seen"))
    )
    newest_first = [F.desc("version")]
    history = add_running_aggregates(
        versions,
        series_key,
        newest_first,
        split=needs_split,
        valid_to=last_non_null("valid_from"),
    )
    return history.select(
        *series_key, "version", "premium", "valid_from", "valid_to", "n_seen"
    )


def premium_yearly_change(searches: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the year-over-year premium change per state, matching on plan and county.

    ``price_index`` is the geometric mean of the premium ratios.
    """
    plan_county_window = Window.partitionBy("state", "fips", "plan_id").orderBy("year")
    yoy_changes = materialize(
        get_latest_county_premiums(searches, plans, county=("state", "fips"))
        .withColumn("old_premium", F.lag("premium").over(plan_county_window))
        .withColumn("old_year", F.lag("year").over(plan_county_window))
        .filter(F.col("old_year") + 1 == F.col("year"))
        .select(
            "state",
            "year",
            (F.col("premium") / F.col("old_premium")).alias("ratio"),
            (F.col("premium") > F.col("old_premium")).alias("raised"),
        )
    )
    aggregates = [
        F.count("*").alias("n_pairs"),
        F.count_if("raised").alias("n_raised"),
        F.exp(F.avg(F.log("ratio"))).alias("price_index"),
    ]
    return aggregate_with_quantiles(
        yoy_changes, ("state", "year"), "ratio", {"median_ratio": 0.5}, aggregates
    ).select("state", "year", "n_pairs", "n_raised", "median_ratio", "price_index")


def plan_premium_spread(searches: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute the county count and the premium spread across counties per plan and year."""
    county_premiums = materialize(get_latest_county_premiums(searches, plans))
    aggregates = [
        F.count("*").alias("n_counties"),
        F.min("premium").alias("min_premium"),
        F.max("premium").alias("max_premium"),
        F.min(F.struct("premium", "fips"))["fips"].alias("cheapest_fips"),
        F.min(F.struct(-F.col("premium"), "fips"))["fips"].alias("dearest_fips"),
    ]
    spread = aggregate_with_quantiles(
        county_premiums, PLAN_YEAR_KEY, "premium", {"median_premium": 0.5}, aggregates
    )
    return spread.select(
        *PLAN_YEAR_KEY,
        "n_counties",
        "min_premium",
        "median_premium",
        "max_premium",
        "cheapest_fips",
        "dearest_fips",
    )


def deductible_percentiles(
    searches: DataFrame, plans: DataFrame, deductibles: DataFrame
) -> DataFrame:
    """Compute exact deductible quartiles by year, metal level, network tier, type and family cost.

    Each amount is counted once per plan, regardless of how many searches returned that plan.
    """
    group_key = (
        "year",
        "metal_level",
        "network_tier",
        "deductible_type",
        "family_cost",
    )
    metal_levels = join_search_columns(
        deduplicate_listings(plans, "metal_level"), searches, "year"
    )
    amounts = materialize(
        deductibles.filter(F.isnotnull("deductible_amount"))
        .join(metal_levels, list(LISTING_KEY))
        .select(*group_key, "plan_id", "deductible_amount")
        .distinct()
    )
    aggregates = [
        F.count("*").alias("n_values"),
        F.count_if(F.col("deductible_amount") == 0).alias("n_zero"),
    ]
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return aggregate_with_quantiles(
        amounts, group_key, "deductible_amount", quartiles, aggregates
    )


def premium_deductible_tradeoff(
    searches: DataFrame, plans: DataFrame, deductibles: DataFrame
) -> DataFrame:
    """Fit a linear regression of monthly premium on deductible across plans, per state and year."""
    listings = get_priced_listings(plans).join(
        get_individual_deductibles(deductibles), list(LISTING_KEY)
    )
    points = (
        join_search_columns(listings, searches, "state", "year")
        .groupBy("state", *PLAN_YEAR_KEY)
        .agg(F.max("deductible").alias("x"), F.min("premium").alias("y"))
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    # corr() raises under ANSI mode when either column is constant.
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return points.groupBy("state", "year").agg(
        F.count("*").alias("n_plans"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, correlation).alias("correlation"),
    )
