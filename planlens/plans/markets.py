"""Market analyses: plan entries and exits, market regions, and search coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.operators.components import connected_components
from planlens.operators.keyed import join_null_safe
from planlens.operators.ordered import (
    has_large_group,
    add_running_aggregates,
    last_non_null,
)
from planlens.operators.set_cover import greedy_set_cover
from planlens.plans.listings import RECENCY_ORDER
from planlens.schemas import PLACE_KEY, PLAN_YEAR_KEY, PLACE_YEAR_KEY
from planlens.sources.tables import with_default_plan_year, join_search_columns
from planlens.storage import materialize


def plan_entries_and_exits(searches: DataFrame, plans: DataFrame) -> DataFrame:
    """Find plans that ``entered`` or ``left`` between consecutive searches of a place and year."""
    snapshots = join_search_columns(
        plans.select("search_id").distinct(), searches, *PLACE_YEAR_KEY, "requested_at"
    )
    needs_split = has_large_group(with_default_plan_year(searches), *PLACE_YEAR_KEY)
    search_pairs = add_running_aggregates(
        snapshots,
        PLACE_YEAR_KEY,
        RECENCY_ORDER,
        split=needs_split,
        previous_search_id=last_non_null("search_id"),
    ).dropna(subset="previous_search_id")

    pair_key = ("search_id", "previous_search_id")
    exploded_pairs = search_pairs.select(
        *pair_key, F.explode(F.array(*pair_key)).alias("listed_by")
    )
    is_later_search = F.col("listed_by") == F.col("search_id")
    change_type = F.when(F.col("in_later"), "entered").otherwise("left")
    return (
        plans.filter(F.isnotnull("plan_id"))
        .select(F.col("search_id").alias("listed_by"), "plan_id")
        .join(exploded_pairs, "listed_by")
        .groupBy(*pair_key, "plan_id")
        .agg(
            F.bool_or(is_later_search).alias("in_later"),
            F.bool_or(~is_later_search).alias("in_earlier"),
        )
        .filter(F.col("in_later") != F.col("in_earlier"))
        .select(*pair_key, "plan_id", change_type.alias("change"))
    )


def market_regions(searches: DataFrame, plans: DataFrame) -> DataFrame:
    """Group counties into regions: the connected components linked by single-state plans.

    A region is identified by its lowest county FIPS code. Each plan adds edges only from its
    counties to the lowest of them, which gives the same components as adding every pair.
    """
    plans_with_location = join_search_columns(
        plans, searches.dropna(subset=["state", "fips"]), "state", "fips", "year"
    )
    plan_counties = (
        plans_with_location.filter(F.isnotnull("plan_id"))
        .select(*PLAN_YEAR_KEY, "state", "fips")
        .distinct()
    )
    single_state_plans = (
        plan_counties.groupBy(*PLAN_YEAR_KEY)
        .agg(
            F.min("fips").alias("home"),
            (F.min("state") == F.max("state")).alias("local"),
        )
        .filter("local")
    )
    edges = materialize(
        join_null_safe(plan_counties, single_state_plans, PLAN_YEAR_KEY, "left")
        .groupBy("year", "fips", "home")
        .count()
    )

    components = connected_components(
        edges.withColumnsRenamed({"fips": "a", "home": "b"}), ["year"]
    )
    home_plan_count = F.when(F.col("fips") == F.col("home"), F.col("count")).otherwise(
        0
    )
    counties = (
        edges.groupBy("year", "fips")
        .agg(F.sum(home_plan_count).alias("n_at_home"))
        .join(components.withColumnRenamed("node", "fips"), ["year", "fips"], "left")
        .withColumn("region_fips", F.coalesce("root", "fips"))
    )
    region_key = ("year", "region_fips")
    regions = counties.groupBy(*region_key).agg(
        F.count("*").alias("n_counties"), F.sum("n_at_home").alias("n_plans")
    )
    return join_null_safe(counties, regions, region_key).select(
        "year", "fips", "region_fips", "n_counties", "n_plans"
    )


def covering_search_places(searches: DataFrame, plans: DataFrame) -> DataFrame:
    """Select a small set of places per state and year whose searches cover every known plan."""
    plan_places = join_search_columns(
        plans.filter(F.isnotnull("plan_id")),
        searches.dropna(subset=PLACE_KEY),
        *PLACE_YEAR_KEY
    )
    return greedy_set_cover(
        plan_places, ("state", "year"), ("fips", "zipcode"), "plan_id"
    )
