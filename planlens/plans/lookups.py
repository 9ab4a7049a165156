"""Lookup queries served from the stored tables, without calling the API again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import is_mental_health
from planlens.operators.keyed import top_n_per_key, get_window_group_limit
from planlens.operators.ordered import has_large_group, add_running_aggregates, total
from planlens.sources.tables import with_default_plan_year

MAX_FILTER_IDS = 1000


def filter_by_search(
    df: DataFrame,
    searches: DataFrame,
    fips: str,
    state: str,
    zipcode: str,
    year: int = codes.DEFAULT_YEAR,
) -> DataFrame:
    """Return the rows from all searches that exactly match the given place and year.

    Up to ``MAX_FILTER_IDS`` matching search ids are pushed down as a scan filter. Above that, a
    semi join is used.
    """
    matching_searches = with_default_plan_year(searches).filter(
        (F.col("fips") == fips)
        & (F.col("state") == state)
        & (F.col("zipcode") == zipcode)
        & (F.col("year") == year)
    )
    search_ids = [
        row.search_id
        for row in matching_searches.select("search_id").take(MAX_FILTER_IDS + 1)
    ]
    if len(search_ids) <= MAX_FILTER_IDS:
        return df.filter(F.col("search_id").isin(search_ids))
    return df.join(matching_searches, "search_id", "left_semi")


def page_by_premium(
    plans: DataFrame, limit: int = codes.PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of plans per search by ascending premium, with a 1-based ``premium_rank``.

    Ties are broken by plan id and position, so each row appears on exactly one page.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset can't be negative")
    distinct_plans = plans.select(
        "search_id", "plan_pos", "plan_id", "plan_name", "premium"
    ).distinct()
    order_by = [F.asc_nulls_last("premium"), F.asc_nulls_last("plan_id"), "plan_pos"]
    if offset + limit <= get_window_group_limit(distinct_plans):
        ranked = top_n_per_key(
            distinct_plans, ["search_id"], order_by, offset + limit, "rank"
        )
    else:
        needs_split = has_large_group(plans, "search_id")
        ranked = add_running_aggregates(
            distinct_plans.withColumn("one", F.lit(1)),
            ["search_id"],
            order_by,
            split=needs_split,
            ahead=total("one"),
        ).withColumn("rank", F.col("ahead") + 1)
    return ranked.filter(F.col("rank").between(offset + 1, offset + limit)).select(
        "search_id",
        F.col("rank").cast("long").alias("premium_rank"),
        *distinct_plans.columns[1:]
    )


def filter_mental_health(benefits: DataFrame) -> DataFrame:
    """Return the inpatient and outpatient mental-health and substance-abuse benefit rows."""
    return benefits.filter(is_mental_health())


def filter_standard_designs(
    plans: DataFrame, design_col: str = "design_type"
) -> DataFrame:
    """Return the plans that use one of the five standard designs."""
    return plans.filter(F.col(design_col).isin(*codes.STANDARD_DESIGNS))


def lookup_plan(df: DataFrame, plan_id: str, id_col: str = "plan_id") -> DataFrame:
    """Return all rows for the given plan id."""
    return df.filter(F.col(id_col) == plan_id)
