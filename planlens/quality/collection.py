"""Completeness and pagination checks for each search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions.json_text import string_value
from planlens.operators.keyed import join_null_safe
from planlens.operators.ordered import (
    add_lower_value_count,
    has_large_group,
    add_running_aggregates,
    last_non_null,
)
from planlens.schemas import VARIANT, DOUBLE, PAGE_KEY, PLACE_YEAR_KEY, struct_of
from planlens.sources.flatten import with_prior_plan_count
from planlens.sources.pages import (
    decode_pages,
    is_valid_page,
    deduplicate_by_page_key,
    get_page_metadata,
    aggregate_search_outcomes,
)
from planlens.sources.tables import join_search_columns
from planlens.storage import materialize


def page_progress(raw_pages: DataFrame) -> DataFrame:
    """Return each valid page's plan count, the search's running count and the reported total."""
    valid_pages = decode_pages(raw_pages).filter(is_valid_page())
    pages = deduplicate_by_page_key(valid_pages, "page_offset", "n_plans", "total")
    with_prior_count = with_prior_plan_count(pages, raw_pages)
    collected = (F.col("n_before") + F.col("n_plans")).alias("collected")
    return with_prior_count.select(
        *PAGE_KEY, "page_offset", "n_plans", collected, "total"
    )


def collection_summary(raw_pages: DataFrame) -> DataFrame:
    """Return each search's collected and total plan counts, and whether it finished error-free."""
    is_complete = (F.col("full") & ~F.col("had_error")).alias("complete")
    outcomes = aggregate_search_outcomes(get_page_metadata(raw_pages))
    return outcomes.select("search_id", "collected", "total", "had_error", is_complete)


def paging_audit(raw_pages: DataFrame) -> DataFrame:
    """Count anomalies per search that indicate shifted results or a silent pagination failure.

    Offset pagination does not read a consistent snapshot: a search can reach its total and still
    have duplicated or skipped plans. Only valid pages are audited.
    """
    valid_pages = decode_pages(raw_pages, struct_of(id=VARIANT, premium=DOUBLE)).filter(
        is_valid_page()
    )
    pages = deduplicate_by_page_key(
        valid_pages.withColumn("premiums", F.array_compact("plans.premium")),
        "page_offset",
        "total",
        (F.col("page_offset") + F.col("n_plans")).alias("page_end"),
        F.array_compact(F.transform("plans.id", string_value)).alias("ids"),
        F.try_element_at("premiums", F.lit(1)).alias("first_premium"),
        F.try_element_at("premiums", F.lit(-1)).alias("last_premium"),
        _count_decreases(F.col("premiums")).alias("n_drops"),
    )
    with_previous_page = add_running_aggregates(
        pages,
        ["search_id"],
        ["page_no"],
        split=has_large_group(raw_pages, "search_id"),
        previous_end=last_non_null("page_end"),
        previous_premium=last_non_null("last_premium"),
    )

    offset = F.col("page_offset")
    decrease_between_pages = (F.col("first_premium") < F.col("previous_premium")).cast(
        "int"
    )

    def sum_once_per_page(value: Column) -> Column:
        return F.sum(F.when(F.zeroifnull("id_pos") == 0, value.cast("long")))

    audit = (
        with_previous_page.select("*", F.posexplode_outer("ids").alias("id_pos", "id"))
        .groupBy("search_id")
        .agg(
            sum_once_per_page(F.lit(1)).alias("n_pages"),
            F.count_distinct("total").alias("n_totals"),
            sum_once_per_page(
                (F.col("page_end") == offset) & (offset < F.col("total"))
            ).alias("n_stalled_pages"),
            sum_once_per_page(offset != F.zeroifnull("previous_end")).alias(
                "n_offset_breaks"
            ),
            (F.count("id") - F.count_distinct("id")).alias("n_repeated_plans"),
            sum_once_per_page(
                F.col("n_drops") + F.zeroifnull(decrease_between_pages)
            ).alias("n_order_breaks"),
        )
    )
    max_anomaly_count = F.greatest(
        "n_stalled_pages", "n_offset_breaks", "n_repeated_plans", "n_order_breaks"
    )
    return audit.withColumn(
        "suspect", (F.col("n_totals") > 1) | (max_anomaly_count > 0)
    )


def _count_decreases(values: Column) -> Column:
    return F.size(F.filter(values, lambda value, i: value < F.get(values, i - 1)))


def refetch_worklist(searches: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Return the places and years whose latest attempt did not collect all plans.

    ``n_failed`` counts the attempts since the last successful one, made at ``last_success_at``.
    """
    outcomes = aggregate_search_outcomes(get_page_metadata(raw_pages))
    attempts = materialize(
        join_search_columns(outcomes, searches, *PLACE_YEAR_KEY, "requested_at").select(
            *PLACE_YEAR_KEY,
            "full",
            F.struct("requested_at", "search_id").alias("attempt"),
        )
    )
    latest_successes = (
        attempts.filter("full")
        .groupBy(*PLACE_YEAR_KEY)
        .agg(F.max("attempt").alias("success"))
    )
    return (
        join_null_safe(
            attempts.filter(~F.col("full")), latest_successes, PLACE_YEAR_KEY, "left"
        )
        .filter(F.col("success").isNull() | (F.col("attempt") > F.col("success")))
        .groupBy(*PLACE_YEAR_KEY)
        .agg(
            F.max("attempt")["search_id"].alias("last_search_id"),
            F.count("*").alias("n_failed"),
            F.max("success.requested_at").alias("last_success_at"),
        )
    )


def convert_worklist_to_searches(worklist: DataFrame, searches: DataFrame) -> DataFrame:
    """Add a new ``search_id`` and ``requested_at`` to the worklist so it can be extracted.

    New ids are greater than every id in ``searches``, so new pages are never mistaken for
    duplicates of existing ones.
    """
    max_search_id = searches.agg(F.max("search_id")).first()[0] or 0
    worklist = materialize(worklist)
    numbered = add_lower_value_count(
        worklist, [], F.col("last_search_id"), "n", split=has_large_group(worklist)
    )
    return numbered.select(
        (F.col("n") + max_search_id + 1).alias("search_id"),
        F.current_timestamp().alias("requested_at"),
        *worklist.columns,
    )
