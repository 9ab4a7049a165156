"""Flatten landed pages into plan document, benefit and deductible rows.

Each valid page is flattened exactly once. Arrays use an inner explode, so a benefit without cost
sharings produces no row. No filters are applied: uncovered benefits and duplicate plans are kept.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from planlens.functions.columns import evaluate_once, coalesce_array
from planlens.functions.json_text import restore_source_text
from planlens.operators.keyed import split_by_candidate_keys
from planlens.operators.ordered import has_large_group, add_running_aggregates, total
from planlens.schemas import (
    VARIANT,
    BOOLEAN,
    DOUBLE,
    PAGE_KEY,
    TEXT,
    struct_of,
    array_of_structs,
)
from planlens.sources.pages import (
    decode_pages,
    deduplicate_pages,
    get_page_metadata,
    plan_documents,
    clear_valid_page_bodies,
)
from planlens.storage import measured

BENEFITS_SCHEMA = array_of_structs(
    type=TEXT,
    name=TEXT,
    covered=BOOLEAN,
    cost_sharings=array_of_structs(
        network_tier=TEXT,
        copay_amount=DOUBLE,
        coinsurance_rate=DOUBLE,
        display_string=TEXT,
    ),
)
DEDUCTIBLE_FIELD_TYPES = {
    "network_tier": TEXT,
    "type": TEXT,
    "amount": DOUBLE,
    "family_cost": TEXT,
}
# Parse the optional display_string as a variant to distinguish missing from null, then cast it.
DEDUCTIBLES_SCHEMA = array_of_structs(**DEDUCTIBLE_FIELD_TYPES, display_string=VARIANT)
TEXT_DEDUCTIBLES_SCHEMA = array_of_structs(
    **DEDUCTIBLE_FIELD_TYPES, display_string=TEXT
)

# Plan fields required by each flat table.
BENEFIT_FIELDS = struct_of(id=TEXT, name=TEXT, premium=DOUBLE, benefits=BENEFITS_SCHEMA)
DEDUCTIBLE_FIELDS = struct_of(id=TEXT, deductibles=DEDUCTIBLES_SCHEMA)
# Minimal schema for counting the rows of both tables: nested arrays without leaf fields.
ROW_COUNT_FIELDS = struct_of(
    benefits=array_of_structs(cost_sharings=array_of_structs()),
    deductibles=array_of_structs(),
)
# JSON keys, at any depth, that map to string columns.
TEXT_KEYS = frozenset(
    {"id", "name", "type", "network_tier", "family_cost", "display_string"}
)


def decode_for_tables(
    raw_pages: DataFrame, fields: StructType, text_keys: frozenset[str] = TEXT_KEYS
) -> DataFrame:
    """Decode pages, preserving the source text of numbers and objects under ``text_keys``.

    Extends :func:`decode_pages`. A deductible's missing ``display_string`` becomes an empty
    string; an explicit null is preserved.
    """
    return decode_pages(raw_pages, fields).withColumn(
        "plans", _parse_plans_preserving_text(fields, text_keys)
    )


@cache
def _parse_plans_preserving_text(
    fields: StructType, text_keys: frozenset[str]
) -> Column:
    page = restore_source_text(
        F.struct("plans"), F.col("body"), struct_of(plans=ArrayType(fields)), text_keys
    )
    plans = page["plans"]
    return evaluate_once(
        F.transform(plans, _normalise_deductible_text)
        if "deductibles" in fields.names
        else plans
    )


def _normalise_deductible_text(plan: Column) -> Column:
    def cast_display_string(deductible: Column) -> Column:
        display_string = deductible["display_string"]
        text = F.when(display_string.isNull(), "").otherwise(
            display_string.cast("string")
        )
        return deductible.withField("display_string", text)

    return plan.withField(
        "deductibles", F.transform(plan["deductibles"], cast_display_string)
    )


def row_count_columns() -> dict[str, Column]:
    """Return expressions that count the benefit and deductible rows a decoded page produces."""

    def count_nested(items: Column, *path: str) -> Column:
        if not path:
            return F.size(coalesce_array(items))
        return F.aggregate(
            coalesce_array(items),
            F.lit(0),
            lambda acc, item: acc + count_nested(item[path[0]], *path[1:]),
        )

    return {
        "n_benefit_rows": count_nested(F.col("plans"), "benefits", "cost_sharings"),
        "n_deductible_rows": count_nested(F.col("plans"), "deductibles"),
    }


def explode_plans(pages: DataFrame, *keep: str) -> DataFrame:
    """Return one row per plan with the page key, ``keep``, ``plan_pos`` and the plan's fields."""
    plans = pages.select(
        *PAGE_KEY, *keep, F.posexplode("plans").alias("plan_pos", "plan")
    )
    return plans.select(*PAGE_KEY, *keep, "plan_pos", "plan.*")


def explode_plans_outer(pages: DataFrame, *keep: str) -> DataFrame:
    """Like :func:`explode_plans`, but emit a row with a null ``plan_pos`` for pages without plans.

    Failed pages keep the columns needed by :func:`planlens.sources.pages.select_error_rows`. Use
    this layout to persist decoded pages, since rows stay small regardless of page size.
    """
    page_cols = (*PAGE_KEY, *keep, "http_status", "error_kind", "body")
    exploded_plan = F.posexplode_outer("plans").alias("plan_pos", "plan")
    return (
        clear_valid_page_bodies(pages)
        .select(*page_cols, exploded_plan)
        .select(*page_cols, "plan_pos", "plan.*")
    )


def flatten_raw_plans(raw_pages: DataFrame, fields: StructType) -> DataFrame:
    """Deduplicate and decode raw pages, then apply :func:`explode_plans`."""
    return explode_plans(decode_for_tables(deduplicate_pages(raw_pages), fields))


def benefit_rows(plans: DataFrame, *keep: str) -> DataFrame:
    """Return ``keep`` and the benefit columns, one row per plan, benefit and cost sharing."""
    return (
        plans.withColumn("benefit", F.explode("benefits"))
        .withColumn("sharing", F.explode("benefit.cost_sharings"))
        .select(
            *keep,
            F.col("id").cast("string").alias("plan_id"),
            F.col("name").alias("plan_name"),
            "premium",
            F.col("benefit.type").alias("benefit_type"),
            F.col("benefit.name").alias("benefit_name"),
            "benefit.covered",
            "sharing.network_tier",
            F.col("sharing.copay_amount").alias("copay"),
            "sharing.coinsurance_rate",
            "sharing.display_string",
        )
    )


def deductible_rows(plans: DataFrame, *keep: str) -> DataFrame:
    """Return ``keep`` and the deductible columns, one row per plan and deductible."""
    display_string = F.col("deductible.display_string")
    return plans.withColumn("deductible", F.explode("deductibles")).select(
        *keep,
        F.col("id").cast("string").alias("plan_id"),
        "deductible.network_tier",
        F.col("deductible.type").alias("deductible_type"),
        F.col("deductible.amount").alias("deductible_amount"),
        "deductible.family_cost",
        F.when(F.isnull("deductible"), "")
        .otherwise(display_string)
        .alias("display_string"),
    )


def flatten_benefits(raw_pages: DataFrame) -> DataFrame:
    """Build the benefits table from raw pages."""
    return benefit_rows(flatten_raw_plans(raw_pages, BENEFIT_FIELDS), "search_id")


def flatten_deductibles(raw_pages: DataFrame) -> DataFrame:
    """Build the deductibles table from raw pages."""
    return deductible_rows(flatten_raw_plans(raw_pages, DEDUCTIBLE_FIELDS), "search_id")


def with_prior_plan_count(pages: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Add ``n_before``, the number of plans on earlier pages of the same search.

    ``pages`` must be deduplicated pages derived from ``raw_pages``.
    """
    is_skewed = has_large_group(raw_pages, "search_id")
    return add_running_aggregates(
        pages, ["search_id"], ["page_no"], split=is_skewed, n_before=total("n_plans")
    )


def deduplicate_pages_with_offsets(raw_pages: DataFrame) -> DataFrame:
    """Deduplicate pages and add ``n_before``, the number of plans preceding each non-empty page."""
    prior_counts = with_prior_plan_count(
        get_page_metadata(raw_pages).filter(F.col("n_plans") > 0), raw_pages
    )
    return join_prior_plan_count(deduplicate_pages(raw_pages), prior_counts)


def join_prior_plan_count(df: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Add ``n_before`` from ``prior_counts`` to the wide rows of ``df`` by page key.

    ``n_before`` almost always equals the page offset, so only the mismatches are joined.
    """
    mismatches = measured(
        prior_counts.filter("n_before != page_offset").select(*PAGE_KEY, "n_before")
    )
    candidates, remaining = split_by_candidate_keys(df, mismatches.select(*PAGE_KEY))
    return (
        candidates.join(mismatches, list(PAGE_KEY), "left")
        .unionByName(remaining, allowMissingColumns=True)
        .withColumn("n_before", F.coalesce("n_before", "page_offset"))
    )


def collect_plans(raw_pages: DataFrame) -> DataFrame:
    """Return each plan as a JSON document, with a zero-based ``arrival_no`` within its search."""
    plans = decode_pages(
        deduplicate_pages_with_offsets(raw_pages), struct_of(id=TEXT)
    ).select(
        *PAGE_KEY,
        "n_before",
        "plans.id",
        F.posexplode(plan_documents()).alias("plan_pos", "plan_json"),
    )
    return plans.select(
        *PAGE_KEY,
        "plan_pos",
        (F.col("n_before") + F.col("plan_pos")).alias("arrival_no"),
        F.get("id", "plan_pos").alias("plan_id"),
        "plan_json",
    )
