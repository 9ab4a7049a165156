"""Decode and deduplicate landed API responses.

A response is a valid page if its HTTP status is below 400 and its body is a single JSON object
without an ``error`` key. The landed data may contain duplicates. The body is by far the largest
column, so jobs decode only the fields they need, before any shuffle. Jobs with a narrow result
deduplicate after decoding; the others start from :func:`deduplicate_pages`.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from planlens.functions.columns import evaluate_once, coalesce_array
from planlens.functions.json_text import (
    extract_array,
    elements,
    last_per_key,
    parse_object,
)
from planlens.operators.keyed import split_by_candidate_keys
from planlens.schemas import VARIANT, LONG, PAGE_KEY, TEXT, struct_of
from planlens.session import apply_required_settings
from planlens.storage import measured

NO_FIELDS = struct_of()
VARIANT_MAP = MapType(TEXT, VARIANT)


def decode_pages(
    raw_pages: DataFrame, plan_fields: StructType | MapType = NO_FIELDS
) -> DataFrame:
    """Add ``error_kind``, ``total``, ``plans`` and ``n_plans`` to each response.

    ``error_kind`` is null for a valid page, otherwise the first of ``http``, ``malformed`` and
    ``api`` that applies. ``plans`` holds the ``plan_fields`` of each plan or, for a map type, all
    of its keys in source order. Non-object elements are null, and the array is empty for a failed
    response. ``total`` is the total result count reported by the page: 0 if it is not a JSON
    integer, and null for a failed response. For duplicate JSON keys, the last value is used.
    """
    apply_required_settings(raw_pages.sparkSession)
    is_http_ok = F.coalesce(F.col("http_status") < 400, F.lit(False))
    page = F.when(is_http_ok, _parsed_body(plan_fields))
    parsed = raw_pages.withColumn("page", evaluate_once(page))
    is_valid = F.col("page").isNotNull() & F.col("page.error").isNull()
    plans = coalesce_array(F.when(is_valid, F.col("page.plans")))
    plans_with_unique_keys = (
        F.transform(plans, last_per_key) if isinstance(plan_fields, MapType) else plans
    )
    error_kind = (
        F.when(~is_http_ok, "http")
        .when(F.col("page").isNull(), "malformed")
        .when(~is_valid, "api")
    )
    return parsed.withColumns(
        {
            "error_kind": error_kind,
            "total": F.when(is_valid, F.zeroifnull("page.total")),
            "plans": plans_with_unique_keys,
            "n_plans": F.size(plans).cast("long"),
        }
    ).drop("page")


@cache
def _parsed_body(plan_fields: StructType | MapType) -> Column:
    """Return the expression that parses ``body``.

    Cached, like the other parsing expressions, because building one takes thousands of calls.
    """
    return parse_object(
        F.col("body"),
        struct_of(error=VARIANT, total=LONG, plans=ArrayType(plan_fields)),
    )


def is_valid_page() -> Column:
    """Return a predicate that is true if a decoded response is a valid page."""
    return F.col("error_kind").isNull()


def deduplicate_by_page_key(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the page key and ``columns``, deduplicated by page key."""
    return pages.select(*PAGE_KEY, *columns).dropDuplicates(list(PAGE_KEY))


def deduplicate_pages(
    raw_pages: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Deduplicate responses by page key, keeping all columns and excluding keys in ``known``.

    Duplicates are detected from the key columns alone, so only candidate pages are shuffled.
    """
    keys = raw_pages.select(*PAGE_KEY)
    if known is not None:
        keys = keys.union(known.select(*PAGE_KEY))
    duplicate_keys = (
        keys.groupBy(*PAGE_KEY).count().filter(F.col("count") > 1).select(*PAGE_KEY)
    )
    candidates, unique_pages = split_by_candidate_keys(raw_pages, duplicate_keys)
    if known is not None:
        candidates = candidates.join(known, list(PAGE_KEY), "left_anti")
    return unique_pages.unionByName(candidates.dropDuplicates(list(PAGE_KEY)))


def join_response_bodies(df: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Inner join ``http_status`` and ``body`` by page key to ``df``, a narrow, materialized input.

    Unreferenced bodies are never shuffled. Referenced ones also avoid the shuffle if Spark can
    broadcast ``df``.
    """
    pages = deduplicate_pages(raw_pages.select(*PAGE_KEY, "http_status", "body"))
    candidates, _ = split_by_candidate_keys(pages, df.select(*PAGE_KEY))
    return candidates.join(df, list(PAGE_KEY))


def get_page_metadata(raw_pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each distinct response's offset, error kind, plan count, total and ``extra_cols``."""
    metadata_cols = ("page_offset", "error_kind", "n_plans", "total")
    return deduplicate_by_page_key(decode_pages(raw_pages), *metadata_cols, *extra_cols)


def aggregate_search_outcomes(
    page_metadata: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the output of :func:`get_page_metadata` by search.

    ``total`` comes from the last valid page. A search is ``full`` if its valid pages contain at
    least that many plans, regardless of any failed requests.
    """
    return (
        page_metadata.groupBy("search_id")
        .agg(
            F.sum("n_plans").alias("collected"),
            F.max_by("total", F.when(is_valid_page(), F.col("page_no"))).alias("total"),
            F.bool_or(~is_valid_page()).alias("had_error"),
            *aggregates,
        )
        .withColumn(
            "full", F.coalesce(F.col("collected") >= F.col("total"), F.lit(False))
        )
    )


def split_error_pages(raw_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid raw pages and the failed responses with ``error_kind``, both deduplicated."""
    error_pages = measured(
        select_error_rows(decode_pages(raw_pages)).dropDuplicates(list(PAGE_KEY))
    )
    return deduplicate_pages(raw_pages, known=error_pages), error_pages


def clear_valid_page_bodies(pages: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid decoded pages, keeping it only for failed responses.

    This must be a separate step: lambdas in the same projection would read the nulled body.
    """
    return pages.withColumn("body", F.when(~is_valid_page(), F.col("body")))


def select_error_rows(pages: DataFrame) -> DataFrame:
    """Return the failed responses in decoded ``pages`` with their original bodies."""
    return pages.filter(~is_valid_page()).select(
        *PAGE_KEY, "http_status", "error_kind", "body"
    )


@cache
def plan_documents() -> Column:
    """Return each element of a decoded page's plans array as a JSON string with all its keys."""
    body = F.when(F.col("n_plans") > 0, F.col("body"))
    all_objects = F.forall("plans", F.isnotnull)
    return coalesce_array(
        F.when(all_objects, extract_array(body, "plans")).otherwise(
            elements(body, "plans")
        )
    )


@cache
def plan_cells() -> Column:
    """Return each plan of a decoded page as a string-to-string map, preserving key order."""
    body = F.when(F.col("n_plans") > 0, F.col("body"))
    plans = parse_object(body, struct_of(plans=ArrayType(MapType(TEXT, TEXT))))["plans"]
    return F.transform(coalesce_array(plans), last_per_key)


def parse_pages(raw_pages: DataFrame) -> DataFrame:
    """Return one row per distinct valid page, with ``total`` and ``plans`` as JSON documents."""
    pages = decode_pages(deduplicate_pages(raw_pages)).filter(is_valid_page())
    return pages.select(
        *PAGE_KEY, "page_offset", "total", plan_documents().alias("plans")
    )
