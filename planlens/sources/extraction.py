"""End-to-end extraction pipeline: fetch, land, flatten and write."""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.columns import map_lookup
from planlens.functions.json_text import cast_variant_fields
from planlens.operators.keyed import latest_per_key
from planlens.quality.fields import (
    REQUIRED_FIELDS,
    suspect_plans_json,
    validate_suspect_plans,
)
from planlens.schemas import (
    DOUBLE,
    PAGE_KEY,
    PLACE_YEAR_KEY,
    TABLE_SCHEMAS,
    TEXT,
    struct_of,
    array_of_structs,
)
from planlens.session import run_concurrently
from planlens.sinks.batches import BatchTable
from planlens.sinks.files import write_csv, write_parquet
from planlens.sources import flatten
from planlens.sources.pages import (
    decode_pages,
    select_error_rows,
    plan_cells,
    clear_valid_page_bodies,
)
from planlens.sources.paging import (
    FIRST_REQUEST_DEFAULTS,
    LANDING_SCHEMA,
    Transport,
    fetch_pages,
)
from planlens.sources.search_requests import build_search_requests
from planlens.sources.tables import table_path, with_default_plan_year
from planlens.sources.wide_plans import (
    explode_plan_cells,
    pivot_cells_to_columns,
    drop_map_keys,
)
from planlens.storage import measured

TABLE_FIELDS = array_of_structs(
    id=TEXT,
    name=TEXT,
    premium=DOUBLE,
    benefits=flatten.BENEFITS_SCHEMA,
    deductibles=flatten.TEXT_DEDUCTIBLES_SCHEMA,
)


@dataclass(frozen=True)
class ExtractionResult:
    """An extraction's three output tables, per-search summary and landing directory."""

    benefits: DataFrame
    deductibles: DataFrame
    plans: DataFrame
    summary: DataFrame
    landing_dir: str


def extract(
    searches: DataFrame,
    transport: Transport,
    out_dir: str,
    landing_dir: str | None = None,
    batch_size: int | None = None,
    max_delay: float = math.inf,
    drop: Sequence[str] = (),
) -> ExtractionResult:
    """Run ``searches`` and write the output tables to ``out_dir``, overwriting earlier runs.

    ``searches`` requires ``fips``, ``state`` and ``zipcode``; ``year``, ``search_id`` and
    ``requested_at`` are added if missing. The outputs are the three CSV tables plus ``errors``,
    ``violations`` and ``summary`` in Parquet. A failed search keeps its earlier pages and does not
    affect other searches. Keys listed in ``drop`` are excluded from the plans table.

    Searches and raw responses are stored in ``landing_dir``, which defaults to a new directory
    under ``out_dir/landing`` and can be used as the data directory for jobs that read pages. Pass
    the same directory to resume an extraction: only missing pages are fetched. See :func:`crawl`
    for ``batch_size`` and ``max_delay``.
    """
    landing_dir = landing_dir or new_landing_dir(out_dir)
    registered_searches = _register_searches(searches, landing_dir)
    responses = crawl(
        registered_searches,
        transport,
        landing_dir,
        batch_size=batch_size,
        max_delay=max_delay,
    )
    pages = _decode_and_materialize(responses)
    benefits = flatten.benefit_rows(flatten.explode_plans(pages), "search_id")
    deductibles = flatten.deductible_rows(flatten.explode_plans(pages), "search_id")
    plans, summary, *_ = run_concurrently(
        searches.sparkSession,
        partial(_export_plans, pages, drop, out_dir),
        partial(write_parquet, _summarise_searches(pages), f"{out_dir}/summary"),
        partial(write_csv, benefits, f"{out_dir}/{codes.BENEFITS_CSV}"),
        partial(write_csv, deductibles, f"{out_dir}/{codes.DEDUCTIBLES_CSV}"),
        partial(write_parquet, select_error_rows(pages), f"{out_dir}/errors"),
        lambda: write_parquet(validate_suspect_plans(pages), f"{out_dir}/violations"),
    )
    return ExtractionResult(benefits, deductibles, plans, summary, landing_dir)


def crawl_and_clean(
    searches: DataFrame,
    transport: Transport,
    out_dir: str,
    drop: Sequence[str] = (),
    max_delay: float = 300.0,
    batch_size: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Crawl, write only the plans table without the ``drop`` keys, and return a per-request report.

    The report contains each response's ``progress`` message and the number of plan keys kept and
    dropped; all three are null for a failed response. Progress messages can be read from
    :func:`get_landing_table` while the crawl is running. See :func:`extract` for the other
    arguments.
    """
    landing_dir = landing_dir or new_landing_dir(out_dir)
    registered_searches = _register_searches(searches, landing_dir)
    responses = crawl(
        registered_searches,
        transport,
        landing_dir,
        batch_size=batch_size,
        max_delay=max_delay,
    )
    decoded = decode_pages(responses, struct_of(premium=DOUBLE))
    pages = measured(
        decoded.select(*PAGE_KEY, "progress", "plans", plan_cells().alias("cells"))
    )
    _export_plans(pages, drop, out_dir)

    def count_keys(excluded_keys: Sequence[str]) -> Column:
        keys_per_plan = F.transform(
            "cells", lambda cells: F.map_keys(drop_map_keys(cells, excluded_keys))
        )
        count = F.size(F.flatten(F.array_compact(keys_per_plan))).cast("long")
        return F.when(F.isnotnull("progress"), count)

    n_kept = count_keys(drop)
    n_dropped = count_keys(()) - count_keys(drop)
    return pages.select(
        *PAGE_KEY, "progress", n_kept.alias("n_kept"), n_dropped.alias("n_dropped")
    )


def new_landing_dir(out_dir: str) -> str:
    """Return a unique directory path under ``out_dir/landing``."""
    started_at = datetime.now(timezone.utc)
    return f"{out_dir}/landing/{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _decode_and_materialize(responses: DataFrame) -> DataFrame:
    """Materialize the columns the outputs need. Bodies are parsed once for fields, once for keys."""
    pages = flatten.decode_for_tables(responses, REQUIRED_FIELDS).select(
        *PAGE_KEY,
        "http_status",
        "error_kind",
        "stop_reason",
        "n_plans",
        "body",
        suspect_plans_json().alias("suspects"),
        plan_cells().alias("cells"),
        cast_variant_fields(F.col("plans"), TABLE_FIELDS).alias("plans"),
    )
    return measured(clear_valid_page_bodies(pages))


def _export_plans(pages: DataFrame, drop: Sequence[str], out_dir: str) -> DataFrame:
    plans = pivot_cells_to_columns(explode_plan_cells(pages, drop))
    write_csv(plans, f"{out_dir}/{codes.PLANS_CSV}")
    return plans


def extract_place(
    spark: SparkSession,
    fips: str,
    state: str,
    zipcode: str,
    year: int = codes.DEFAULT_YEAR,
    *,
    transport: Transport,
    out_dir: str,
    landing_dir: str | None = None,
) -> ExtractionResult:
    """Run :func:`extract` for a single place and year."""
    place = spark.createDataFrame(
        [(fips, state, zipcode, year)],
        "fips string, state string, zipcode string, year int",
    )
    return extract(place, transport, out_dir, landing_dir)


def _register_searches(places: DataFrame, landing_dir: str) -> DataFrame:
    """Append new places to the searches table in ``landing_dir`` and return the full table."""
    searches = with_default_plan_year(places)
    if "search_id" not in searches.columns:
        # Hash in the directory name so IDs are stable on resume but differ between extractions.
        hash_input = F.to_json(
            F.struct(*PLACE_YEAR_KEY, F.lit(PurePosixPath(landing_dir).name))
        )
        search_id = F.shiftrightunsigned(F.xxhash64(hash_input), 2)
        searches = searches.dropDuplicates(list(PLACE_YEAR_KEY)).withColumn(
            "search_id", search_id
        )
    if "requested_at" not in searches.columns:
        searches = searches.withColumn("requested_at", F.current_timestamp())

    search_table = BatchTable(
        places.sparkSession,
        table_path(landing_dir, "searches"),
        TABLE_SCHEMAS["searches"],
    )
    search_table.append(
        searches.join(search_table.read(), "search_id", "left_anti").to(
            TABLE_SCHEMAS["searches"]
        )
    )
    return search_table.read()


def crawl(
    searches: DataFrame,
    transport: Transport,
    landing_dir: str,
    max_pages: int | None = None,
    batch_size: int | None = None,
    max_delay: float = math.inf,
) -> DataFrame:
    """Fetch and land the pages missing from ``landing_dir``, and return all landed responses.

    The landed responses are the only checkpoint. New searches start at offset 0, and failed or
    paused searches resume where they stopped. A valid page is never requested again.

    A response is durable and readable within ``max_delay`` seconds: tasks send requests for half
    that time and then flush, leaving the other half for in-flight requests and the write. This
    also bounds how much is refetched when a task is lost. ``batch_size`` sets the approximate
    number of searches in progress at a time, which keeps the set of pending requests small.
    """
    if max_pages is not None and max_delay < math.inf:
        raise ValueError("A crawl takes max_pages or max_delay, not both")
    landing_table = get_landing_table(searches.sparkSession, landing_dir)
    requests = build_search_requests(searches).withColumns(
        {name: F.lit(value) for name, value in FIRST_REQUEST_DEFAULTS.items()}
    )
    if landing_table.finished():
        requests = _advance_requests(requests, landing_table.read(), retry=True)
    for pending in (
        _split_into_batches(requests, batch_size) if batch_size else [requests]
    ):
        while pending is not None:
            batch = landing_table.next_batch()
            landing_table.write(
                fetch_pages(pending, transport, max_pages, max_delay / 2), batch
            )
            pending = (
                _get_unsent_requests(pending, landing_table.read([batch]))
                if max_delay < math.inf
                else None
            )
    return landing_table.read()


def get_landing_table(spark: SparkSession, landing_dir: str) -> BatchTable:
    """Return the table of raw responses, which is safe to read while a crawl is writing to it."""
    return BatchTable(spark, table_path(landing_dir, "raw_pages"), LANDING_SCHEMA)


def _split_into_batches(requests: DataFrame, size: int) -> Iterator[DataFrame]:
    n_batches = max(math.ceil(requests.count() / size), 1)
    bucketed = requests.withColumn(
        "batch_no", F.pmod(F.xxhash64("search_id"), F.lit(n_batches))
    )
    materialized = measured(bucketed.hint("rebalance", "batch_no"), "batch_no")
    return (
        materialized.filter(F.col("batch_no") == n).drop("batch_no")
        for n in range(n_batches)
    )


def _get_unsent_requests(requests: DataFrame, responses: DataFrame) -> DataFrame | None:
    """Return the requests not sent before the task deadline, or None if there are none."""
    pending = _advance_requests(requests, responses, retry=False)
    return None if pending.isEmpty() else measured(pending)


def _advance_requests(
    requests: DataFrame, responses: DataFrame, retry: bool
) -> DataFrame:
    """Return the next request of each unfinished search, including failed ones only if ``retry``."""
    is_failed = F.col("stop_reason") == "error"
    next_cursor = F.struct(
        (F.col("page_no") + 1).alias("page_no"),
        (F.col("page_offset") + F.col("n_plans")).alias("page_offset"),
        F.when(is_failed, F.col("attempt") + 1).otherwise(1).alias("attempt"),
    )
    cursors = responses.select(
        "search_id", next_cursor.alias("following"), "stop_reason"
    )
    cursor_cols = (
        F.coalesce(f"following.{name}", name).alias(name)
        for name in FIRST_REQUEST_DEFAULTS
    )
    return (
        requests.join(
            latest_per_key(cursors, ["search_id"], ["following"]), "search_id", "left"
        )
        .filter((is_failed & retry) | F.isnull("stop_reason"))
        .select("search_id", "request", *cursor_cols)
    )


def crawl_status(responses: DataFrame) -> DataFrame:
    """Return the run, request and plan counts and the status of each search.

    The status is ``complete`` if the reported total was reached, ``stalled`` if an empty page came
    before that, ``failed`` if the latest response is an error, and ``paused`` if a run reached
    ``max_pages``.
    """
    status_by_stop_reason = {"done": "complete", "empty": "stalled", "error": "failed"}
    status = F.coalesce(
        map_lookup(status_by_stop_reason, F.max_by("stop_reason", "page_no")),
        F.lit("paused"),
    )
    return responses.groupBy("search_id").agg(
        F.count_distinct("batch").cast("int").alias("n_runs"),
        F.count("*").alias("n_requests"),
        F.sum("n_plans").alias("n_plans"),
        status.alias("status"),
    )


def request_log(responses: DataFrame) -> DataFrame:
    """Return one row per request sent, with the response size in bytes instead of the body."""
    body_bytes = F.octet_length("body").cast("long").alias("body_bytes")
    return responses.select(
        "search_id",
        "page_no",
        "page_offset",
        "http_status",
        body_bytes,
        "n_plans",
        "stop_reason",
    )


def _summarise_searches(pages: DataFrame) -> DataFrame:
    return pages.groupBy("search_id").agg(
        F.count("*").alias("n_requests"),
        F.sum("n_plans").alias("n_plans"),
        *(
            F.sum(count).alias(name)
            for name, count in flatten.row_count_columns().items()
        ),
        F.bool_or(F.col("stop_reason").eqNullSafe("done")).alias("complete"),
    )
