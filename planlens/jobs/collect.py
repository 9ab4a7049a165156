"""Plan extraction jobs. Replay jobs read recorded API responses from ``raw_pages``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from planlens import codes
from planlens.quality import rules
from planlens.sinks.files import write_parquet
from planlens.sources import extraction, search_requests
from planlens.sources.replay import ReplayTransport
from planlens.sources.service import PlanSearchService
from planlens.sources.tables import read_table
from planlens.storage import resolve_output_dir

DEFAULT_DROP_KEYS = ("benefits", "notes", "Premium", "rating.source")


def _load_replay(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ReplayTransport]:
    transport = ReplayTransport(read_table(spark, data_dir, "raw_pages"))
    return transport.recorded(read_table(spark, data_dir, "searches")), transport


def build_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request for the first page of every search."""
    return search_requests.build_search_requests(
        read_table(spark, data_dir, "searches")
    )


def fetch_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the recorded searches page by page, land the responses and return the request log."""
    landing_dir = extraction.new_landing_dir(resolve_output_dir(spark, out_dir))
    return extraction.request_log(
        extraction.crawl(*_load_replay(spark, data_dir), landing_dir)
    )


def extract_plan_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the full extraction, write its tables and return a per-search summary."""
    return extraction.extract(
        *_load_replay(spark, data_dir), resolve_output_dir(spark, out_dir)
    ).summary


def crawl_and_clean_plans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop: Sequence[str] = DEFAULT_DROP_KEYS,
    max_delay: float = 300.0,
) -> DataFrame:
    """Replay a crawl, write the plans table without the ``drop`` keys, and report on each page."""
    out_dir = resolve_output_dir(spark, out_dir)
    return extraction.crawl_and_clean(
        *_load_replay(spark, data_dir), out_dir, drop, max_delay
    )


def resume_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Replay a crawl ``runs`` times, each run resuming the previous run's failed searches."""
    if runs < 1:
        raise ValueError("runs must be at least 1")
    searches_df, transport = _load_replay(spark, data_dir)
    landing_dir = extraction.new_landing_dir(resolve_output_dir(spark, out_dir))
    for _ in range(runs):
        landed_df = extraction.crawl(searches_df, transport, landing_dir)
    return extraction.crawl_status(landed_df)


def extract_from_live_service(
    spark: SparkSession,
    data_dir: str,
    service: PlanSearchService,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    batch_size: int = 50_000,
    max_delay: float = 300.0,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Extract plans from the live service, skipping invalid searches and same-day duplicates.

    The returned summary has a row for every search, including its validation ``status``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    searches_df = read_table(spark, data_dir, "searches")
    validated_df = write_parquet(
        rules.validate_searches(searches_df), f"{out_dir}/checked_searches"
    )
    accepted_df = rules.filter_searches_by_status(validated_df, "accepted")
    result = extraction.extract(
        accepted_df,
        service.transport(),
        out_dir,
        landing_dir,
        batch_size,
        max_delay,
        drop,
    )
    status_df = validated_df.select("search_id", "status", "problems", "repeat_of")
    skipped_defaults = dict.fromkeys(result.summary.columns[1:], 0) | {
        "complete": False
    }
    return status_df.join(result.summary, "search_id", "left").fillna(skipped_defaults)


def extract_place(
    spark: SparkSession,
    fips: str,
    state: str,
    zipcode: str,
    service: PlanSearchService,
    out_dir: str,
    year: int = codes.DEFAULT_YEAR,
) -> DataFrame:
    """Extract the plans for one location and year from the live service."""
    search_params = (fips, state, zipcode, year)
    result = extraction.extract_place(
        spark, *search_params, transport=service.transport(), out_dir=out_dir
    )
    return result.summary
