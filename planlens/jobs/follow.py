"""Streaming jobs over ``raw_pages``.

Each job processes the files that have arrived since its last run with the same ``out_dir``, then
stops. To run one continuously, see :meth:`planlens.streaming.base.PageJob.start`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planlens.sources.tables import read_table, table_path
from planlens.storage import resolve_output_dir
from planlens.streaming.base import read_page_stream
from planlens.streaming.coverage import CountyCoverage, CoverageLossAlerts
from planlens.streaming.ingest import PageIngest
from planlens.streaming.monitors import ErrorRates, SearchCompletion


def _stream_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_page_stream(spark, table_path(data_dir, "raw_pages"))


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten incoming pages exactly once, and return the number of rows added per page."""
    return PageIngest(spark, resolve_output_dir(spark, out_dir)).catch_up(
        _stream_raw_pages(spark, data_dir)
    )


def stream_error_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count API responses and errors per hour."""
    return ErrorRates(spark, resolve_output_dir(spark, out_dir)).catch_up(
        _stream_raw_pages(spark, data_dir)
    )


def stream_search_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track whether each search is complete and, if not, which offset is missing."""
    return SearchCompletion(spark, resolve_output_dir(spark, out_dir)).catch_up(
        _stream_raw_pages(spark, data_dir)
    )


def stream_county_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a per-county count of plans with full mental-health coverage."""
    read_searches = partial(read_table, spark, data_dir, "searches")
    job = CountyCoverage(spark, resolve_output_dir(spark, out_dir), read_searches)
    return job.catch_up(_stream_raw_pages(spark, data_dir))


def stream_coverage_loss_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a page shows that a plan has lost a previously covered mental-health benefit."""
    benefits_df = read_table(spark, data_dir, "stored_benefits")
    job = CoverageLossAlerts(spark, resolve_output_dir(spark, out_dir), benefits_df)
    return job.catch_up(_stream_raw_pages(spark, data_dir))
