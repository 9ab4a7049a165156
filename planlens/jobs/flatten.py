"""Jobs that flatten raw pages into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from planlens import codes
from planlens.sinks.files import write_csv, write_parquet
from planlens.sources import flatten, pages, wide_plans
from planlens.sources.tables import read_table
from planlens.storage import measured, resolve_output_dir

DEFAULT_DROP_COLUMNS = ("issuer", "notes", "Premium", "rating.source")


def split_error_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid pages and error responses separately, and return the errors with their type."""
    out_dir = resolve_output_dir(spark, out_dir)
    valid_df, errors_df = pages.split_error_pages(
        read_table(spark, data_dir, "raw_pages")
    )
    write_parquet(valid_df, f"{out_dir}/good_pages")
    return write_parquet(errors_df, f"{out_dir}/errors")


def parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid page into its reported total and its plan documents."""
    return pages.parse_pages(read_table(spark, data_dir, "raw_pages"))


def collect_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's plan documents in arrival order, preserving all keys."""
    return flatten.collect_plans(read_table(spark, data_dir, "raw_pages"))


def discover_plan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in the plan documents, including their order and completeness."""
    return wide_plans.discover_plan_columns(read_table(spark, data_dir, "raw_pages"))


def plans_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per plan and one column per observed key, with nested values as JSON."""
    return wide_plans.plans_table(read_table(spark, data_dir, "raw_pages"))


def export_benefits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one CSV row per plan, benefit and cost sharing, and return those rows."""
    benefits_df = measured(
        flatten.flatten_benefits(read_table(spark, data_dir, "raw_pages"))
    )
    write_csv(benefits_df, f"{resolve_output_dir(spark, out_dir)}/{codes.BENEFITS_CSV}")
    return benefits_df


def export_deductibles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one CSV row per plan and deductible, and return those rows."""
    deductibles_df = measured(
        flatten.flatten_deductibles(read_table(spark, data_dir, "raw_pages"))
    )
    write_csv(
        deductibles_df, f"{resolve_output_dir(spark, out_dir)}/{codes.DEDUCTIBLES_CSV}"
    )
    return deductibles_df


def export_plans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Write the plans as CSV with one column per observed key, and return the standard columns."""
    plans_df = measured(
        wide_plans.landed_cells(read_table(spark, data_dir, "raw_pages"), drop)
    )
    write_csv(
        wide_plans.pivot_cells_to_columns(plans_df),
        f"{resolve_output_dir(spark, out_dir)}/{codes.PLANS_CSV}",
    )
    return wide_plans.plans_overview(plans_df)


def clean_plans(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DEFAULT_DROP_COLUMNS
) -> DataFrame:
    """Drop the given columns from the stored plans, ignoring any that don't exist."""
    return wide_plans.drop_columns(read_table(spark, data_dir, "stored_plans"), columns)
