"""Jobs that load persistent tables. Each is safe to rerun with the same ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.plans import premiums
from planlens.schemas import LISTING_COLUMNS
from planlens.sinks import archive, stored
from planlens.sinks.current import CurrentBenefits, CurrentPlans
from planlens.sinks.files import write_parquet
from planlens.sinks.warehouse import Warehouse
from planlens.sources import old_csv
from planlens.sources.tables import STORED_TABLES, read_table, read_tables, table_path
from planlens.storage import find_paths, resolve_output_dir


def store_plan_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the stored tables used by the analysis jobs from raw pages, and return the plans.

    The tables and the searches are written to ``out_dir/stored``, usable as a ``data_dir``.
    """
    stored_dir = f"{resolve_output_dir(spark, out_dir)}/stored"
    searches_df, raw_pages_df = read_tables(spark, data_dir, "searches", "raw_pages")
    write_parquet(searches_df, table_path(stored_dir, "searches"))
    plans_df, *_ = stored.store_plan_tables(raw_pages_df, stored_dir)
    issuer_cols = (
        F.col("issuer")[field].alias(f"issuer_{field}") for field in ("id", "name")
    )
    return plans_df.select(*LISTING_COLUMNS, *issuer_cols)


def backfill_plan_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate raw pages, legacy CSV files and stored tables, and return row counts per plan.

    ``out_dir/archive`` is usable as an analysis job's ``data_dir``. Any searches are copied there.
    """
    archive_dir = f"{resolve_output_dir(spark, out_dir)}/archive"
    if find_paths(spark, table_path(data_dir, "searches")):
        write_parquet(
            read_table(spark, data_dir, "searches"), table_path(archive_dir, "searches")
        )
    tables = read_tables(spark, data_dir, "raw_pages", "csv_files", *STORED_TABLES)
    return archive.backfill_plan_archive(*tables, archive_dir)


def load_plan_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, passes: int = 2
) -> DataFrame:
    """Load the completed searches into the warehouse and return counts of its contents.

    Later passes are incremental: each loads only the pages that arrived during the previous one.
    """
    warehouse = Warehouse(spark, f"{resolve_output_dir(spark, out_dir)}/warehouse")
    for _ in range(passes):
        warehouse.load(*read_tables(spark, data_dir, "searches", "raw_pages"))
    return warehouse.contents()


def upsert_current_plans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert stored and new plans, keeping the latest name and premium per location and year."""
    searches_df, plans_df, raw_pages_df = read_tables(
        spark, data_dir, "searches", "stored_plans", "raw_pages"
    )
    current_plans = CurrentPlans(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_plans"
    )
    current_plans.merge_stored(searches_df, plans_df)
    current_plans.merge_pages(searches_df, raw_pages_df)
    return current_plans.read()


def replace_place_benefits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each location's benefits from its latest search, and report the search used."""
    current_benefits = CurrentBenefits(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_benefits"
    )
    current_benefits.replace(
        *read_tables(spark, data_dir, "searches", "raw_pages", "stored_benefits")
    )
    return current_benefits.slots()


def import_old_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import legacy benefit and deductible CSV files as typed tables, and return the benefits."""
    csv_files_df = read_table(spark, data_dir, "csv_files")
    benefits_df, _ = old_csv.import_old_csv_files(
        csv_files_df, resolve_output_dir(spark, out_dir)
    )
    return benefits_df


def recover_benefits_from_plans_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild complete benefit rows from the nested values in legacy plan CSV files."""
    csv_files_df = read_table(spark, data_dir, "csv_files")
    return old_csv.recover_benefits_from_plans_csv(
        csv_files_df, resolve_output_dir(spark, out_dir)
    )


def premium_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the premium history per plan and location with validity periods (SCD Type 2)."""
    history_df = premiums.premium_history(
        *read_tables(spark, data_dir, "searches", "stored_plans")
    )
    return write_parquet(
        history_df, f"{resolve_output_dir(spark, out_dir)}/premium_history"
    )
