"""Data quality jobs for searches, API responses and stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planlens.quality import collection, fields, rules, stored
from planlens.session import run_concurrently
from planlens.sinks.files import write_parquet
from planlens.sources.tables import STORED_TABLES, read_table, read_tables, table_path
from planlens.storage import materialize, resolve_output_dir


def validate_searches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify searches as accepted, duplicate or invalid before any request is sent.

    Accepted searches are written to ``out_dir/accepted``, usable as an extraction's ``data_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    validated_df = materialize(
        rules.validate_searches(read_table(spark, data_dir, "searches"))
    )
    accepted_df = rules.filter_searches_by_status(validated_df, "accepted")
    write_parquet(accepted_df, table_path(f"{out_dir}/accepted", "searches"))
    invalid_df = rules.filter_searches_by_status(validated_df, "invalid", "problems")
    write_parquet(invalid_df, f"{out_dir}/quarantine/searches")
    return validated_df.select("search_id", "status", "problems", "repeat_of")


def validate_benefit_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid benefit rows, quarantine invalid ones, and return a per-rule report."""
    out_dir = resolve_output_dir(spark, out_dir)
    # Read without the declared schema, because the files' own schema is validated first.
    benefits_df = spark.read.parquet(table_path(data_dir, "stored_benefits"))
    valid_df, invalid_df = rules.split_benefit_rows(benefits_df)
    run_concurrently(
        spark,
        partial(write_parquet, valid_df, f"{out_dir}/valid_benefits"),
        partial(write_parquet, invalid_df, f"{out_dir}/quarantine/benefit_rows"),
    )
    return rules.benefit_rule_report(benefits_df)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields required for flattening that are missing or have the wrong type."""
    return fields.check_required_fields(read_table(spark, data_dir, "raw_pages"))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the response keys and JSON types at each nesting level, and when each first appeared."""
    return fields.response_schema_drift(read_table(spark, data_dir, "raw_pages"))


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's pagination progress as of each valid page."""
    return collection.page_progress(read_table(spark, data_dir, "raw_pages"))


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plans each search collected and whether it ran cleanly."""
    return collection.collection_summary(read_table(spark, data_dir, "raw_pages"))


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches with silent pagination errors."""
    return collection.paging_audit(read_table(spark, data_dir, "raw_pages"))


def refetch_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the locations and years whose latest fetch was incomplete.

    The list is written to ``out_dir/worklist``, usable as the next extraction's ``data_dir``.
    """
    searches_df, raw_pages_df = read_tables(spark, data_dir, "searches", "raw_pages")
    worklist_df = collection.refetch_worklist(searches_df, raw_pages_df)
    path = table_path(f"{resolve_output_dir(spark, out_dir)}/worklist", "searches")
    written_df = write_parquet(
        collection.convert_worklist_to_searches(worklist_df, searches_df), path
    )
    return written_df.select(*worklist_df.columns)


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches with missing or duplicate rows in the stored tables."""
    return stored.reconcile_stored_tables(*read_tables(spark, data_dir, *STORED_TABLES))


def parse_cost_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numbers in cost text and flag mismatches with the numeric columns."""
    return stored.parse_cost_text(read_table(spark, data_dir, "stored_benefits"))


def cost_sharing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benefits with conflicting cost-sharing terms for the same plan and plan year."""
    return stored.cost_sharing_conflicts(
        *read_tables(spark, data_dir, "searches", "stored_benefits")
    )


def premium_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3
) -> DataFrame:
    """Flag premiums that are outliers among comparable plans."""
    return stored.premium_outliers(
        *read_tables(spark, data_dir, "searches", "stored_plans"), factor
    )
