"""Build the stored tables from raw pages, so that every analysis can run on a fresh crawl."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.schemas import PAGE_KEY, TABLE_SCHEMAS
from planlens.session import run_concurrently
from planlens.sinks.files import write_parquet
from planlens.sources.flatten import (
    benefit_rows,
    deductible_rows,
    explode_plans_outer,
    join_prior_plan_count,
    with_prior_plan_count,
)
from planlens.sources.pages import deduplicate_pages
from planlens.sources.tables import STORED_TABLES, table_path
from planlens.sources.typed_tables import decode_plan_fields, select_typed_plans
from planlens.storage import measured


def decoded_answers(raw_pages: DataFrame, plan_id: Column) -> DataFrame:
    """Deduplicate and decode pages, then apply :func:`explode_plans_outer`.

    The result is materialized to avoid reparsing. ``plan_id`` is the expression that converts the
    variant ``id`` column to a string.
    """
    pages = decode_plan_fields(deduplicate_pages(raw_pages))
    return measured(
        explode_plans_outer(pages, "page_offset", "n_plans").withColumn("id", plan_id)
    )


def explode_numbered_plans(decoded: DataFrame) -> DataFrame:
    """Return the plan rows from :func:`decoded_answers`, with ``plan_pos`` numbered per search."""
    pages = decoded.filter(F.col("plan_pos") == 0).select(
        *PAGE_KEY, "page_offset", "n_plans"
    )
    plans = join_prior_plan_count(
        decoded.filter(F.isnotnull("plan_pos")), with_prior_plan_count(pages, pages)
    )
    position = (F.col("n_before") + F.col("plan_pos")).cast("int")
    return plans.withColumn("plan_pos", position).drop("page_no", "n_before")


def store_plan_tables(raw_pages: DataFrame, data_dir: str) -> list[DataFrame]:
    """Build the ``STORED_TABLES`` from valid pages, write them to ``data_dir`` and return them."""
    decoded = decoded_answers(raw_pages, F.col("id").cast("string"))
    plans = select_typed_plans(explode_numbered_plans(decoded), "search_id", "plan_pos")
    child_tables = benefit_rows(decoded, "search_id"), deductible_rows(
        decoded, "search_id"
    )
    return write_stored_tables((plans, *child_tables), data_dir)


def write_stored_tables(
    tables: Sequence[DataFrame], data_dir: str, *extra: str
) -> list[DataFrame]:
    """Write plans, benefits and deductibles as the ``STORED_TABLES``, including ``extra`` columns."""
    writes = (
        partial(
            write_parquet,
            df.select(*TABLE_SCHEMAS[name].names, *extra),
            table_path(data_dir, name),
        )
        for name, df in zip(STORED_TABLES, tables)
    )
    return run_concurrently(tables[0].sparkSession, *writes)
