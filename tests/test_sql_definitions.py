"""Tests that every job expressible in SQL matches its reference SQL definition."""

import pytest

from planlens.cli import get_all_jobs
from planlens.sql_definitions import sql_definitions
from tests.comparing import assert_tables_equal, query_arrow_table

JOBS = get_all_jobs()
SQL_STATEMENTS = sql_definitions()

SKEW_RESISTANT_JOBS = [
    "deductible_percentiles",
    "discover_plan_columns",
    "fetch_pages",
    "issuer_scorecard",
    "page_by_premium",
    "page_progress",
    "paging_audit",
    "plan_entries_and_exits",
    "plan_premium_spread",
    "premium_history",
    "premium_outliers",
    "premium_visit_cost_frontier",
    "premium_yearly_change",
    "refetch_worklist",
    "standard_design_comparison",
    "store_plan_tables",
    "therapy_year_cost",
]


def assert_job_matches_sql(spark, job_name: str, data_dir: str) -> int:
    expected = query_arrow_table(data_dir, SQL_STATEMENTS[job_name])
    assert_tables_equal(JOBS[job_name](spark, data_dir).toArrow(), expected)
    return len(expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql(spark, name, data_dir):
    assert assert_job_matches_sql(spark, name, data_dir) > 0


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", SKEW_RESISTANT_JOBS)
def test_job_matches_sql_when_skewed_groups_are_split(
    spark, name, odd_dir, as_on_a_cluster
):
    assert_job_matches_sql(spark, name, odd_dir)
