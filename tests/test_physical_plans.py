"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from planlens.jobs import analyse, check, collect
from planlens.operators import keyed
from planlens.operators.keyed import join_null_safe, split_by_candidate_keys
from planlens.plans import coverage, lookups
from planlens.quality.collection import collection_summary
from planlens.sources.flatten import flatten_benefits
from planlens.sources.pages import parse_pages, join_response_bodies
from planlens.sources.tables import read_table, table_path
from planlens.sources.wide_plans import get_ordered_keys, landed_cells
from planlens.storage import measured
from tests.builders import rows_of, settings


@pytest.fixture
def explain(spark, capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def raw_pages(spark, sample_dir):
    return spark.read.parquet(table_path(sample_dir, "raw_pages"))


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (analyse.filter_by_search, "In(search_id"),
        (analyse.filter_mental_health, "In(benefit_type"),
        (analyse.filter_standard_designs, "In(design_type"),
        (analyse.lookup_plan, "EqualTo(plan_id"),
    ],
)
def test_lookups_push_down_predicates_without_shuffling(
    spark, sample_dir, explain, job, pushed
):
    plan = explain(job(spark, sample_dir))
    assert pushed in plan and "Exchange" not in plan


def test_search_filter_falls_back_to_semi_join_above_id_limit(
    spark, odd_dir, explain, monkeypatch
):
    expected = rows_of(analyse.filter_by_search(spark, odd_dir))
    monkeypatch.setattr(lookups, "MAX_FILTER_IDS", 2)
    joined_df = analyse.filter_by_search(spark, odd_dir)
    assert "LeftSemi" in explain(joined_df) and rows_of(joined_df) == expected


@pytest.mark.parametrize(
    "job", [analyse.page_by_premium, analyse.cheapest_full_coverage]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, explain, job):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", explain(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        collect.build_search_requests,
        check.paging_audit,
        analyse.mental_health_summary,
        analyse.mental_health_parity,
        analyse.county_coverage_gaps,
        analyse.issuer_scorecard,
        analyse.approx_distinct_offers,
    ],
)
def test_tables_are_scanned_once_with_long_text_columns_pruned(
    spark, sample_dir, explain, job
):
    plan = explain(job(spark, sample_dir))
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", plan)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search(r"ReadSchema: .*(notes|display_string|benefit_name)", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_page_summaries_do_not_shuffle_response_bodies(
    spark, sample_dir, raw_pages, explain
):
    report_df = coverage.mental_health_report(
        read_table(spark, sample_dir, "searches"), raw_pages
    )
    for df in (collection_summary(raw_pages), report_df):
        plan = explain(df)
        assert shuffled_columns(plan) and "body" not in str(shuffled_columns(plan))
        assert sum("from_json" in line for line in plan.splitlines()) == 1


def count_shuffled_payload_rows(df, explain) -> int:
    """Run the query and count shuffled rows that carry payload columns, not just keys and counts."""
    df.toArrow()
    tree, details = explain(df).split("\n\n", 1)
    stages = re.findall(
        r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([\d.E+]+)", tree
    )
    outputs = {
        n: re.search(rf"\({n}\) ShuffleQueryStage\nOutput.*", details)[0]
        for n, _ in stages
    }
    payload_pattern = "body|first|plans|cells"
    return sum(
        int(float(row_count))
        for n, row_count in stages
        if re.search(payload_pattern, outputs[n])
    )


@pytest.mark.parametrize("flatten", [flatten_benefits, parse_pages, landed_cells])
def test_only_duplicate_pages_are_shuffled(raw_pages, explain, flatten):
    n_duplicates = (
        raw_pages.count() - raw_pages.select("search_id", "page_no").distinct().count()
    )
    assert (
        0 < count_shuffled_payload_rows(flatten(raw_pages), explain) <= 2 * n_duplicates
    )


def test_plan_column_discovery_reads_keys_but_not_cells(raw_pages, explain):
    [read_schema] = re.findall(
        "ReadSchema.*", explain(get_ordered_keys(measured(landed_cells(raw_pages))))
    )
    assert "keys" in read_schema and "cells" not in read_schema


def test_unmatched_pages_are_filtered_before_shuffle_join(spark, raw_pages, explain):
    keys_df = measured(raw_pages.select("search_id", "page_no").limit(3))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0
            < count_shuffled_payload_rows(
                join_response_bodies(keys_df, raw_pages), explain
            )
            < raw_pages.count() / 5
        )


def test_saturated_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", 8)
    candidates, non_matches = map(
        rows_of, split_by_candidate_keys(spark.range(2000), spark.range(100))
    )
    assert candidates[:100] == rows_of(spark.range(100)) and 100 < len(candidates) < 500
    assert sorted(candidates + non_matches) == rows_of(spark.range(2000))


def test_joining_aggregate_back_on_hot_key_uses_skew_join(spark, explain):
    key = F.when(F.col("id") % 3 > 0, F.col("id"))
    skewed_df = spark.range(0, 30_000, numPartitions=8).select("id", key.alias("key"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in explain(joined_df)
