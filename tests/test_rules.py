from collections import Counter

import pytest
from pyspark.sql import functions as F

from planlens.jobs import check
from planlens.quality.rules import split_benefit_rows
from planlens.sources.tables import read_table
from tests.builders import timestamp_at, rows_of, search, table, write_tables


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_dir, out_dir):
    report_df = check.validate_benefit_rows(spark, odd_dir, out_dir)
    valid_df = spark.read.parquet(f"{out_dir}/valid_benefits")
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/benefit_rows")
    input_df = read_table(spark, odd_dir, "stored_benefits")
    assert rows_of(valid_df.union(quarantined_df.drop("failed_rules"))) == rows_of(
        input_df
    )

    failed_rules = [rules for (rules,) in rows_of(quarantined_df, "failed_rules")]
    assert all(failed_rules) and max(map(len, failed_rules)) > 1
    failure_counts = Counter(rule for rules in failed_rules for rule in rules)
    assert failure_counts == dict(rows_of(report_df, "rule_name", "n_failed"))


def test_invalid_schema_raises_error_listing_all_mismatches(spark):
    df = (
        table(spark, "stored_benefits", [])
        .drop("covered")
        .withColumn("copay", F.lit("free"))
    )
    with pytest.raises(
        ValueError, match="covered .* is missing; copay should be double but is string"
    ):
        split_benefit_rows(df)


def test_accepted_and_invalid_searches_are_written_separately(spark, tmp_path, out_dir):
    searches = [
        search(3, year=None, requested_at=timestamp_at(0)),
        search(2, requested_at=timestamp_at(1439)),
        search(1, requested_at=timestamp_at(1440)),
        search(4, fips="٠٠٤١٧", zipcode="00233\n", year=25),
    ]
    result_df = check.validate_searches(
        spark, write_tables(tmp_path, {"searches": searches}), out_dir
    )
    assert rows_of(result_df.filter("status = 'repeat'")) == [(2, "repeat", None, 3)]
    accepted_df = read_table(spark, f"{out_dir}/accepted", "searches")
    assert rows_of(accepted_df, "search_id", "year") == [(1, 2025), (3, 2025)]
    invalid_df = spark.read.parquet(f"{out_dir}/quarantine/searches")
    assert rows_of(invalid_df, "search_id", "problems") == [(4, "fips,zipcode,year")]
