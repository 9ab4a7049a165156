"""Tests that jobs return the same rows when shuffle output is lost mid-run."""

import pytest

from planlens.jobs import analyse, flatten, load
from tests.builders import rows_of
from tests.failures import losing_shuffle_output


@pytest.mark.parametrize(
    "job",
    [flatten.collect_plans, analyse.deductible_percentiles, load.upsert_current_plans],
)
def test_stage_recomputation_does_not_change_results(
    spark, odd_dir, as_on_a_cluster, job
):
    baseline = rows_of(job(spark, odd_dir))
    with losing_shuffle_output(spark, every=2):
        assert baseline and rows_of(job(spark, odd_dir)) == baseline
