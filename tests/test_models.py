import math
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from planlens import codes
from planlens.jobs import learn
from planlens.models import clusters, metal_level, premium
from planlens.models.features import is_held_out
from planlens.sources.tables import STORED_TABLES, read_tables
from tests.builders import rows_of, search, settings, table, write_tables
from tests.comparing import query_rows

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
COUNTY_PREMIUMS_SQL = """
    SELECT year, fips, plan_id, arg_max(premium, (requested_at, search_id))
    FROM listings JOIN slots USING (search_id)
    WHERE premium > 0 AND fips IS NOT NULL GROUP BY ALL"""


def is_holdout_plan(plan_id: str) -> bool:
    return plan_id.endswith(("0", "5"))


def test_predicts_finite_premium_for_every_holdout_example(spark, odd_dir):
    predictions = rows_of(learn.premium_model(spark, odd_dir))
    expected = sorted(
        row
        for row in query_rows(odd_dir, COUNTY_PREMIUMS_SQL)
        if is_holdout_plan(row[2])
    )
    assert [row[:4] for row in predictions] == expected
    assert all(math.isfinite(row[4]) for row in predictions)


def test_premium_model_is_accurate_persisted_and_free_of_holdout_leakage(
    spark, sample_dir, out_dir
):
    predictions = rows_of(learn.premium_model(spark, sample_dir, out_dir))
    baseline_premium = median(
        row[3]
        for row in query_rows(sample_dir, COUNTY_PREMIUMS_SQL)
        if not is_holdout_plan(row[2])
    )
    median_abs_error = median(
        abs(actual - predicted) for *_, actual, predicted in predictions
    )
    assert len(predictions) >= 200
    assert median_abs_error <= 0.6 * median(
        abs(actual - baseline_premium) for *_, actual, _ in predictions
    )

    searches_df, plans_df, *other_dfs = read_tables(
        spark, sample_dir, "searches", *STORED_TABLES
    )
    model_path = f"{out_dir}/premium_model"
    holdout_df = premium.build_premium_examples(
        searches_df, plans_df, *other_dfs
    ).filter(is_held_out())
    assert rows_of(premium.predict_premiums(model_path, holdout_df)) == predictions

    perturbed_df = plans_df.withColumn(
        "premium", F.col("premium") * F.when(is_held_out(), 3).otherwise(1)
    )
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        rerun_df = premium.premium_model(
            searches_df, perturbed_df.repartition(7), *other_dfs, out_dir
        )
        assert [row[-1] for row in rows_of(rerun_df)] == [
            row[-1] for row in predictions
        ]


def test_predicts_known_metal_level_for_every_holdout_or_unlabelled_plan(
    spark, data_dir
):
    examples = query_rows(
        data_dir,
        """SELECT year, plan_id, min(metal_level) FROM stored_plans JOIN slots USING (search_id)
           WHERE plan_id IS NOT NULL GROUP BY ALL""",
    )
    inference_rows = sorted(
        row for row in examples if row[2] is None or is_holdout_plan(row[1])
    )
    predictions = rows_of(learn.metal_level_model(spark, data_dir))
    assert [row[:3] for row in predictions] == inference_rows
    assert {row[3] for row in predictions} <= {
        row[2] for row in set(examples) - set(inference_rows)
    }


def test_metal_level_model_is_accurate_and_free_of_holdout_leakage(spark, sample_dir):
    predictions = rows_of(learn.metal_level_model(spark, sample_dir))
    is_correct = [
        level == predicted for *_, level, predicted in predictions if level is not None
    ]
    assert len(is_correct) >= 100 and sum(is_correct) >= 0.9 * len(is_correct)

    searches_df, plans_df, *other_dfs = read_tables(
        spark, sample_dir, "searches", *STORED_TABLES
    )
    masked_df = plans_df.withColumn(
        "metal_level", F.when(~is_held_out(), F.col("metal_level"))
    )
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        rerun_rows = rows_of(
            metal_level.metal_level_model(
                searches_df, masked_df.repartition(7), *other_dfs
            )
        )
    assert [row[-1] for row in rerun_rows] == [row[-1] for row in predictions]


def test_clusters_are_compact_ordered_and_deterministic(spark, sample_dir):
    rows = rows_of(learn.mental_health_plan_clusters(spark, sample_dir))
    profiles = np.array([row[2:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    cluster_points = [profiles[labels == label] for label in range(5)]

    def sum_of_squares(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(labels) == set(range(5))
    assert sum(map(sum_of_squares, cluster_points)) <= 0.5 * sum_of_squares(profiles)
    mean_cost_shares = [points.mean() for points in cluster_points]
    assert mean_cost_shares == sorted(mean_cost_shares)
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert rows_of(learn.mental_health_plan_clusters(spark, sample_dir)) == rows


def test_cost_profiles_use_minimum_cost_share_per_plan_and_year(spark, data_dir):
    share_sql = "coalesce(copay, 0) / price + coalesce(coinsurance_rate, 0)"
    min_shares_sql = ", ".join(
        f"""coalesce(min(least(1, greatest(0, {share_sql})))
            FILTER (covered AND network_tier = 'In-Network' AND benefit_type = '{benefit_type}'), 1)"""
        for benefit_type in codes.MENTAL_HEALTH_TYPES
    )
    source = "charged_benefits JOIN slots USING (search_id)"
    expected = query_rows(
        data_dir, f"SELECT year, plan_id, {min_shares_sql} FROM {source} GROUP BY ALL"
    )
    profiles_df = clusters.build_cost_profiles(
        *read_tables(spark, data_dir, "searches", "stored_benefits")
    )
    assert rows_of(profiles_df) == sorted(expected)


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 5, 6])
def test_cluster_count_is_reduced_only_with_too_few_distinct_profiles(
    spark, n_profiles
):
    base_benefit = {
        "benefit_type": codes.MENTAL_OUTPATIENT,
        "covered": True,
        "network_tier": codes.IN_NETWORK,
    }
    rates = [0.1, 0.100001, 0.100002, 0.100003, 0.9, 0.900001][:n_profiles]
    rows = [
        base_benefit | {"search_id": 1, "plan_id": str(i), "coinsurance_rate": rate}
        for i, rate in enumerate(rates * 3)
    ]
    clusters_df = clusters.mental_health_plan_clusters(
        table(spark, "searches", [search(1)]), table(spark, "stored_benefits", rows)
    )
    assignments = set(rows_of(clusters_df, "mental_out", "cluster_no"))
    assert len(assignments) == n_profiles
    assert {label for _, label in assignments} == set(range(min(n_profiles, 5)))


def test_profiles_in_same_grid_cell_are_each_assigned_to_nearest_centroid(spark):
    base_benefit = {
        "benefit_type": codes.MENTAL_OUTPATIENT,
        "covered": True,
        "network_tier": codes.IN_NETWORK,
    }
    rows = [
        base_benefit
        | {"search_id": 1, "plan_id": str(i), "coinsurance_rate": i * i / 12_000}
        for i in range(30)
    ]
    clusters_df = clusters.mental_health_plan_clusters(
        table(spark, "searches", [search(1)]), table(spark, "stored_benefits", rows)
    )
    shares, labels = map(
        np.array, zip(*rows_of(clusters_df, "mental_out", "cluster_no"))
    )
    centroids = np.array([shares[labels == label].mean() for label in range(5)])
    assert abs(shares - centroids[labels]) == pytest.approx(
        abs(shares[:, None] - centroids).min(axis=1)
    )


@pytest.mark.parametrize("job", [learn.premium_model, learn.metal_level_model])
def test_empty_training_set_raises_unless_prediction_set_is_empty(
    spark, job, empty_dir, tmp_path
):
    assert job(spark, empty_dir).isEmpty()
    holdout_rows = [{"search_id": 1, "plan_pos": 0, "plan_id": "A5", "premium": 100.0}]
    with pytest.raises(ValueError, match="to learn from"):
        job(
            spark,
            write_tables(
                tmp_path, {"searches": [search(1)], "stored_plans": holdout_rows}
            ),
        )
