"""Model training and inference jobs."""

from pyspark.sql import DataFrame, SparkSession

from planlens.models import clusters, metal_level, premium
from planlens.sources.tables import STORED_TABLES, read_tables
from planlens.storage import resolve_output_dir


def premium_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a premium regression model, and return predictions for the held-out plans."""
    tables = read_tables(spark, data_dir, "searches", *STORED_TABLES)
    return premium.premium_model(*tables, resolve_output_dir(spark, out_dir))


def metal_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the metal level of unlabelled and held-out plans."""
    return metal_level.metal_level_model(
        *read_tables(spark, data_dir, "searches", *STORED_TABLES)
    )


def mental_health_plan_clusters(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Cluster plans by the share of mental-health costs that members pay."""
    searches_df, benefits_df = read_tables(
        spark, data_dir, "searches", "stored_benefits"
    )
    return clusters.mental_health_plan_clusters(searches_df, benefits_df, k)
