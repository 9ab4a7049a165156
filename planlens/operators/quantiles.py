"""Exact quantiles per group, including groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.operators.keyed import join_null_safe
from planlens.operators.ordered import has_large_group, add_running_aggregates, total


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute ``aggregates`` and the named quantiles of non-null ``value_col`` for each group.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)`` of the sorted values.
    Spark's ``percentile`` holds a group's distinct values in one task's memory, so it is used only
    when all groups are small; otherwise values are counted and ranked across the cluster.
    ``df`` is read more than once and should be materialized.
    """
    if not has_large_group(df, *keys):
        percentile_aggs = (
            F.percentile(value_col, p).alias(name) for name, p in quantiles.items()
        )
        return df.groupBy(*keys).agg(*aggregates, *percentile_aggs)

    groups_df = df.groupBy(*keys).agg(*aggregates, F.count(value_col).alias("n_ranked"))
    histogram_df = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n_tied"))
    )
    ranked_df = add_running_aggregates(
        histogram_df, keys, [value_col], split=True, n_below=total("n_tied")
    )
    quantiles_df = (
        join_null_safe(ranked_df, groups_df.select(*keys, "n_ranked"), keys)
        .groupBy(*keys, "n_ranked")
        .agg(*(_interpolate(value_col, p).alias(name) for name, p in quantiles.items()))
    )
    return join_null_safe(
        groups_df.drop("n_ranked"), quantiles_df.drop("n_ranked"), keys, "left"
    )


def _interpolate(value_col: str, p: float) -> Column:
    position = (F.col("n_ranked") - 1) * p
    lower, upper = (
        F.max(F.when(F.col("n_below") <= index, F.col(value_col)))
        for index in (F.floor(position), F.ceil(position))
    )
    weight = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )
