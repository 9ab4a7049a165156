"""Skew-tolerant running totals, previous values and ranks within groups.

A window sorts each group in a single task. That is the cheapest plan for small groups, but the
slowest once one key holds a third of the table. Callers should therefore call
:func:`has_large_group` first, usually on a key column that is cheap to scan, and pass the result as
``split``. With ``split``, rows are range-partitioned, each partition is windowed independently, and
only one partial aggregate per partition is carried forward. Both paths return the same results.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from planlens.operators.keyed import join_null_safe
from planlens.storage import materialize

MAX_GROUP_ROWS = "spark.planlens.maxGroupRows"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def has_large_group(df: DataFrame, *keys: str) -> bool:
    """Return whether any group is too large for one task. Without keys, ``df`` is one group."""
    group_sizes_df = df.groupBy(*keys).count()
    max_group_size = group_sizes_df.agg(F.max("count")).first()[0] or 0
    return max_group_size > get_max_group_rows(df.sparkSession)


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows that can be merged across consecutive range partitions."""

    column: str
    running: Callable[[str], Column]
    of_range: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def total(column: str) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        column,
        F.sum,
        F.sum,
        lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local),
    )


def running_min(column: str) -> RunningAggregate:
    """Return an aggregate for the minimum of the preceding rows."""
    return RunningAggregate(column, F.min, F.min, F.least)


def last_non_null(column: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        column,
        running=lambda name: F.last(name, ignorenulls=True),
        of_range=lambda name: F.max_by(
            name, F.when(F.col(name).isNotNull(), F.col("row_no"))
        ),
        merge=lambda carry, local: F.coalesce(local, carry),
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    split: bool,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's rows before the current row.

    ``order`` must not have ties within a group.
    """
    if split:
        return _add_running_aggregates_by_range(df, keys, order, aggregates)
    window = _preceding_rows_window(keys, order)
    return df.withColumns(
        {
            name: agg.merge(F.lit(None), agg.running(agg.column).over(window))
            for name, agg in aggregates.items()
        }
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads the same partition assignment.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "row_no": F.monotonically_increasing_id(),
            }
        )
    )
    range_keys = (*keys, "range_no")
    partial_aggs_df = partitioned_df.groupBy(*range_keys).agg(
        *(agg.of_range(agg.column).alias(name) for name, agg in aggregates.items())
    )

    # Only groups that span a partition boundary need a carry-over: at most one row per boundary.
    preceding_ranges_window = _preceding_rows_window(keys, ["range_no"])
    carry_df = partial_aggs_df.select(
        *range_keys,
        F.count("*").over(preceding_ranges_window).alias("n_earlier_ranges"),
        *(
            agg.running(name).over(preceding_ranges_window).alias(name)
            for name, agg in aggregates.items()
        ),
    ).filter(F.col("n_earlier_ranges") > 0)

    local_window = _preceding_rows_window(range_keys, ["row_no"])
    return join_null_safe(
        partitioned_df, F.broadcast(carry_df), range_keys, "left"
    ).select(
        *df.columns,
        *(
            agg.merge(F.col(name), agg.running(agg.column).over(local_window)).alias(
                name
            )
            for name, agg in aggregates.items()
        ),
    )


def add_lower_value_count(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str, *, split: bool
) -> DataFrame:
    """Add ``output_col``, the number of rows in the group with a lower ``value``. Ties share it."""
    if not split:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(value))
        return df.withColumn(output_col, rank.cast("long") - 1)
    values_df = materialize(df.withColumn("ranked_value", value))
    histogram_df = values_df.groupBy(*keys, "ranked_value").agg(
        F.count("*").alias("n_tied")
    )
    lower_counts_df = add_running_aggregates(
        histogram_df,
        keys,
        ["ranked_value"],
        split=True,
        **{output_col: total("n_tied")},
    )
    return join_null_safe(values_df, lower_counts_df, (*keys, "ranked_value")).drop(
        "ranked_value", "n_tied"
    )
