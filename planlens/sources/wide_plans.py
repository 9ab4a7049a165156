"""The wide plans table, with a dynamic schema of one column per key returned by the service."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions.columns import quoted_col, evaluate_once
from planlens.functions.json_text import json_type
from planlens.operators.ordered import add_lower_value_count, has_large_group
from planlens.schemas import DOUBLE, PAGE_KEY, struct_of
from planlens.sources.pages import (
    VARIANT_MAP,
    decode_pages,
    deduplicate_pages,
    plan_cells,
)
from planlens.storage import materialize, measured

PLAN_POSITION_KEY = (*PAGE_KEY, "plan_pos")

OVERVIEW_COLUMNS = (
    "id",
    "name",
    "premium",
    "metal_level",
    "type",
    "design_type",
    "hsa_eligible",
)


def discover_plan_columns(raw_pages: DataFrame) -> DataFrame:
    """List top-level plan keys, numbered by first appearance, with present/null/nested counts."""
    types = F.transform(
        "plans", lambda plan: F.transform_values(plan, lambda _, v: json_type(v))
    )
    pages = decode_pages(deduplicate_pages(raw_pages), VARIANT_MAP)
    stats = materialize(
        pages.select(*PAGE_KEY, F.posexplode(types).alias("plan_pos", "plan"))
        .select(
            *PLAN_POSITION_KEY,
            F.posexplode("plan").alias("key_pos", "column_name", "kind"),
        )
        .groupBy("column_name")
        .agg(
            F.min(F.struct(*PLAN_POSITION_KEY, "key_pos")).alias("first_place"),
            F.count("*").alias("n_present"),
            F.count_if(F.col("kind") == "null").alias("n_null"),
            F.count_if(F.col("kind").isin("array", "object")).alias("n_nested"),
        )
    )
    split = has_large_group(stats)
    return add_lower_value_count(
        stats, [], F.col("first_place"), "n_earlier", split=split
    ).select(
        "column_name",
        (F.col("n_earlier") + 1).cast("int").alias("column_no"),
        "n_present",
        "n_null",
        "n_nested",
    )


def plans_table(
    raw_pages: DataFrame, columns: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Return one row per plan and one column per key not in ``drop``, ordered by first appearance.

    ``premium`` is numeric. Other cells are strings, with non-string values serialized as JSON.
    Passing ``columns`` skips the column discovery pass.
    """
    plans = landed_cells(raw_pages, drop)
    return pivot_cells_to_columns(
        measured(plans) if columns is None else plans, columns
    )


def landed_cells(raw_pages: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Deduplicate and decode raw pages, then apply :func:`explode_plan_cells` to the valid ones."""
    pages = decode_pages(deduplicate_pages(raw_pages), struct_of(premium=DOUBLE))
    return explode_plan_cells(pages.withColumn("cells", plan_cells()), drop)


def explode_plan_cells(pages: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Explode pages with ``plans`` and ``cells`` into each plan's position, premium and cells.

    Keys in ``drop`` are excluded. The remaining ``keys`` get a separate column, since Parquet
    can't read a map's keys without its values.
    """
    plans = pages.select(
        *PAGE_KEY, "plans.premium", F.posexplode("cells").alias("plan_pos", "cells")
    )
    premium = F.when(F.lit("premium" not in drop), F.get("premium", "plan_pos"))
    pruned = plans.withColumns(
        {"premium": premium, "cells": drop_map_keys(F.col("cells"), drop)}
    )
    return pruned.withColumn("keys", F.map_keys("cells"))


def drop_map_keys(cells: Column, drop: Sequence[str]) -> Column:
    """Remove the map entries whose key is in ``drop`` (case-sensitive)."""
    return F.map_filter(cells, lambda key, _: ~key.isin(*drop)) if drop else cells


def pivot_cells_to_columns(
    plans: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Pivot :func:`explode_plan_cells` output to a column per key, collecting only key names."""
    if columns is None:
        columns = [row["column_name"] for row in get_ordered_keys(plans).collect()]
    _check_column_collisions(columns)
    # One literal and SQL strings build thousands of columns far faster than one Column per key.
    keys = F.from_json(F.lit(json.dumps(list(columns))), "array<string>")
    values = F.transform(keys, lambda key: F.try_element_at("cells", key))
    exprs = (
        key if key == "premium" else f"texts[{index}]"
        for index, key in enumerate(columns)
    )
    wide = plans.withColumn("texts", evaluate_once(values)).selectExpr(
        *PLAN_POSITION_KEY, *exprs
    )
    return wide.toDF(*PLAN_POSITION_KEY, *columns)


def get_ordered_keys(plans: DataFrame) -> DataFrame:
    """Return each :func:`explode_plan_cells` key as ``column_name``, sorted by first appearance."""
    # There are few distinct key lists, so explode only the first plan for each one.
    first_positions = (
        plans.groupBy("keys")
        .agg(F.min(F.struct(*PLAN_POSITION_KEY)).alias("first_plan"))
        .select("first_plan", F.posexplode("keys").alias("key_pos", "column_name"))
        .groupBy("column_name")
        .agg(F.min(F.struct("first_plan", "key_pos")).alias("place"))
    )
    return first_positions.orderBy("place").select("column_name")


def _check_column_collisions(columns: Sequence[str]) -> None:
    """Reject names that collide case-insensitively, as Spark and most CSV readers ignore case."""
    seen_names = {name: name for name in PLAN_POSITION_KEY}
    for name in columns:
        if name.lower() in seen_names:
            raise ValueError(
                f"The plan key {name!r} clashes with the column {seen_names[name.lower()]!r}"
            )
        seen_names[name.lower()] = name


def plans_overview(plans: DataFrame) -> DataFrame:
    """Select the ``OVERVIEW_COLUMNS`` from :func:`explode_plan_cells` output.

    ``n_filled`` counts each plan's non-null cells across all keys.
    """
    overview_cols = (
        (
            F.col(key)
            if key == "premium"
            else F.try_element_at("cells", F.lit(key)).alias(key)
        )
        for key in OVERVIEW_COLUMNS
    )
    non_null = F.map_filter(
        "cells", lambda key, value: (key != "premium") & value.isNotNull()
    )
    n_filled = F.zeroifnull(F.array_size(F.map_keys(non_null))) + F.isnotnull(
        "premium"
    ).cast("int")
    return plans.select(*PLAN_POSITION_KEY, *overview_cols, n_filled.alias("n_filled"))


def drop_columns(df: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Drop top-level columns by exact, case-sensitive name; unknown names are ignored."""
    excluded = set(columns)
    return df.select(*(quoted_col(name) for name in df.columns if name not in excluded))
