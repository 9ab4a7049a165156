"""Field validation and schema drift checks for plan documents, which have no guaranteed schema."""

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions.columns import evaluate_once, coalesce_array
from planlens.functions.json_text import json_type
from planlens.schemas import VARIANT, PAGE_KEY, struct_of, array_of_structs
from planlens.sources.pages import VARIANT_MAP, decode_pages, deduplicate_pages
from planlens.storage import materialize

# Keys required for flattening at each level, mapped to their expected JSON type (None allows any).
ID_KEY = {"id": None}
PLAN_KEYS = {"name": None, "premium": "number"}
BENEFIT_KEYS = {"type": None, "name": None, "covered": "boolean"}
SHARING_KEYS = {
    "network_tier": None,
    "copay_amount": "number",
    "coinsurance_rate": "number",
    "display_string": None,
}
DEDUCTIBLE_KEYS = {
    "network_tier": None,
    "type": None,
    "amount": "number",
    "family_cost": None,
}

REQUIRED_FIELDS = struct_of(
    **dict.fromkeys(ID_KEY | PLAN_KEYS, VARIANT),
    benefits=array_of_structs(
        **dict.fromkeys(BENEFIT_KEYS, VARIANT),
        cost_sharings=array_of_structs(**dict.fromkeys(SHARING_KEYS, VARIANT)),
    ),
    deductibles=array_of_structs(
        **dict.fromkeys(DEDUCTIBLE_KEYS, VARIANT), display_string=VARIANT
    ),
)


def check_required_fields(raw_pages: DataFrame) -> DataFrame:
    """Return one row per plan and required field that is ``missing`` or has the ``wrong_type``.

    A field is required only if it would be written to a benefit or deductible row, so a plan with
    no cost sharings does not need a name. An explicit JSON null is valid.
    """
    plans = decode_pages(raw_pages, REQUIRED_FIELDS).select(
        *PAGE_KEY, F.posexplode("plans").alias("plan_pos", "plan")
    )
    return _find_violations(plans.filter(_has_any_violation(F.col("plan"))))


def suspect_plans_json() -> Column:
    """Serialize a page's possibly invalid plans to JSON, with null for those known to be valid.

    The page must have been decoded with ``REQUIRED_FIELDS``.
    """
    options = {"ignoreNullFields": "true"}
    return F.transform(
        "plans", lambda plan: F.when(_has_any_violation(plan), F.to_json(plan, options))
    )


def validate_suspect_plans(pages: DataFrame) -> DataFrame:
    """Like :func:`check_required_fields`, for a :func:`suspect_plans_json` column ``suspects``."""
    json_plans = pages.select(
        *PAGE_KEY, F.posexplode("suspects").alias("plan_pos", "text")
    ).dropna()
    return _find_violations(
        json_plans.withColumn(
            "plan", evaluate_once(F.from_json("text", REQUIRED_FIELDS))
        )
    )


def _find_violations(plans: DataFrame) -> DataFrame:
    plan = F.col("plan")
    item = F.col("item")
    item_pos = F.col("i")
    sharing_pos = F.col("j")
    # Zip benefits and deductibles so both are checked in a single pass.
    zipped_items = F.arrays_zip(
        *(coalesce_array(plan[key]).alias(key) for key in ("benefits", "deductibles"))
    )
    exploded = plans.select("*", F.posexplode(zipped_items).alias("i", "item")).select(
        "*", F.posexplode_outer("item.benefits.cost_sharings").alias("j", "sharing")
    )
    is_deductible_row = (F.zeroifnull(sharing_pos) == 0) & (
        item_pos < F.size(plan["deductibles"])
    )
    violations = [
        *_build_violation_columns((sharing_pos == 0) | is_deductible_row, plan, ID_KEY),
        *_build_violation_columns(sharing_pos == 0, plan, PLAN_KEYS),
        *_build_violation_columns(
            sharing_pos == 0, item["benefits"], BENEFIT_KEYS, "benefits[%d].", item_pos
        ),
        *_build_violation_columns(
            sharing_pos >= 0,
            F.col("sharing"),
            SHARING_KEYS,
            "benefits[%d].cost_sharings[%d].",
            item_pos,
            sharing_pos,
        ),
        *_build_violation_columns(
            is_deductible_row,
            item["deductibles"],
            DEDUCTIBLE_KEYS,
            "deductibles[%d].",
            item_pos,
        ),
    ]
    plan_id = plan["id"].cast("string").alias("plan_id")
    return (
        exploded.select(
            *PAGE_KEY,
            "plan_pos",
            plan_id,
            F.explode(F.array(*violations)).alias("fault"),
        )
        .filter(F.isnotnull("fault"))
        .select(*PAGE_KEY, "plan_pos", "plan_id", "fault.*")
        .distinct()
    )


def _is_invalid(value: Column, expected_type: str | None) -> Column:
    has_wrong_type = (
        ~json_type(value).isin(expected_type, "null") if expected_type else F.lit(False)
    )
    return value.isNull() | has_wrong_type


def _has_any_violation(plan: Column) -> Column:
    """Return a cheap pre-filter that avoids exploding the many valid plans."""

    def has_invalid_field(
        item: Column, expected_types: dict[str, str | None]
    ) -> Column:
        return reduce(
            or_,
            (
                _is_invalid(item[key], expected_type)
                for key, expected_type in expected_types.items()
            ),
        )

    def is_invalid_benefit(benefit: Column) -> Column:
        has_invalid_sharing = F.exists(
            benefit["cost_sharings"], lambda item: has_invalid_field(item, SHARING_KEYS)
        )
        return has_invalid_field(benefit, BENEFIT_KEYS) | has_invalid_sharing

    return (
        has_invalid_field(plan, ID_KEY | PLAN_KEYS)
        | F.exists(plan["benefits"], is_invalid_benefit)
        | F.exists(
            plan["deductibles"], lambda item: has_invalid_field(item, DEDUCTIBLE_KEYS)
        )
    )


def _build_violation_columns(
    is_required: Column,
    item: Column,
    expected_types: dict[str, str | None],
    path_prefix: str = "",
    *indexes: Column
) -> Iterator[Column]:
    """Yield a struct of ``path`` and ``problem`` for each key, null when there is no violation."""
    for key, expected_type in expected_types.items():
        path = F.format_string(path_prefix + key, *indexes).alias("path")
        problem = (
            F.when(item[key].isNull(), "missing")
            .otherwise("wrong_type")
            .alias("problem")
        )
        yield F.when(
            is_required & _is_invalid(item[key], expected_type), F.struct(path, problem)
        )


def response_schema_drift(raw_pages: DataFrame) -> DataFrame:
    """Profile each key and JSON type per plan document level: frequency, first and last seen."""
    plans = decode_pages(deduplicate_pages(raw_pages), VARIANT_MAP).select(
        "fetched_at", F.lit("plan").alias("level"), F.explode("plans").alias("members")
    )
    objects = _union_child_objects(
        plans, "plan", benefit="benefits", deductible="deductibles"
    )
    objects = _union_child_objects(objects, "benefit", cost_sharing="cost_sharings")
    key_counts = materialize(
        objects.select(
            "*", F.posexplode_outer("members").alias("key_pos", "key_name", "value")
        )
        .groupBy("level", "key_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_objects"),
            F.count_if(F.zeroifnull("key_pos") == 0).alias("n_as_first_key"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    level_totals = key_counts.groupBy("level").agg(
        F.sum("n_as_first_key").alias("n_of_level")
    )
    return (
        key_counts.dropna(subset="key_name")
        .join(F.broadcast(level_totals), "level")
        .withColumn("share", F.col("n_objects") / F.col("n_of_level"))
        .select(
            "level",
            "key_name",
            "json_type",
            "n_objects",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def _union_child_objects(
    objects: DataFrame, parent_level: str, **child_arrays: str
) -> DataFrame:
    """Return ``objects`` plus the child objects exploded from those at ``parent_level``.

    ``child_arrays`` maps each new level name to the key of the array that holds its objects.
    """
    parent = F.when(F.col("level") == parent_level, F.col("members"))
    map_args = [F.col("level"), F.array("members")]
    for level, key in child_arrays.items():
        map_args += [F.lit(level), parent[key].try_cast("array<map<string,variant>>")]
    return (
        objects.select(
            "fetched_at", F.explode(F.create_map(*map_args)).alias("level", "objects")
        )
        .select("fetched_at", "level", F.explode("objects").alias("members"))
        .filter(F.isnotnull("members"))
    )
