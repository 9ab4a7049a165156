"""Validation rules that split a table into valid and quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planlens.functions.charges import has_charge
from planlens.operators.keyed import join_null_safe
from planlens.schemas import PLACE_YEAR_KEY, TABLE_SCHEMAS
from planlens.sources.tables import with_default_plan_year

PLACE_FORMATS = {"fips": "[0-9]{5}", "state": "[A-Z]{2}", "zipcode": "[0-9]{5}"}
SECONDS_PER_DAY = 24 * 60 * 60


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError("Unexpected schema: " + "; ".join(mismatches))


def validate_searches(searches: DataFrame) -> DataFrame:
    """Fill in the default year and give each search a ``status``: accepted, repeat or invalid.

    ``problems`` lists the columns that failed validation; values are not trimmed or repaired. Among
    valid searches with the same place, year and UTC day, the first is accepted and the duplicates
    reference it in ``repeat_of``.
    """
    checks = {
        name: F.col(name).rlike(rf"\A{pattern}\z")
        for name, pattern in PLACE_FORMATS.items()
    }
    checks["year"] = F.col("year").between(1000, 9999)
    failed_columns = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    validated_searches = with_default_plan_year(searches).withColumns(
        {
            "problems": F.nullif(F.concat_ws(",", *failed_columns), F.lit("")),
            "day": F.floor(F.unix_seconds("requested_at") / SECONDS_PER_DAY),
        }
    )
    duplicate_groups = (
        validated_searches.filter(F.col("problems").isNull())
        .groupBy(*PLACE_YEAR_KEY, "day")
        .agg(
            F.min_by("search_id", F.struct("requested_at", "search_id")).alias(
                "first_id"
            ),
            F.count("*").alias("n_searches"),
        )
        .filter(F.col("n_searches") > 1)
    )
    repeat_of = F.nullif(F.col("first_id"), F.col("search_id"))
    status = (
        F.when(F.col("problems").isNotNull(), "invalid")
        .when(repeat_of.isNotNull(), "repeat")
        .otherwise("accepted")
    )
    return join_null_safe(
        validated_searches, duplicate_groups, (*PLACE_YEAR_KEY, "day"), "left"
    ).select(
        *TABLE_SCHEMAS["searches"].names,
        status.alias("status"),
        "problems",
        repeat_of.alias("repeat_of"),
    )


def filter_searches_by_status(
    validated_searches: DataFrame, status: str, *extra_columns: str
) -> DataFrame:
    """Filter :func:`validate_searches` output by status, keeping the search and extra columns."""
    return validated_searches.filter(F.col("status") == status).select(
        *TABLE_SCHEMAS["searches"].names, *extra_columns
    )


def benefit_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a benefit row fails it."""

    def is_null_or_empty(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "")

    return {
        "missing_key": is_null_or_empty("plan_id")
        | is_null_or_empty("benefit_type")
        | is_null_or_empty("network_tier"),
        "bad_premium": F.col("premium").isNull() | (F.col("premium") <= 0),
        "unknown_coverage": F.col("covered").isNull(),
        "negative_copay": F.col("copay") < 0,
        "bad_rate": ~F.col("coinsurance_rate").between(0, 1),
        "no_charge": F.col("covered") & ~has_charge(),
    }


def split_benefit_rows(benefits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split benefits into valid rows and invalid rows annotated with their ``failed_rules``."""
    require_schema(benefits, TABLE_SCHEMAS["stored_benefits"])
    failures = [F.when(is_failed, name) for name, is_failed in benefit_rules().items()]
    is_valid = F.coalesce(*failures).isNull()
    failed_rules = F.array_compact(F.array(*failures))
    return benefits.filter(is_valid), benefits.filter(~is_valid).withColumn(
        "failed_rules", failed_rules
    )


def benefit_rule_report(benefits: DataFrame) -> DataFrame:
    """Count failed rows, affected plans and checked rows for every rule, even on empty input."""
    rules = benefit_rules()
    plan_counts = benefits.groupBy("plan_id").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(is_failed).alias(name) for name, is_failed in rules.items()),
    )
    rule_summaries = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.zeroifnull(F.sum(name)).alias("n_failed"),
            F.count(F.when(F.col(name) > 0, F.col("plan_id"))).alias("n_plans"),
            F.zeroifnull(F.sum("n_rows")).alias("n_checked"),
        )
        for name in rules
    )
    return plan_counts.agg(F.array(*rule_summaries).alias("lines")).select(
        F.inline("lines")
    )
