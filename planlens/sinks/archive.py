"""Backfill the archive: one set of stored tables covering all searches, whatever their source.

The origin of each search and the first occurrence of each plan are resolved on key columns only.
Pages and CSV files are decoded once. Only the rows of listings that may need deduplication or
repair are shuffled; all other rows are written to the archive without a shuffle.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions.json_text import string_value
from planlens.operators.keyed import join_null_safe, split_by_candidate_keys
from planlens.schemas import LISTING_KEY
from planlens.session import run_concurrently
from planlens.sinks.files import write_parquet
from planlens.sinks.stored import (
    decoded_answers,
    explode_numbered_plans,
    write_stored_tables,
)
from planlens.sources.flatten import benefit_rows, deductible_rows
from planlens.sources.old_csv import read_plan_records
from planlens.sources.pages import select_error_rows
from planlens.sources.typed_tables import select_typed_plans
from planlens.storage import measured

# In priority order: each search uses the first origin that has any plans for it.
ORIGINS = PAGES, CSV, STORED = ("pages", "csv", "stored")
OCCURRENCE_KEY = ["search_id", "plan_pos"]


def backfill_plan_archive(
    raw_pages: DataFrame,
    csv_files: DataFrame,
    plans: DataFrame,
    benefits: DataFrame,
    deductibles: DataFrame,
    data_dir: str,
) -> DataFrame:
    """Write the stored tables with an ``origin`` column and return the row counts per plan.

    Plans are deduplicated per search, keeping the first occurrence, and must have a non-empty
    string ID. Duplicates left by the legacy loader are removed from stored rows. Invalid records
    are written to ``quarantine`` with their ``search_id``, ``origin``, ``reason`` and ``content``.
    """
    spark = raw_pages.sparkSession
    decoded, csv_records = run_concurrently(
        spark,
        partial(decoded_answers, raw_pages, string_value(F.col("id"))),
        lambda: measured(read_plan_records(csv_files)),
    )
    # ``arrival`` is a sort key for plans within a search and origin that needs no running count.
    position = F.col("plan_pos")
    page_start = F.shiftleft(F.col("page_no").cast("long"), 32)
    page_plans = decoded.withColumn("arrival", page_start + position)
    csv_plans = csv_records.filter(F.isnull("problem")).withColumn(
        "plan_pos", F.col("record_no") - 1
    )
    csv_plans = csv_plans.withColumn("arrival", position)
    plans_by_origin = {
        PAGES: select_typed_plans(
            explode_numbered_plans(page_plans), *OCCURRENCE_KEY, "arrival"
        ),
        CSV: select_typed_plans(csv_plans, *OCCURRENCE_KEY, "arrival"),
        STORED: plans.withColumn("arrival", position),
    }
    occurrences = _union_with_origin(plans_by_origin)
    conflicts = measured(_find_conflicting_listings(occurrences.filter(_has_plan_id())))
    selected_plans = {
        origin: _select_first_occurrences(df, origin, conflicts)
        for origin, df in plans_by_origin.items()
    }
    nested_plans = {
        origin: _select_first_occurrences(
            df.withColumn("plan_id", F.col("id")), origin, conflicts
        )
        for origin, df in {PAGES: page_plans, CSV: csv_plans}.items()
    }

    parent_plans = measured(
        selected_plans[STORED].select(*LISTING_KEY, "plan_name", "premium")
    )
    valid_keys = plans.filter(_has_plan_id()).select(*LISTING_KEY)
    (valid_benefits, orphan_benefits), (valid_deductibles, orphan_deductibles) = (
        run_concurrently(
            spark,
            partial(_deduplicate_and_split_orphans, benefits, parent_plans, valid_keys),
            partial(
                _deduplicate_and_split_orphans,
                deductibles,
                parent_plans.select(*LISTING_KEY),
                valid_keys,
            ),
        )
    )
    tables = [_union_with_origin(selected_plans)]
    for unnest, stored_rows in (
        (benefit_rows, valid_benefits),
        (deductible_rows, valid_deductibles),
    ):
        unnested = {
            origin: unnest(df, "search_id") for origin, df in nested_plans.items()
        }
        tables.append(_union_with_origin(unnested | {STORED: stored_rows}))

    plans_without_id = (
        occurrences.filter(~_has_plan_id())
        .drop("arrival")
        .dropDuplicates(["origin", *OCCURRENCE_KEY])
    )
    quarantine_dfs = [
        _to_quarantine_rows(
            select_error_rows(decoded), F.lit(PAGES), F.col("error_kind")
        ),
        _to_quarantine_rows(
            csv_records.filter(F.isnotnull("problem")).select(
                "search_id", "problem", "record"
            ),
            F.lit(CSV),
            F.col("problem"),
        ),
        _to_quarantine_rows(plans_without_id, F.col("origin"), F.lit("no_plan_id")),
        _to_quarantine_rows(
            orphan_benefits, F.lit(STORED), F.lit("benefit_of_no_plan")
        ),
        _to_quarantine_rows(
            orphan_deductibles, F.lit(STORED), F.lit("deductible_of_no_plan")
        ),
    ]
    written_tables, _ = run_concurrently(
        spark,
        partial(write_stored_tables, tables, data_dir, "origin"),
        partial(
            write_parquet,
            reduce(DataFrame.union, quarantine_dfs),
            f"{data_dir}/quarantine",
        ),
    )
    return _count_rows_per_plan(*written_tables)


def _has_plan_id() -> Column:
    return F.coalesce(F.col("plan_id") != "", F.lit(False))


def _union_with_origin(dfs_by_origin: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("origin", F.lit(origin)) for origin, df in dfs_by_origin.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _find_conflicting_listings(plans: DataFrame) -> DataFrame:
    """Return listings duplicated within an ``origin`` or ``overruled``, with ``first_arrival``.

    A listing is ``overruled`` if its search has plans from a higher-priority origin.
    """
    rank = F.array_position(F.lit(list(ORIGINS)), F.col("origin"))
    listings = plans.groupBy(*LISTING_KEY, "origin").agg(
        F.min("arrival").alias("first_arrival"), F.count("*").alias("n")
    )
    best_ranks = listings.groupBy("search_id").agg(F.min(rank).alias("best_rank"))
    return (
        join_null_safe(listings, best_ranks, ["search_id"])
        .withColumn("overruled", rank > F.col("best_rank"))
        .filter(F.col("overruled") | (F.col("n") > 1))
        .drop("n", "best_rank")
    )


def _select_first_occurrences(
    plans: DataFrame, origin: str, conflicts: DataFrame
) -> DataFrame:
    """Return the first occurrence of each plan, for the searches that use this origin."""
    conflicts = conflicts.filter(F.col("origin") == origin).drop("origin")
    candidates, clean_rows = split_by_candidate_keys(
        plans.filter(_has_plan_id()), conflicts.select(*LISTING_KEY)
    )
    should_keep = ~F.col("overruled") & (F.col("arrival") == F.col("first_arrival"))
    first_rows = candidates.join(conflicts, list(LISTING_KEY), "left").filter(
        F.isnull("overruled") | should_keep
    )
    return clean_rows.unionByName(
        first_rows.select(*plans.columns).dropDuplicates(list(LISTING_KEY))
    )


def _deduplicate_and_split_orphans(
    rows: DataFrame, headings: DataFrame, identified: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated stored rows and, separately, the orphan rows.

    Deduplicated rows take their plan-level columns from the parent plan in ``headings``. Orphans
    are rows whose listing key is not in ``identified``.

    Full rows are shuffled only for listings that have duplicates or differ from their parent plan.
    Hashes only select the candidates, which are then compared by value, so collisions are harmless.
    """
    listing_hash = F.xxhash64(*LISTING_KEY).alias("listing")
    value_columns = [name for name in rows.columns if name not in headings.columns]
    plan_attributes = rows.select(*headings.columns).distinct()
    mismatches = join_null_safe(plan_attributes, headings, headings.columns, "anti")
    # Most rows are unique, so partial aggregation before the shuffle would only waste memory.
    hashes = rows.select(
        listing_hash, F.xxhash64(*value_columns).alias("terms")
    ).repartition("listing")
    duplicates = hashes.groupBy("listing", "terms").count().filter(F.col("count") > 1)
    duplicate_keys, unmatched_keys = run_concurrently(
        rows.sparkSession,
        partial(measured, duplicates.select("listing").distinct()),
        partial(measured, mismatches.select(listing_hash)),
    )
    keyed_rows = rows.select("*", listing_hash)
    candidates, clean_rows = split_by_candidate_keys(
        keyed_rows, duplicate_keys.union(unmatched_keys)
    )
    repaired_rows = (
        candidates.select(*LISTING_KEY, *value_columns)
        .distinct()
        .join(headings, list(LISTING_KEY))
    )
    orphan_candidates, _ = split_by_candidate_keys(keyed_rows, unmatched_keys)
    orphans = orphan_candidates.drop("listing").join(
        identified, list(LISTING_KEY), "anti"
    )
    return clean_rows.drop("listing").unionByName(repaired_rows), orphans


def _to_quarantine_rows(rows: DataFrame, origin: Column, reason: Column) -> DataFrame:
    content = F.to_json(F.struct(*rows.columns)).alias("content")
    return rows.select(
        "search_id", origin.alias("origin"), reason.alias("reason"), content
    )


def _count_rows_per_plan(
    plans: DataFrame, benefits: DataFrame, deductibles: DataFrame
) -> DataFrame:
    summary = plans.select(*LISTING_KEY, "origin", "premium")
    for name, df in {
        "n_benefit_rows": benefits,
        "n_deductible_rows": deductibles,
    }.items():
        counts = df.groupBy(*LISTING_KEY).agg(F.count("*").alias(name))
        summary = summary.join(counts, list(LISTING_KEY), "left").fillna(0, subset=name)
    return summary
