"""The plan warehouse: typed Parquet tables loaded incrementally from complete searches."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planlens.functions.json_text import string_value
from planlens.operators.keyed import join_null_safe, split_by_candidate_keys
from planlens.schemas import BOOLEAN, INT, LONG, PAGE_KEY, TEXT, struct_of
from planlens.sinks.batches import BatchTable, write_together
from planlens.sources.flatten import explode_plans
from planlens.sources.pages import (
    get_page_metadata,
    plan_documents,
    aggregate_search_outcomes,
    join_response_bodies,
)
from planlens.sources.tables import join_search_columns
from planlens.sources.typed_tables import (
    TYPED_TABLE_SCHEMAS,
    decode_plan_fields,
    build_typed_tables,
    plans_with_other_keys,
)
from planlens.storage import measured

REJECTED_PLANS_SCHEMA = struct_of(
    search_id=LONG, page_no=INT, plan_pos=INT, reason=TEXT, plan_json=TEXT
)
LEDGER_SCHEMA = struct_of(
    search_id=LONG,
    page_no=INT,
    error_kind=TEXT,
    n_plans=LONG,
    total=LONG,
    loaded=BOOLEAN,
)
LOCATION_SCHEMA = struct_of(state=TEXT, year=INT, state_folder=TEXT)
PARTITION_COLUMNS = ("year", "state_folder")


def _state_partition_value(state: Column) -> Column:
    """Map malformed states to ``other``, as partition paths can't distinguish empty from null."""
    return F.when(state.rlike(r"\A[A-Z]{2}\z"), state).otherwise("other")


def _validate_plans(pages: DataFrame) -> DataFrame:
    """Return one row per plan with all its fields, plus ``reason`` and ``plan_json`` if invalid."""

    def rejection_reason(plan: Column) -> Column:
        invalid_id = string_value(plan["id"]).isNull()
        invalid_premium = plan["premium"].isNull()
        return F.when(invalid_id, "id_not_a_string").when(
            invalid_premium, "premium_not_a_number"
        )

    reasons = F.transform("plans", rejection_reason)
    validated_pages = decode_plan_fields(pages).withColumns(
        {
            "plans": plans_with_other_keys(),
            "reason": reasons,
            "plan_json": F.when(F.exists(reasons, F.isnotnull), plan_documents()),
        }
    )
    plan_reason = F.get("reason", "plan_pos")
    plan_json = F.when(plan_reason.isNotNull(), F.get("plan_json", "plan_pos"))
    plans = explode_plans(
        validated_pages, *LOCATION_SCHEMA.names, "reason", "plan_json"
    )
    plan_id = F.col("id").cast("string")
    return plans.withColumns(
        {"id": plan_id, "reason": plan_reason, "plan_json": plan_json}
    )


class Warehouse:
    """The ``plans``, ``benefits``, ``deductibles`` and ``rejected_plans`` tables under one path.

    Each load appends one batch to every table, partitioned by year and state, then records the
    newly seen or loaded pages in a ledger. Readers see only batches committed to the ledger, so
    loads are idempotent: rerunning or retrying one creates no duplicates. Pages of an incomplete
    search aren't parsed again until the search is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = BatchTable(spark, f"{path}/seen_pages", LEDGER_SCHEMA)
        self.tables = {
            name: BatchTable(
                spark,
                f"{path}/{name}",
                StructType([*schema, *LOCATION_SCHEMA]),
                PARTITION_COLUMNS,
            )
            for name, schema in (
                TYPED_TABLE_SCHEMAS | {"rejected_plans": REJECTED_PLANS_SCHEMA}
            ).items()
        }

    def load(self, searches: DataFrame, raw_pages: DataFrame) -> None:
        """Incrementally load valid pages of known searches that have reached their reported total."""
        entries = self._ledger_entries(searches, raw_pages)
        if entries.isEmpty():
            return
        pages_to_load = entries.filter(F.col("loaded") & (F.col("n_plans") > 0))
        pages = join_response_bodies(
            pages_to_load.select(*PAGE_KEY, "state", "year"), raw_pages
        )
        plans = measured(
            _validate_plans(
                pages.withColumn("state_folder", _state_partition_value(F.col("state")))
            )
            # Avoid small files while still splitting large states across tasks.
            .hint("rebalance", *PARTITION_COLUMNS)
        )
        dfs = build_typed_tables(
            plans.filter(F.isnull("reason")), *LOCATION_SCHEMA.names
        )
        dfs["rejected_plans"] = plans.filter(F.isnotnull("reason"))
        batch_id = self.ledger.next_batch()
        write_together(self.tables, dfs, batch_id)
        self.ledger.write(entries, batch_id)

    def _ledger_entries(self, searches: DataFrame, raw_pages: DataFrame) -> DataFrame:
        """Return entries for pages ready to load, marked ``loaded``, and for any other new pages."""
        pages = measured(self._page_states(raw_pages))
        complete_searches = (
            aggregate_search_outcomes(pages).filter("full").select("search_id", "full")
        )
        search_locations = join_search_columns(
            complete_searches, searches, "state", "year"
        )
        return measured(
            join_null_safe(
                pages.filter(~F.col("loaded")), search_locations, ["search_id"], "left"
            )
            .withColumn("loaded", F.isnotnull("full"))
            .filter(F.col("loaded") | F.col("is_new"))
        )

    def _page_states(self, raw_pages: DataFrame) -> DataFrame:
        """Return metadata for loaded pages and those in ``raw_pages``, parsing only unseen pages."""
        new_page_flags = {"loaded": F.lit(False), "is_new": F.lit(True)}
        if not self.ledger.finished():
            return get_page_metadata(raw_pages).withColumns(new_page_flags)
        input_keys = (
            raw_pages.select(*PAGE_KEY).distinct().withColumn("at_hand", F.lit(True))
        )
        ledger_pages = (
            self.ledger.read()
            .groupBy(*LEDGER_SCHEMA.names[:-1])
            .agg(F.max("loaded").alias("loaded"))
        )
        pages = measured(
            ledger_pages.join(input_keys, list(PAGE_KEY), "full").filter(
                "loaded OR at_hand"
            )
        )
        known_pages = pages.filter(F.isnotnull("loaded")).withColumn(
            "is_new", F.lit(False)
        )
        new_keys = pages.filter(F.isnull("loaded")).select(*PAGE_KEY)
        if new_keys.isEmpty():
            return known_pages
        new_pages = get_page_metadata(
            split_by_candidate_keys(raw_pages, new_keys)[0]
        ).join(new_keys, list(PAGE_KEY))
        return known_pages.unionByName(
            new_pages.withColumns(new_page_flags), allowMissingColumns=True
        )

    def read(
        self, table_name: str, year: int | None = None, state: str | None = None
    ) -> DataFrame:
        """Read a table, optionally pruning partitions by year and state."""
        df = self.tables[table_name].read(self.ledger.finished())
        if year is not None:
            df = df.filter(F.col("year") == year)
        if state is not None:
            partition_filter = F.col("state_folder") == _state_partition_value(
                F.lit(state)
            )
            df = df.filter(partition_filter & (F.col("state") == state))
        return df.drop("state_folder", "batch")

    def contents(self) -> DataFrame:
        """Return row and search counts per table, year and state."""
        dfs = (
            self.read(name).select(
                F.lit(name).alias("table_name"), "year", "state", "search_id"
            )
            for name in self.tables
        )
        return (
            reduce(DataFrame.unionByName, dfs)
            .groupBy("table_name", "year", "state")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("search_id").alias("n_searches"),
            )
        )
