"""Current-state tables with the latest plans and benefits per place and year.

The tables are partitioned by plan year and a hash bucket of the place. Merges are copy-on-write:
only the affected partitions are rewritten, as a new batch, and readers see the previous snapshot
until that batch is committed. Precedence depends only on the data, so merges are idempotent and
can be split or reordered without changing the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planlens.operators.keyed import latest_per_key, split_by_candidate_keys
from planlens.schemas import (
    BENEFIT_COLUMNS,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    DOUBLE,
    PLACE_KEY,
    PLACE_YEAR_KEY,
    TEXT,
    struct_of,
)
from planlens.sinks.batches import BatchTable
from planlens.sources.flatten import (
    ROW_COUNT_FIELDS,
    flatten_benefits,
    explode_plans,
    row_count_columns,
)
from planlens.sources.pages import (
    decode_pages,
    deduplicate_by_page_key,
    aggregate_search_outcomes,
)
from planlens.sources.tables import join_search_columns
from planlens.storage import materialize

PLACE_YEAR_COLUMNS = {"fips": TEXT, "state": TEXT, "zipcode": TEXT, "year": INT}

# Values of the ``origin`` column. Within a search, pages take precedence over stored rows.
STORED, PAGES = "stored", "pages"

PARTITION_COLUMNS = ("year", "bucket")
BUCKETS_PER_YEAR = 16


def _bucketed_table(spark: SparkSession, path: str, schema: StructType) -> BatchTable:
    return BatchTable(
        spark, path, StructType([*schema, *struct_of(bucket=INT)]), PARTITION_COLUMNS
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.hash(*PLACE_KEY), F.lit(BUCKETS_PER_YEAR)))


def _read_affected_partitions(table: BatchTable, updates: DataFrame) -> DataFrame:
    """Read only the partitions affected by ``updates``."""
    partition_key = F.concat_ws("/", *PARTITION_COLUMNS)
    affected_keys = [
        row[0]
        for row in _with_bucket(updates).select(partition_key).distinct().collect()
    ]
    return (
        table.read_newest_partitions()
        .filter(partition_key.isin(affected_keys))
        .drop("bucket")
    )


def _rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Add the bucket and rebalance to avoid small files, splitting large partitions across tasks."""
    return _with_bucket(df).hint("rebalance", *PARTITION_COLUMNS)


class CurrentPlans:
    """The latest known name and premium of each plan in each place and year."""

    KEY = (*PLACE_YEAR_KEY, "plan_id")
    SCHEMA = struct_of(
        **PLACE_YEAR_COLUMNS,
        plan_id=TEXT,
        plan_name=TEXT,
        premium=DOUBLE,
        search_id=LONG,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        origin=TEXT,
        page_no=INT,
        plan_pos=INT,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = _bucketed_table(spark, path, self.SCHEMA)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self.table.read_newest_partitions().drop(
            "origin", "page_no", "plan_pos", "bucket"
        )

    def merge_stored(self, searches: DataFrame, plans: DataFrame) -> None:
        """Upsert plans from ``stored_plans`` rows."""
        self._merge(
            searches, plans.withColumns({"origin": F.lit(STORED), "page_no": F.lit(0)})
        )

    def merge_pages(self, searches: DataFrame, raw_pages: DataFrame) -> None:
        """Upsert plans from raw pages. Duplicate pages rank equally, so they need no deduplication."""
        plans = explode_plans(
            decode_pages(raw_pages, struct_of(id=TEXT, name=TEXT, premium=DOUBLE))
        )
        renamed_plans = plans.withColumnsRenamed({"id": "plan_id", "name": "plan_name"})
        self._merge(searches, renamed_plans.withColumn("origin", F.lit(PAGES)))

    def _merge(self, searches: DataFrame, plans: DataFrame) -> None:
        requested_at = F.col("requested_at")
        incoming = (
            join_search_columns(plans, searches, *PLACE_YEAR_KEY, "requested_at")
            .dropna(subset=[*PLACE_KEY, "plan_id"])
            .withColumns({"first_seen": requested_at, "last_seen": requested_at})
        )
        latest = self._winners(incoming)
        # Skip the merge on the initial load, which is usually the largest and has no existing rows.
        if self.table.finished():
            updates = materialize(latest)
            latest = self._winners(
                _read_affected_partitions(self.table, updates).unionByName(updates)
            )
        self.table.append(_rebalance_by_partition(latest))

    def _winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the plan's first occurrence in the latest search."""
        precedence = F.struct(
            "last_seen",
            "search_id",
            F.col("origin") == PAGES,
            -F.col("page_no"),
            -F.col("plan_pos"),
        )
        value_columns = [
            name for name in self.SCHEMA.names if name not in (*self.KEY, "first_seen")
        ]
        return (
            df.groupBy(*self.KEY)
            .agg(
                F.max_by(F.struct(*value_columns), precedence).alias("winner"),
                F.min("first_seen").alias("first_seen"),
            )
            .select(*self.KEY, "winner.*", "first_seen")
        )


class CurrentBenefits:
    """Benefit rows per place and year, taken from the latest search that has any.

    A newer search replaces all rows for its place-year, so withdrawn plans are removed. The small
    ``holders`` index table maps each place-year to its current search. Each index batch is written
    just before the data batch with the same ID.
    """

    SCHEMA = struct_of(
        **PLACE_YEAR_COLUMNS,
        search_id=LONG,
        requested_at=TIMESTAMP,
        origin=TEXT,
        **BENEFIT_COLUMNS,
    )
    HOLDERS = struct_of(
        **PLACE_YEAR_COLUMNS,
        search_id=LONG,
        requested_at=TIMESTAMP,
        origin=TEXT,
        n_rows=LONG,
        is_new=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = _bucketed_table(spark, path, self.SCHEMA)
        self.holders = BatchTable(spark, f"{path}/holders", self.HOLDERS)

    def read(self) -> DataFrame:
        """Read the table as of the last committed replacement."""
        return self.table.read_newest_partitions().drop("bucket")

    def slots(self) -> DataFrame:
        """Return the current search for each place-year, with its row and plan counts."""
        return (
            self.read()
            .groupBy(*PLACE_YEAR_KEY, "search_id", "origin")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("plan_id").alias("n_plans"),
            )
        )

    def replace(
        self,
        searches: DataFrame,
        raw_pages: DataFrame,
        stored_benefits: DataFrame | None = None,
    ) -> None:
        """Replace each place-year's rows from ``stored_benefits``, if given, then from raw pages.

        Pages are used only for complete searches (those that reached their reported total), where
        they supersede the stored rows. For each search it contains, ``raw_pages`` must include all
        pages ingested so far.
        """
        n_rows = row_count_columns()["n_benefit_rows"].alias("n_rows")
        page_metadata = deduplicate_by_page_key(
            decode_pages(raw_pages, ROW_COUNT_FIELDS),
            "error_kind",
            "n_plans",
            "total",
            n_rows,
        )
        complete_searches = materialize(
            aggregate_search_outcomes(
                page_metadata, F.sum("n_rows").alias("n_rows")
            ).filter("full")
        )

        if stored_benefits is not None:
            stored_counts = stored_benefits.groupBy("search_id").agg(
                F.count("*").alias("n_rows")
            )
            candidates = stored_counts.join(complete_searches, "search_id", "left_anti")
            self._rewrite(
                self._slot_holders(searches, candidates, STORED), stored_benefits
            )

        current_searches = self._slot_holders(
            searches, complete_searches.filter(F.col("n_rows") > 0), PAGES
        )
        pages_to_load, _ = split_by_candidate_keys(
            raw_pages, current_searches.filter("is_new").select("search_id")
        )
        self._rewrite(current_searches, flatten_benefits(pages_to_load))

    def _slot_holders(
        self, searches: DataFrame, candidates: DataFrame, origin: str
    ) -> DataFrame:
        """Write and return the latest search per place-year, with ``is_new`` marking changes."""
        existing = self.holders.read(self.table.finished()[-1:]).drop("batch")
        incoming = join_search_columns(
            candidates.select("search_id", "n_rows"),
            searches,
            *PLACE_YEAR_KEY,
            "requested_at",
        )
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            incoming.withColumns({"origin": F.lit(origin), "is_new": F.lit(True)})
        )
        # Reload the same search only if pages supersede its stored rows or more rows have arrived.
        tie_break = F.struct(F.col("origin") == PAGES, "n_rows", ~F.col("is_new"))
        order_by = ("requested_at", "search_id", "tie_break")
        batch_id = self.table.next_batch()
        self.holders.write(
            latest_per_key(
                combined.withColumn("tie_break", tie_break), PLACE_YEAR_KEY, order_by
            ),
            batch_id,
        )
        return self.holders.read([batch_id])

    def _rewrite(self, current_searches: DataFrame, benefits: DataFrame) -> None:
        new_searches = current_searches.filter("is_new")
        unchanged_rows = _read_affected_partitions(self.table, new_searches).join(
            current_searches.filter(~F.col("is_new")), "search_id", "left_semi"
        )
        new_rows = benefits.join(new_searches, "search_id").select(*self.SCHEMA.names)
        self.table.append(_rebalance_by_partition(unchanged_rows.unionByName(new_rows)))
