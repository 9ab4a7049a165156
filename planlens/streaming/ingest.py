"""Streaming ingest that flattens pages into tables as they arrive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.quality.rules import SECONDS_PER_DAY
from planlens.schemas import INT, LONG, PAGE_KEY, TEXT, struct_of
from planlens.sinks.batches import BatchTable, write_together
from planlens.sources.flatten import decode_for_tables, explode_plans_outer
from planlens.sources.pages import deduplicate_pages, select_error_rows
from planlens.sources.tables import repartition_small_scan
from planlens.sources.typed_tables import (
    PLAN_FIELDS,
    TYPED_TABLE_SCHEMAS,
    build_typed_tables,
    plans_with_other_keys,
)
from planlens.storage import cached, find_paths
from planlens.streaming.base import PageStreamJob

ERRORS_SCHEMA = struct_of(
    search_id=LONG, page_no=INT, http_status=INT, error_kind=TEXT, body=TEXT
)
INGESTED_PAGES_SCHEMA = struct_of(search_id=LONG, page_no=INT, day=LONG, batch=LONG)
COUNT_COLUMNS = {
    "plans": "n_plans",
    "benefits": "n_benefit_rows",
    "deductibles": "n_deductible_rows",
    "errors": "n_errors",
}


class PageIngest(PageStreamJob):
    """Ingests each page exactly once into ``plans``, ``benefits``, ``deductibles`` and ``errors``.

    Ingested page keys are stored in ``ingested_pages``, partitioned by fetch day. Duplicates of a
    page share the same day, so a micro-batch deduplicates against only its own day partitions.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.keys_dir = f"{out_dir}/ingested_pages"
        self.tables = {
            name: BatchTable(spark, f"{out_dir}/{name}", schema)
            for name, schema in (
                TYPED_TABLE_SCHEMAS | {"errors": ERRORS_SCHEMA}
            ).items()
        }

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        batch_df = batch_df.withColumn(
            "day", F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY)
        )
        new_pages = deduplicate_pages(
            repartition_small_scan(batch_df, PAGE_KEY),
            self.taken_before(batch_df, batch),
        )
        decoded = decode_for_tables(new_pages, PLAN_FIELDS).withColumn(
            "plans", plans_with_other_keys()
        )
        exploded = explode_plans_outer(decoded, "day").withColumn(
            "id", F.col("id").cast("string")
        )
        with cached(exploded) as staged:
            plans = staged.filter(F.isnotnull("plan_pos"))
            pages = staged.filter(F.zeroifnull("plan_pos") == 0)
            page_keys = pages.select(*PAGE_KEY, "day", F.lit(batch).alias("batch"))
            writer = page_keys.hint("rebalance", "day").write.partitionBy(
                "day", "batch"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.keys_dir, "overwrite"
            )
            outputs = build_typed_tables(plans) | {"errors": select_error_rows(pages)}
            write_together(self.tables, outputs, batch)

    def taken_before(self, batch_df: DataFrame, batch: int) -> DataFrame | None:
        """Return the page keys that earlier batches ingested for any ``day`` in ``batch_df``.

        Returns None if none of those day partitions exist.
        """
        days = ",".join(
            str(row.day) for row in batch_df.select("day").distinct().collect()
        )
        partition_dirs = find_paths(self.spark, f"{self.keys_dir}/day={{{days}}}")
        if not partition_dirs:
            return None
        reader = self.spark.read.schema(INGESTED_PAGES_SCHEMA).option(
            "basePath", self.keys_dir
        )
        return reader.parquet(*partition_dirs).filter(F.col("batch") < batch)

    def read(self, table_name: str) -> DataFrame:
        """Read one of the four output tables."""
        return self.tables[table_name].read().drop("batch")

    def result(self) -> DataFrame:
        """Return the number of rows each page added to each table."""
        dfs = (
            self.read(name).select(*PAGE_KEY, F.lit(name).alias("table"))
            for name in self.tables
        )
        counts = (
            F.count_if(F.col("table") == table).alias(alias)
            for table, alias in COUNT_COLUMNS.items()
        )
        return reduce(DataFrame.unionByName, dfs).groupBy(*PAGE_KEY).agg(*counts)
