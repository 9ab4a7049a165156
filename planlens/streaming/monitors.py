"""Streaming monitors for a running crawl: service health and per-search progress."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.schemas import BOOLEAN, TIMESTAMP, LONG, DOUBLE, TEXT, struct_of
from planlens.sources.pages import decode_pages, is_valid_page, deduplicate_by_page_key
from planlens.streaming.base import LiveTable, PageStreamJob

ERROR_KINDS = ("http", "malformed", "api")

# Positions are tracked in bitmap blocks, each stored as one 64-bit long.
BLOCK_SIZE = 64
ALL_BITS_SET = -1


class ErrorRates(PageStreamJob):
    """Maintains ``error_rates``: deduplicated response and per-kind error counts per UTC hour."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        error_fields = {f"n_{kind}": LONG for kind in ERROR_KINDS}
        schema = struct_of(
            hour_start=TIMESTAMP, n_answers=LONG, **error_fields, error_share=DOUBLE
        )
        self.hours = LiveTable(spark, f"{out_dir}/error_rates", schema, ["hour_start"])

    def transform(self, pages: DataFrame) -> DataFrame:
        error_kind = F.col("error_kind")
        return (
            deduplicate_by_page_key(decode_pages(pages), "fetched_at", "error_kind")
            .groupBy(F.window("fetched_at", "1 hour"))
            .agg(
                F.count("*").alias("n_answers"),
                *(
                    F.count_if(error_kind == kind).alias(f"n_{kind}")
                    for kind in ERROR_KINDS
                ),
                (F.count(error_kind) / F.count("*")).alias("error_share"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        self.hours.update(batch_df, batch)

    def result(self) -> DataFrame:
        return self.hours.read()


class SearchCompletion(PageStreamJob):
    """Maintains ``search_status``: whether each search is complete, or its first missing offset.

    The state is a bitmap of the result positions covered by valid pages, with ``BLOCK_SIZE``
    positions per row. Merging bitmaps is order-independent and idempotent, and even an unbounded
    search produces small state rows that are distributed across all tasks.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        block_schema = struct_of(
            search_id=LONG,
            block=LONG,
            held=LONG,
            total=LONG,
            halted=BOOLEAN,
            last_fetched_at=TIMESTAMP,
        )
        status_schema = struct_of(
            search_id=LONG,
            next_offset=LONG,
            total=LONG,
            status=TEXT,
            last_fetched_at=TIMESTAMP,
        )
        self.blocks = LiveTable(
            spark, f"{out_dir}/held_positions", block_schema, ["search_id", "block"]
        )
        self.statuses = LiveTable(
            spark, f"{out_dir}/search_status", status_schema, ["search_id"]
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        start = F.col("page_offset")
        end = F.col("page_offset") + F.col("n_plans")
        # Every page contributes to block 0, which holds the search-level aggregates. A page also
        # emits the block of its exclusive end offset, so the first gap is in an existing block.
        block_range = F.sequence(F.floor(start / BLOCK_SIZE), F.floor(end / BLOCK_SIZE))
        block_ids = F.array_union(block_range, F.array(F.lit(0)))
        return (
            decode_pages(pages)
            .withColumn("block", F.explode(block_ids))
            .filter(F.col("block") >= 0)
            .groupBy("search_id", "block")
            .agg(
                F.bit_or(_bitmask_below(end).bitwiseXOR(_bitmask_below(start))).alias(
                    "held"
                ),
                F.max_by("total", F.when(is_valid_page(), F.col("page_no"))).alias(
                    "total"
                ),
                F.max_by(~is_valid_page(), "page_no").alias("halted"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        self.blocks.update(batch_df, batch)
        affected_blocks = self.blocks.read_groups_of(batch, ["search_id"])
        self.statuses.update(_compute_search_statuses(affected_blocks), batch)

    def result(self) -> DataFrame:
        return self.statuses.read()


def _bitmask_below(position: Column) -> Column:
    """Return a bitmask of the positions in the row's block that are below ``position``."""
    n_bits = F.greatest(position - F.col("block") * BLOCK_SIZE, F.lit(0))
    high_bits = F.call_function(
        "shiftleft", F.lit(ALL_BITS_SET).cast("long"), n_bits.cast("int")
    )
    return F.when(n_bits < BLOCK_SIZE, F.bitwise_not(high_bits)).otherwise(ALL_BITS_SET)


def _compute_search_statuses(blocks: DataFrame) -> DataFrame:
    def get_search_level_value(name: str) -> Column:
        return F.max(F.when(F.col("block") == 0, F.col(name))).alias(name)

    unset_bits = F.filter(
        F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1)), lambda i: F.bit_get("held", i) == 0
    )
    searches = blocks.groupBy("search_id").agg(
        F.min(F.col("block") * BLOCK_SIZE + F.get(unset_bits, 0)).alias("next_offset"),
        *map(get_search_level_value, ("total", "halted", "last_fetched_at")),
    )
    status = (
        F.when(F.col("next_offset") >= F.col("total"), "whole")
        .when(F.col("halted"), "failed")
        .otherwise("waiting")
    )
    return searches.withColumn("status", status)
