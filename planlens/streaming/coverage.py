"""Streaming jobs that track mental-health coverage."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens import codes
from planlens.functions.charges import is_mental_health
from planlens.functions.columns import coalesce_array
from planlens.functions.json_text import string_value
from planlens.operators.keyed import latest_per_key
from planlens.schemas import (
    VARIANT,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    DOUBLE,
    PAGE_KEY,
    TEXT,
    struct_of,
    array_of_structs,
)
from planlens.sources.flatten import explode_plans
from planlens.sources.pages import decode_pages
from planlens.sources.tables import repartition_small_scan, join_search_columns
from planlens.storage import measured
from planlens.streaming.base import LiveTable, PageStreamJob

COVERAGE_SCHEMA = array_of_structs(type=TEXT, covered=BOOLEAN)
COUNTY_YEAR_KEY = ("fips", "year")
OFFER_KEY = (*COUNTY_YEAR_KEY, "plan_id")
BENEFIT_KEY = ["plan_id", "benefit_type"]
ALERT_KEY = ("search_id", *BENEFIT_KEY)


def _extract_plan_observations(pages: DataFrame) -> DataFrame:
    """Return each observed plan with its ``seen`` sort key, premium and ``full`` coverage flag."""
    covered = F.filter(
        coalesce_array(F.col("benefits")), lambda benefit: benefit["covered"]
    )
    missing_types = F.array_except(
        F.lit(list(codes.MENTAL_HEALTH_TYPES)), covered["type"]
    )
    decoded = decode_pages(
        pages, struct_of(id=VARIANT, premium=DOUBLE, benefits=COVERAGE_SCHEMA)
    )
    return explode_plans(decoded, "fetched_at").select(
        "search_id",
        string_value(F.col("id")).alias("plan_id"),
        F.struct("fetched_at", *PAGE_KEY, "plan_pos").alias("seen"),
        (F.size(missing_types) == 0).alias("full"),
        "premium",
    )


class CountyCoverage(PageStreamJob):
    """Maintains ``county_coverage``: plans per county, and how many cover all four benefit types.

    ``last_sightings`` stores the latest observation of each plan in each county by fetch time, so
    a late-arriving page never overwrites newer data. Only the counties in a batch are recomputed.
    ``read_searches`` is called for every batch, since new searches arrive along with the pages.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, read_searches: Callable[[], DataFrame]
    ):
        super().__init__(spark, out_dir)
        self.read_searches = read_searches
        seen_schema = struct_of(
            fetched_at=TIMESTAMP, search_id=LONG, page_no=INT, plan_pos=INT
        )
        observation_schema = struct_of(
            fips=TEXT,
            year=INT,
            plan_id=TEXT,
            seen=seen_schema,
            full=BOOLEAN,
            premium=DOUBLE,
        )
        county_schema = struct_of(
            fips=TEXT, year=INT, n_plans=LONG, n_full=LONG, min_full_premium=DOUBLE
        )
        self.sightings = LiveTable(
            spark, f"{out_dir}/last_sightings", observation_schema, OFFER_KEY, "seen"
        )
        self.counties = LiveTable(
            spark, f"{out_dir}/county_coverage", county_schema, COUNTY_YEAR_KEY
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        observations = _extract_plan_observations(
            repartition_small_scan(batch_df, PAGE_KEY)
        )
        offers = join_search_columns(
            observations, self.read_searches(), *COUNTY_YEAR_KEY
        ).dropna(subset=OFFER_KEY)
        self.sightings.update(latest_per_key(offers, OFFER_KEY, ["seen"]), batch)
        full_premium = F.when(F.col("full") & (F.col("premium") > 0), F.col("premium"))
        county_stats = (
            self.sightings.read_groups_of(batch, COUNTY_YEAR_KEY)
            .groupBy(*COUNTY_YEAR_KEY)
            .agg(
                F.count("*").alias("n_plans"),
                F.count_if("full").alias("n_full"),
                F.min(full_premium).alias("min_full_premium"),
            )
        )
        self.counties.update(county_stats, batch)

    def result(self) -> DataFrame:
        return self.counties.read()


class CoverageLossAlerts(PageStreamJob):
    """Maintains ``alerts``: previously covered mental-health benefits now reported as uncovered."""

    def __init__(self, spark: SparkSession, out_dir: str, stored_benefits: DataFrame):
        super().__init__(spark, out_dir)
        schema = struct_of(
            search_id=LONG, plan_id=TEXT, benefit_type=TEXT, first_seen=TIMESTAMP
        )
        earliest_first = -F.unix_micros("first_seen")
        self.alerts = LiveTable(
            spark, f"{out_dir}/alerts", schema, ALERT_KEY, earliest_first
        )
        self.stored_benefits = stored_benefits

    @cached_property
    def known(self) -> DataFrame:
        """Mental-health benefits ever stored as covered, materialized once for all batches."""
        covered_benefits = self.stored_benefits.filter(
            is_mental_health() & F.col("covered")
        )
        return measured(covered_benefits.select(*BENEFIT_KEY).distinct())

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        pages = decode_pages(
            repartition_small_scan(batch_df, PAGE_KEY),
            struct_of(id=TEXT, benefits=COVERAGE_SCHEMA),
        )
        coverage_losses = (
            explode_plans(pages, "fetched_at")
            .select("*", F.inline("benefits"))
            .withColumnsRenamed({"id": "plan_id", "type": "benefit_type"})
            .filter(is_mental_health() & ~F.col("covered"))
            .join(self.known, BENEFIT_KEY, "left_semi")
            .groupBy(*ALERT_KEY)
            .agg(F.min("fetched_at").alias("first_seen"))
        )
        self.alerts.update(coverage_losses, batch)

    def result(self) -> DataFrame:
        return self.alerts.read()
