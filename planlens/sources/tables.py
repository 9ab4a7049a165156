"""Readers for a data directory that stores each table as a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens import codes, schemas
from planlens.session import apply_required_settings

STORED_TABLES = ("stored_plans", "stored_benefits", "stored_deductibles")

# Partitioning keys for tables with large text columns, which cost far more to parse than to read.
TEXT_TABLE_KEYS = {
    "raw_pages": schemas.PAGE_KEY,
    "csv_files": ("search_id", "file_name"),
}
TASKS_PER_SPLIT = 8


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    apply_required_settings(spark)
    schema = schemas.TABLE_SCHEMAS[name]
    df = (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )
    return (
        repartition_small_scan(df, TEXT_TABLE_KEYS[name])
        if name in TEXT_TABLE_KEYS
        else df
    )


def get_decode_task_count(df: DataFrame) -> int:
    """Return the task count: one per file split, or more if at least half the cores would idle."""
    splits = df.rdd.getNumPartitions()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(splits * TASKS_PER_SPLIT, cores) if 2 * splits <= cores else splits


def repartition_small_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scan of large text values by key, unless it already has enough partitions."""
    num_tasks = get_decode_task_count(df)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > df.rdd.getNumPartitions()
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def with_default_plan_year(searches: DataFrame) -> DataFrame:
    """Fill in the default plan year where ``year`` is null or the column is missing."""
    year = F.col("year") if "year" in searches.columns else F.lit(None)
    return searches.withColumn(
        "year", F.coalesce(year, F.lit(codes.DEFAULT_YEAR)).cast("int")
    )


def join_search_columns(df: DataFrame, searches: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from ``searches`` with an inner join on ``search_id``.

    The searches table grows with the data, so there is no broadcast hint. Spark broadcasts it
    while it is below the size threshold; above that, it shuffles and AQE splits skewed partitions.
    """
    return df.join(
        with_default_plan_year(searches).select("search_id", *columns), "search_id"
    )
