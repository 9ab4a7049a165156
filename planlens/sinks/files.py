"""CSV and Parquet writers. Each writes a directory of part files, overwriting previous output."""

from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from planlens.functions.columns import quoted_col
from planlens.storage import file_size, find_paths, is_file

# By default Spark escapes quotes with a backslash and trims values. Most readers expect neither.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_COMPRESSION_CONF = "spark.planlens.csvCompression"
# Plan tables are 10-40x larger as CSV than their Parquet source files.
MAX_PLAIN_SOURCE_BYTES = 16 << 20
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def parquet_options(schema: StructType) -> dict[str, int]:
    """Return write options that keep row groups small for page bodies, to limit reader memory."""
    return {"parquet.block.row.count.limit": 512} if "body" in schema.names else {}


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything but previous output."""
    spark = rows.sparkSession
    file_names = (entry.rpartition("/")[2] for entry in find_paths(spark, f"{path}/*"))
    if is_file(spark, path) or not all(
        name.startswith(("part-", "_", ".")) for name in file_names
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    return rows.write.mode("overwrite")


def _choose_csv_compression(rows: DataFrame) -> str:
    spark = rows.sparkSession
    if configured_codec := spark.conf.get(CSV_COMPRESSION_CONF, None):
        return configured_codec
    cumulative_sizes = accumulate(file_size(spark, uri) for uri in rows.inputFiles())
    return (
        "gzip"
        if any(size > MAX_PLAIN_SOURCE_BYTES for size in cumulative_sizes)
        else "none"
    )


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV with a header (even if empty), doubled quotes and nested columns as JSON.

    ``compression`` or the ``CSV_COMPRESSION_CONF`` setting can specify a codec or ``none``.
    Otherwise, output is gzipped only if the input files total more than ``MAX_PLAIN_SOURCE_BYTES``.
    """
    nested_types = (ArrayType, MapType, StructType, VariantType)
    json_columns = {
        field.name: F.to_json(quoted_col(field.name))
        for field in rows.schema
        if isinstance(field.dataType, nested_types)
    }
    writer = _overwrite_writer(
        rows.withColumns(json_columns) if json_columns else rows, path
    )
    writer = writer.options(**CSV_DIALECT, **FAST_GZIP_OPTIONS)
    writer.csv(path, compression=compression or _choose_csv_compression(rows))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back to avoid recomputation downstream."""
    _overwrite_writer(rows, path).options(**parquet_options(rows.schema)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
