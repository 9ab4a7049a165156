"""Append-only Parquet tables stored as numbered batch directories, immutable once committed.

A batch is committed when Spark writes its ``_SUCCESS`` marker. Partial writes are therefore
invisible to readers and are overwritten on retry. Each table supports one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from planlens.schemas import INT, struct_of
from planlens.session import run_concurrently
from planlens.sinks.files import parquet_options
from planlens.storage import find_paths


@dataclass(frozen=True)
class BatchTable:
    """A table stored in ``<path>/batch=<n>`` directories. Reads add ``batch`` as the last column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def folder(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/batch={batch_id}"

    def finished(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = find_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def next_batch(self) -> int:
        """Return the ID after the latest committed batch, or 1 for a new table."""
        return max(self.finished(), default=0) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from a previous attempt."""
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        # Dynamic overwrite would keep a previous attempt's partitions and skip the _SUCCESS marker.
        writer = writer.options(
            partitionOverwriteMode="static", **parquet_options(self.schema)
        )
        writer.parquet(self.folder(batch_id), mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Write the next batch."""
        self.write(df, self.next_batch())

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.finished() if batch_ids is None else batch_ids
        return self._read_folders([self.folder(batch_id) for batch_id in batch_ids])

    def read_partitions(
        self, batch_ids: Sequence[int], values: Sequence[int]
    ) -> DataFrame:
        """Read the given batches, pruned to ``values`` of the first partition column.

        Files in other partitions are never listed.
        """
        partition_names = {f"{self.partition_by[0]}={value}" for value in values}
        paths = (
            path
            for n in batch_ids
            for path in find_paths(self.spark, f"{self.folder(n)}/*")
        )
        return self._read_folders(
            [path for path in paths if path.rpartition("/")[2] in partition_names]
        )

    def read_newest_partitions(self) -> DataFrame:
        """Read each partition from the latest committed batch that contains it.

        Intended for copy-on-write tables, where each batch fully rewrites a subset of partitions.
        """
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        latest_paths = {
            tuple(path.split("/")[-len(self.partition_by) :]): path
            for batch_id in self.finished()
            for path in find_paths(self.spark, f"{self.folder(batch_id)}/{pattern}")
        }
        return self._read_folders(list(latest_paths.values())).drop("batch")

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, *struct_of(batch=INT)])
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


def write_together(
    tables: dict[str, BatchTable], dfs: dict[str, DataFrame], batch_id: int
) -> None:
    """Write to several tables concurrently under the same batch ID."""
    spark = next(iter(tables.values())).spark
    run_concurrently(
        spark,
        *(partial(table.write, dfs[name], batch_id) for name, table in tables.items()),
    )
