"""Shared streaming components: the page source, the job lifecycle and an upsert table.

Pages can arrive days late and must still be processed, so no job sets a watermark. Instead, state
is limited to keys and a few numbers, never response bodies or lists. Spark doesn't mitigate join
skew in stateful queries, so jobs that join do so per micro-batch and keep their state in a table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from planlens.operators.keyed import join_null_safe
from planlens.schemas import INT, TABLE_SCHEMAS, struct_of
from planlens.session import apply_required_settings
from planlens.sinks.batches import BatchTable
from planlens.storage import is_file


def read_page_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = 8 << 30
) -> DataFrame:
    """Stream the raw page Parquet files at ``path`` in size-limited micro-batches."""
    # A stream copies the session config at startup, so apply settings now rather than per batch.
    apply_required_settings(spark)
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS["raw_pages"]).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


class PageStreamJob(ABC):
    """Base class for page stream jobs that store their tables and checkpoint in ``out_dir``.

    A job restarted on the same directory resumes from its checkpoint. Writes are idempotent: each
    micro-batch has its own directories, so a replay overwrites its rows without duplicating them.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def transform(self, pages: DataFrame) -> DataFrame:
        """Apply any stateful transformations that use Spark's state store."""
        return pages

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch of :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(self, pages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(pages)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.out_dir}/progress/{type(self).__name__}"
            )
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, pages: DataFrame) -> DataFrame:
        """Process all available pages and return the :meth:`result`."""
        self.start(pages).awaitTermination()
        return self.result()


class LiveTable:
    """A merge-on-read table that resolves micro-batch upserts to one current row per key.

    The row with the highest ``rank`` is current; by default, that is the most recently written.
    Compaction is tiered: the last of every ``FAN_IN`` batches merges in the others, as does the
    last of every ``FAN_IN`` compacted batches, and so on. Read and write amplification therefore
    grow logarithmically with the number of batches. Compacted batches are partitioned by a hash of
    the first key column, so a lookup reads only the matching buckets.
    """

    FAN_IN = 8
    N_BUCKETS = 64
    UNMERGED = -1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        rank: Column | str = "batch",
    ):
        bucketed_schema = StructType([*schema, *struct_of(bucket=INT)])
        self.batches = BatchTable(spark, path, bucketed_schema, ["bucket"])
        self.columns = schema.names
        self.keys = list(keys)
        self.rank = rank

    def update(self, df: DataFrame, batch: int) -> None:
        """Upsert one micro-batch, compacting earlier batches when due."""
        df = df.select(*self.columns, F.lit(self.UNMERGED).alias("bucket"))
        to_compact = [n for n in self._needed(batch - 1) if n >= self._oldest_in(batch)]
        if to_compact:
            merged = df.withColumn("batch", F.lit(batch)).unionByName(
                self.batches.read(to_compact)
            )
            df = self._current(merged).withColumn("bucket", self._bucket())
            df = df.hint("rebalance", "bucket")
        self.batches.write(df, batch)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.batches.read(self._needed()))

    def read_groups_of(self, batch: int, key_prefix: Sequence[str]) -> DataFrame:
        """Return the current rows of every ``key_prefix`` group written in ``batch``."""
        updated = self.batches.read([batch]).select(*key_prefix)
        buckets = updated.agg(F.collect_set(self._bucket())).first()[0]
        history = self.batches.read_partitions(
            self._needed(batch), [self.UNMERGED, *buckets]
        )
        return self._current(
            join_null_safe(history, updated.distinct(), key_prefix, "left_semi")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.N_BUCKETS)).cast("int")

    def _oldest_in(self, batch: int) -> int:
        """Return the ID of the earliest batch whose rows are included in ``batch``."""
        span = 1
        while (batch + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return batch + 1 - span

    def _needed(self, max_batch: int | None = None) -> list[int]:
        """Return committed batches up to ``max_batch`` not yet compacted as of that batch."""
        active_batches = []
        for batch in reversed(self.batches.finished()):
            if max_batch is None or batch <= max_batch:
                active_batches.append(batch)
                max_batch = self._oldest_in(batch) - 1
        return active_batches

    def _current(self, history: DataFrame) -> DataFrame:
        current_row = F.max_by(F.struct(*self.columns), self.rank)
        return history.groupBy(*self.keys).agg(current_row.alias("row")).select("row.*")
