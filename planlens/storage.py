"""Scratch directories, checkpointing and file listing on any shared Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="planlens-")
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    checkpoint_dir = f"{sc.getCheckpointDir()}/"
    if not checkpoint_dir.startswith(f"{fs.makeQualified(hadoop_path).toString()}/"):
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique directory path on shared storage."""
    return out_dir or f"{get_shared_root(spark)}/planlens-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so the result is reused and survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that Spark has accurate size statistics.

    A later join broadcasts the table if it is small and shuffles it otherwise. With estimates
    alone, Spark would shuffle the large side before learning how small this side is. Iterative
    jobs also need this: a checkpoint inherits its plan's size estimate, which every iteration
    with a join would square.

    ``rows`` must not contain variants, which don't round-trip through Parquet inside arrays.
    """
    spark = rows.sparkSession
    scratch_dir = _new_scratch_dir(spark)
    rows.write.partitionBy(*partition_by).parquet(scratch_dir)
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a scratch table for reuse across writes, and delete it on context exit.

    This avoids Spark's cache, which builds on-heap batches of 10,000 rows regardless of row size.
    As with :func:`measured`, ``rows`` must not contain variants.
    """
    spark = rows.sparkSession
    scratch_dir = _new_scratch_dir(spark)
    try:
        rows.write.parquet(scratch_dir)
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _new_scratch_dir(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/planlens-scratch-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as reported by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()
