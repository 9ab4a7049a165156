"""Corpus table schemas and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.operators.keyed import top_n_per_key
from planlens.session import register_pickle_by_value
from planlens.sources.tables import table_path
from planlens.storage import file_size

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

MAX_BROADCAST_IDS = 1_000_000
ROW_GROUP_BYTES = 128 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from ``data_dir``, keeping any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def configure_python_tasks() -> None:
    """Enable pickling by value and cap the Arrow batch size, unless the session already sets it.

    By default, Spark passes a task up to 64 MB of text per batch. Python workers and the JVM each
    retain buffers several times that size, even while idle.
    """
    register_pickle_by_value()
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of one small file, whose single row group would run on only one core."""
    spark, files = df.sparkSession, df.inputFiles()
    is_small_file = len(files) == 1 and file_size(spark, files[0]) <= ROW_GROUP_BYTES
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_small_file else df
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, which must be cheap to count.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the text. Above that limit,
    both sides are shuffled.
    """
    ids = ids.select("doc_id")
    should_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(ids) if should_broadcast else ids, "doc_id", "semi")


def text_dedup_order() -> Column:
    """Return the deduplication sort key: text length, then hash. The highest row per id is kept."""
    return F.struct(
        F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash")
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column of ``df``."""
    return "helper" + "_" * max(map(len, df.columns))


def deduplicate_by_id(docs: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Keep one row per ``doc_id`` and drop rows with a null id."""
    rank_col = unique_column_name(docs)
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    order_by = [text_dedup_order().desc(), *tie_breakers]
    return top_n_per_key(docs_with_id, ["doc_id"], order_by, 1, rank_col).drop(rank_col)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column is present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains no nulls, NaNs or infinities."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))
