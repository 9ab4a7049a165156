"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mask, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Every stage
processes texts without truncation and returns an empty DataFrame for empty input. All but the
last pass extra columns through unchanged, regardless of their names and including nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.llm.corpus import repartition_small_scan, read_corpus_table
from planlens.llm.jobs import (
    load_default_codec,
    build_default_mix,
    fit_default_toxicity_model,
)
from planlens.llm.near_duplicates import drop_near_duplicates
from planlens.llm.pii import mask_pii
from planlens.llm.toxicity import drop_toxic
from planlens.storage import resolve_output_dir


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Rows are scored independently, including duplicates and rows without an id. Null and empty
    texts score the same as a text with no informative n-grams. A score of exactly 0.5 is toxic.
    """
    return drop_toxic(
        repartition_small_scan(docs), fit_default_toxicity_model(docs, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by shingle similarity of 0.8 or more.

    The document with the lowest id is kept. Null and blank texts never match and are retained.
    For duplicate ids, one row with the longest text is kept. Rows without an id are dropped.
    """
    return drop_near_duplicates(repartition_small_scan(docs), threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, such as addresses, card numbers and phone numbers, with its type label.

    All rows are kept, including duplicates and rows without an id. Null and empty texts are
    unchanged. Overlapping spans are merged and labelled by the earliest span, longest on ties.
    """
    return mask_pii(repartition_small_scan(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source reaches its target weight.

    A null source is treated as a separate source. Null and blank texts have no words and are
    dropped, as are rows without an id. For duplicate ids, one row with the longest text is used.
    """
    return build_default_mix(repartition_small_scan(docs)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``, with ``lossless`` set if they decode to the same text.

    All rows are kept with their id, language and source, even if duplicated or if those are null.
    Null and empty texts have no tokens. Extra columns are dropped.
    """
    encoded = load_default_codec().round_trip("text").alias("encoded")
    return (
        repartition_small_scan(docs)
        .select("doc_id", "lang", "source", encoded)
        .select("doc_id", "lang", "source", "encoded.*")
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("pii", mask_personal_data),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a new directory named after it, under ``out_dir`` or by default on
    shared storage. The next stage reads its input from there.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
