"""Job entry points that read the :mod:`planlens.llm.corpus` tables from a data directory."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.llm import chat, mixing, pii
from planlens.llm.byte_bpe import ByteBPE
from planlens.llm.corpus import repartition_small_scan, read_corpus_table, filter_by_ids
from planlens.llm.cross_entropy import cross_entropy_difference
from planlens.llm.embedding_duplicates import find_embedding_duplicates
from planlens.llm.license_templates import FAMILY_NAMES
from planlens.llm.licenses import scan_licenses
from planlens.llm.near_duplicates import find_near_duplicates
from planlens.llm.top_k import quantise_embeddings, top_k_matches
from planlens.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER_VARIABLE = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"
REPORTED_PII_TYPES = ("email", "ip", "card", "phone")


def minhash_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingles and mark one per group to keep."""
    return find_near_duplicates(_read_documents(spark, data_dir), threshold)


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate vectors by cosine similarity and mark one per group to keep."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the high-quality subset, relative to the full corpus."""
    docs = _read_documents(spark, data_dir)
    high_quality_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1"
    )
    return cross_entropy_difference(docs, filter_by_ids(docs, high_quality_labels))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to their target weights and report how many words each document contributes."""
    return build_default_mix(_read_documents(spark, data_dir)).account()


def exact_top_k(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top-k inner products for each vector whose id is a multiple of ``query_step``."""
    vectors = quantise_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_matches(vectors.filter(F.col("vec_id") % query_step == 0), vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_default_toxicity_model(docs, data_dir).score("text").alias("score")
    scored = repartition_small_scan(docs).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def bpe_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = load_default_codec(ranks_file)
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_digest_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document names or quotes; base columns cover only family names."""
    spans, base_spans = F.col("spans"), F.col("base")
    return (
        scan_licenses(_read_documents(spark, data_dir))
        .withColumn(
            "base", F.filter(spans, lambda span: span["template"] < len(FAMILY_NAMES))
        )
        .select(
            "doc_id",
            "n_words",
            F.size(base_spans).cast("long").alias("n_base"),
            F.array_min(base_spans["first_word"]).alias("first_word"),
            F.array_max(base_spans["first_word"]).alias("last_word"),
            _join_sorted_distinct(base_spans["label"]).alias("base_labels"),
            _join_sorted_distinct(spans["label"]).alias("labels"),
            F.zeroifnull(F.array_max(spans["similarity"])).alias("score"),
        )
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with the preceding turns as context."""
    return chat.expand_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the four most common types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    doc_spans = _read_documents(spark, data_dir).select(
        "doc_id", pii.find_pii(F.col("text")).alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in REPORTED_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*REPORTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


COMMANDS = (
    minhash_near_duplicates,
    embedding_near_duplicates,
    cross_entropy_scores,
    source_mix,
    exact_top_k,
    toxicity_scores,
    bpe_digests,
    license_scan,
    chat_examples,
    pii_scan,
)


def build_default_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, with cyclic weights 3, 1, 2 and at most two epochs."""
    weights = mixing.cyclic_weights((3, 1, 2))
    return mixing.mix_sources(docs, weights, total_share=1.5, max_epochs=2)


def fit_default_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def load_default_codec(ranks_file: str | None = None) -> ByteBPE:
    """Load the BPE codec from ``ranks_file``, by default ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    return ByteBPE.from_file(
        ranks_file or Path(os.environ[TOKENIZER_VARIABLE], RANKS_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _join_sorted_distinct(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _digest_ids(lists: pa.Array) -> pa.Array:
    digests = (
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in lists
    )
    return pa.array(digests, pa.string())
