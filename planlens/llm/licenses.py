"""Detect license names and notices by k-gram diagonal voting, using only built-in functions.

Each word k-gram of a document is hash-joined to its occurrences in the templates. Each hit votes
for a diagonal: its position in the document minus its offset in the template. An exact copy puts
all its votes on one diagonal, while each inserted or deleted word shifts the remaining votes to an
adjacent one. Nearby diagonals are therefore merged before the span is verified against the actual
words. Only the hits and one row per document are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planlens.llm.corpus import text_dedup_order
from planlens.llm.license_templates import TEMPLATES, LicenseTemplate
from planlens.operators.keyed import latest_per_key

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# License names can be just two words. Notices need longer k-grams, or "of the" would match everywhere.
NAME_GRAM, NOTICE_GRAM = 2, 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_similarity: float = 0.7,
    max_shift: int = 8,
) -> DataFrame:
    """Return ``n_words`` and the ``spans`` matching a template, in text order, for each ``doc_id``.

    Each span has ``first_word`` (0-based), ``n_words``, ``template`` (index into ``templates``),
    ``label`` and ``similarity``: the number of words matched in order, divided by the length of the
    span or the template, whichever is longer. License names must match in full, and every
    occurrence is reported. Notices must reach ``min_similarity`` and may be misaligned by up to
    ``max_shift`` words. Matching ignores ASCII punctuation and ASCII case.

    Null and empty texts have no words or spans, and long texts are not truncated. Duplicate ids
    resolve to the longest text, rows with a null id are dropped, and other columns are ignored.
    """
    # Safe to broadcast: the templates are literals, so their size doesn't depend on the data.
    template_table = F.broadcast(_build_template_table(docs.sparkSession, templates))
    doc_keys = ("doc_id", "rank", "n_words")
    hit = F.struct("offset", "position", "gram")
    diagonals = (
        _find_kgram_matches(docs.filter("doc_id IS NOT NULL"), template_table)
        .groupBy(
            *doc_keys,
            "template",
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set(F.when(F.col("template").isNotNull(), hit)).alias("hits"))
        .repartition("doc_id")
    )

    window = Window.partitionBy(*doc_keys, "template").orderBy("diagonal")
    window = window.rangeBetween(-max_shift, max_shift)
    votes = F.struct(F.size("hits").alias("votes"), "diagonal")
    merged_hits = F.when(
        votes == F.max(votes).over(window),
        F.flatten(F.collect_list("hits").over(window)),
    )
    candidate_hits = F.when(F.col("is_notice"), F.col("merged")).otherwise(
        F.col("hits")
    )
    threshold = F.when(F.col("is_notice"), min_similarity).otherwise(1.0)
    accepted_span = F.when(F.col("span.similarity") >= threshold, F.col("span"))
    doc_spans = (
        diagonals.withColumn("merged", merged_hits)
        .join(template_table, "template", "left")
        .withColumn("span", _verify_matches(candidate_hits))
        .groupBy(*doc_keys)
        .agg(F.sort_array(F.collect_list(accepted_span)).alias("spans"))
    )
    return latest_per_key(doc_spans, ["doc_id"], ["rank"]).drop("rank")


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _sliding_windows(words: Column) -> Column:
    """Return a struct of the ``NOTICE_GRAM`` words starting at each position, padded with nulls."""
    return F.arrays_zip(
        *(F.slice(words, i + 1, F.size(words)) for i in range(NOTICE_GRAM))
    )


def _lookahead_columns(k: int) -> list[Column]:
    return [F.col("ahead")[str(i)] for i in range(k)]


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        F.struct(*map(F.lit, (index, *template)))
        for index, template in enumerate(templates)
    ]
    table = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*rows)).alias("template", "label", "text", "is_notice")
    )
    k = F.when(F.col("is_notice"), NOTICE_GRAM).otherwise(NAME_GRAM)
    return table.withColumns({"wording": _tokenize(F.col("text")), "k": k}).drop("text")


def _find_kgram_matches(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the k-grams whose hash occurs in a template, keeping at least one row per document."""
    template_kgrams = (
        templates.select(
            "*",
            F.posexplode(_sliding_windows(F.col("wording"))).alias("offset", "ahead"),
        )
        .filter(F.col("offset") + F.col("k") <= F.size("wording"))
        .select(
            "template",
            "offset",
            F.xxhash64(*_lookahead_columns(NAME_GRAM)).alias("short_hash"),
            F.when(
                F.col("is_notice"), F.xxhash64(*_lookahead_columns(NOTICE_GRAM))
            ).alias("long_hash"),
        )
    )
    words = F.col("words")
    long_hash = F.col("long_hash")
    doc_kgrams = docs.select(
        "doc_id",
        text_dedup_order().alias("rank"),
        _tokenize(F.col("text")).alias("words"),
    ).select(
        "doc_id",
        "rank",
        F.size(words).cast("long").alias("n_words"),
        F.posexplode_outer(_sliding_windows(words)).alias("position", "ahead"),
    )
    join_condition = [
        F.xxhash64(*_lookahead_columns(NAME_GRAM)) == F.col("short_hash"),
        long_hash.isNull()
        | (F.xxhash64(*_lookahead_columns(NOTICE_GRAM)) == long_hash),
    ]
    return (
        doc_kgrams.join(F.broadcast(template_kgrams), join_condition, "left")
        .filter(F.col("template").isNotNull() | (F.zeroifnull("position") == 0))
        .withColumn("gram", F.array(*_lookahead_columns(NOTICE_GRAM)))
    )


def _verify_matches(hits: Column) -> Column:
    """Build a span from the hits that match the template's words and advance in both texts."""
    k, template_words = F.col("k"), F.col("wording")

    def make_state(
        first: Column, position: Column, offset: Column, n_matched: Column
    ) -> Column:
        fields = {
            "first": first,
            "position": position,
            "offset": offset,
            "n_matched": n_matched,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def extend_match(acc: Column, hit: Column) -> Column:
        position, offset = hit["position"], hit["offset"]
        n_new_words = F.least(k, position - acc["position"], offset - acc["offset"])
        is_exact_match = F.slice(hit["gram"], 1, k) == F.slice(
            template_words, offset + 1, k
        )
        first = F.coalesce(acc["first"], position)
        extended = make_state(first, position, offset, acc["n_matched"] + n_new_words)
        return F.when(is_exact_match & (n_new_words > 0), extended).otherwise(acc)

    def to_span(acc: Column) -> Column:
        n_words = acc["position"] + k - acc["first"]
        return F.struct(
            acc["first"].cast("long").alias("first_word"),
            n_words.alias("n_words"),
            "template",
            "label",
            (acc["n_matched"] / F.greatest(n_words, F.size(template_words))).alias(
                "similarity"
            ),
        )

    initial_state = make_state(F.lit(None).cast("int"), -k, -k, F.lit(0))
    return F.aggregate(F.sort_array(hits), initial_state, extend_match, to_span)
