"""Detect near-duplicate texts using MinHash LSH forest candidates, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated first, so copies add no further cost.
2. The LSH forest generates candidate pairs by longest common prefix.
3. Overflowing buckets are split further, which misses some pairs. An exact prefix filter (Xiao et
   al., WWW 2008) over just those documents recovers them. It pairs each document with a central
   one and generates more candidates only for those that end up in a different component from it,
   so a large cluster of near-duplicates is never expanded into all of its pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlens.llm.corpus import deduplicate_by_id, configure_python_tasks, filter_by_ids
from planlens.llm.linking import find_component_roots, with_component_root
from planlens.llm.lsh_forest import LSHForest
from planlens.llm.shingles import compute_shingles, compute_signatures
from planlens.operators.keyed import join_null_safe, latest_per_key
from planlens.storage import measured


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (its lowest id) and ``kept`` for each ``doc_id``.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``threshold``, ignoring ASCII case. A text shorter than one shingle yields a single shingle.
    Null and blank texts have no shingles and are never linked; long texts are not truncated.
    Duplicate ids resolve to the longest text, rows with a null id are dropped, and other columns
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    configure_python_tasks()
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    raw_signatures = compute_signatures(docs, shingle_words, forest.n_symbols)
    signatures = measured(
        latest_per_key(raw_signatures, ["doc_id"], ["rank"]).drop("rank")
    )
    distinct_sets = measured(
        signatures.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    ratio = Fraction(threshold).limit_denominator(10**6)
    roots = _find_components(
        docs, measured(forest.neighbours(distinct_sets, ratio)), ratio, shingle_words
    )

    components = with_component_root(distinct_sets, roots, "doc_id", "root").select(
        "set_key", "root"
    )
    component_id = F.coalesce("root", "doc_id")
    return signatures.join(components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row, with all its columns, per component found by :func:`find_near_duplicates`."""
    kept_ids = find_near_duplicates(docs, threshold).filter("kept").select("doc_id")
    unique_docs = deduplicate_by_id(docs).alias("rows")
    return unique_docs.join(
        kept_ids.alias("kept"), F.col("rows.doc_id") == F.col("kept.doc_id"), "semi"
    )


def _find_components(
    docs: DataFrame, candidates: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the component roots of the documents that belong to a verified pair."""
    candidate_ids = candidates.select(
        F.explode(F.array("a", "b")).alias("doc_id")
    ).distinct()
    shingle_sets = measured(
        compute_shingles(
            deduplicate_by_id(filter_by_ids(docs, candidate_ids)), shingle_words
        )
    )
    overflow_ids = candidates.filter("b IS NULL").select(F.col("a").alias("doc_id"))
    prefix_index = measured(
        _build_prefix_index(filter_by_ids(shingle_sets, overflow_ids), threshold)
    )

    candidate_pairs = candidates.filter("b IS NOT NULL").union(
        prefix_index.select("doc_id", "centre")
    )
    edges = measured(_verify_pairs(candidate_pairs, shingle_sets, threshold))
    roots = find_component_roots(edges)
    extra_edges = measured(
        _verify_pairs(
            _find_cross_component_pairs(prefix_index, roots, threshold),
            shingle_sets,
            threshold,
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_component_roots(edges.union(extra_edges))
    )


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size_sum: Column
) -> Column:
    """Check whether two sets with the given overlap and summed sizes meet the Jaccard threshold."""
    overlap = overlap.cast("long")
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs ``a``, ``b`` whose exact Jaccard similarity meets the threshold."""
    ordered_pairs = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return (
        ordered_pairs.filter("a < b")
        .distinct()
        .join(shingle_sets.toDF("a", "of_a"), "a")
        .join(shingle_sets.toDF("b", "of_b").hint("merge"), "b")
        .filter(
            _meets_jaccard_threshold(
                threshold, overlap, F.size("of_a") + F.size("of_b")
            )
        )
        .select("a", "b")
    )


def _build_prefix_index(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each document by the shingles that could be the rarest it shares with a near-duplicate.

    ``room`` counts the document's shingles that are at least as frequent, an upper bound on the
    overlap in that case. ``centre`` is the document in the shingle's posting list with the highest
    ``typicality``, the mean document frequency of its shingles (counting unshared ones as 0).
    """
    size, max_overlap = F.col("size"), F.col("room")
    postings = shingle_sets.select(
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    doc_window = Window.partitionBy("doc_id")
    prefix_postings = measured(
        join_null_safe(postings, shared_shingles, ["shingle"])
        .withColumn(
            "room",
            F.row_number().over(doc_window.orderBy(F.desc("n_holders"), "shingle")),
        )
        .withColumn("typicality", F.sum("n_holders").over(doc_window) / size)
        .filter(_meets_jaccard_threshold(threshold, max_overlap, size + max_overlap))
    )
    shingle_stats = prefix_postings.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("centre"),
    )
    return (
        join_null_safe(prefix_postings, shingle_stats, ["shingle"])
        .filter(
            _meets_jaccard_threshold(threshold, max_overlap, size + F.col("smallest"))
        )
        .select("shingle", "doc_id", "size", "room", "centre")
    )


def _find_cross_component_pairs(
    prefix_index: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that could still merge two components; ``a`` is outside its centre's component."""
    postings = with_component_root(prefix_index, roots, "doc_id", "root")
    outliers = with_component_root(postings, roots, "centre", "central_root").filter(
        "root != central_root"
    )
    max_overlap = F.least("apart.room", "listed.room")
    return (
        outliers.alias("apart")
        .join(postings.alias("listed"), "shingle")
        .filter(F.col("apart.root") != F.col("listed.root"))
        .filter(
            _meets_jaccard_threshold(
                threshold, max_overlap, F.col("apart.size") + F.col("listed.size")
            )
        )
        .select(F.col("apart.doc_id").alias("a"), F.col("listed.doc_id").alias("b"))
    )
