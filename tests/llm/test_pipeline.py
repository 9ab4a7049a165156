import random
from collections import Counter

import corpus_pipeline
from tests.builders import rows_of
from tests.failures import losing_shuffle_output
from tests.llm.builders import EDGE_CASE_TEXTS, split_words, random_words, table


def write_corpus(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    for name, rows in (("documents", docs), ("labels", labels)):
        table(spark, name, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, out_dir):
    # The toxic word and the email address are synthetic.
    rng = random.Random(12)
    texts = [
        " ".join(random_words(rng, 80) + ["zorblat"] * (n % 4 == 0)) for n in range(120)
    ]
    texts += [
        texts[1],
        f"{texts[2]} more",
        "write to someone@mail.example",
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        (n, text, None, rng.choice(["a", "b", None]), 0) for n, text in enumerate(texts)
    ]
    labels = [(n, None, int(n % 4 == 0)) for n in range(100)]
    data_dir = write_corpus(spark, tmp_path, docs + [docs[3], (None, "no id")], labels)

    tokens_df = corpus_pipeline.run(spark, data_dir, out_dir)
    stage_dfs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    filtered, deduplicated, masked, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_dfs
    )

    non_toxic = {n: text for n, text in enumerate(texts) if n % 4 or n >= 120}
    assert (
        dict(filtered) == non_toxic | {None: "no id"}
        and len(filtered) == len(non_toxic) + 2
    )
    duplicate_ids = (120, 121, texts.index("One"))
    assert deduplicated == [
        row for row in non_toxic.items() if row[0] not in duplicate_ids
    ]
    assert dict(masked) == dict(deduplicated) | {122: "write to [EMAIL]"}

    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (masked, mixed)
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 2
        and max(Counter(n for n, _ in mixed).values()) == 2
    )
    assert rows_of(tokens_df, "doc_id", "lossless") == [(n, True) for n, _ in mixed]


def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir):
    def compute_row_hashes() -> list[tuple]:
        return rows_of(
            corpus_pipeline.run(spark, sample_dir).selectExpr("doc_id", "xxhash64(*)")
        )

    baseline = compute_row_hashes()
    with losing_shuffle_output(spark, every=2):
        assert baseline and compute_row_hashes() == baseline


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
