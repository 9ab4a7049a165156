import random
import re

import pytest

from planlens.llm.jobs import license_scan
from planlens.llm.license_templates import (
    FAMILY_NAMES,
    NOTICE_TEXTS,
    TEMPLATES,
    LicenseTemplate,
)
from planlens.llm.licenses import scan_licenses
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, uses_python_workers


def brute_force_license_matches(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    matches = sorted(
        (start, name.label)
        for name in FAMILY_NAMES
        for start in range(len(words))
        if words[start : start + len(name.text.split())] == name.text.split()
    )
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first, last, labels


def test_counts_every_occurrence_of_license_family_names(spark, tmp_path):
    rng = random.Random(8)
    parts = (
        "GNU general|public|License|license|apache|MIT|MİT|cc|CC-BY|by|é|_|\n|0".split(
            "|"
        )
    )
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "gnu general x public license",
        "cc by " * 5000,
        "w " * 10**5 + "cc by",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scan_df = license_scan(spark, str(tmp_path))
    assert not uses_python_workers(scan_df)
    rows = rows_of(scan_df)
    assert [row[:6] for row in rows] == [
        brute_force_license_matches(*row) for row in enumerate(texts)
    ]
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) <= {
            "",
            *labels.split(","),
        } and score == bool(labels)


def test_every_template_matches_its_own_text(spark):
    docs = documents(
        spark, [f"see here: {template.text} (end)" for template in TEMPLATES]
    )
    for row in scan_licenses(docs).collect():
        self_matches = [span for span in row.spans if span.template == row.doc_id]
        assert [(span.first_word, span.similarity) for span in self_matches] == [
            (2, 1.0)
        ]


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    words = re.findall(r"\w+", NOTICE_TEXTS["mit"])
    n = len(words)
    cases = [
        (words[:10] + ["new", "words"] + words[10:], [(0, n + 2, n / (n + 2))]),
        (words[:8] + words[9:18] + ["other"] + words[19:], [(0, n - 1, (n - 2) / n)]),
        (words + words, [(0, n, 1.0), (n, n, 1.0)]),
        (words[:14] + ["filler"] * 30 + words[14:], []),
        (words[14:] + words[:14], []),
        (words[:12], []),
    ]
    docs = documents(spark, [" ".join(text) for text, _ in cases])
    scan_df = scan_licenses(
        docs, [LicenseTemplate("mit", NOTICE_TEXTS["mit"], is_notice=True)]
    )
    for row, (_, expected) in zip(
        scan_df.orderBy("doc_id").collect(), cases, strict=True
    ):
        actual = [
            (span.first_word, span.n_words, span.similarity) for span in row.spans
        ]
        assert actual == [pytest.approx(span) for span in expected]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
