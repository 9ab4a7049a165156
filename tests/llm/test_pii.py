"""Tests for PII detection and masking. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from planlens.llm.jobs import pii_scan
from planlens.llm.pii import find_pii, mask_pii
from tests.builders import rows_of
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    uses_python_workers,
    table,
)

CARD_NUMBER = "4111 1111-1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if pii_type == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if pii_type == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def test_common_pii_types_match_reference_patterns(spark, tmp_path):
    rng = random.Random(11)
    parts = [
        *"@@..__++- ()a🙂\n10",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "255.",
        "256",
        "0007.",
        "9" * 11,
    ]
    parts += [CARD_NUMBER, CARD_NUMBER, "+1 (555) 010-99", " order ", " version "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + [
        None
    ]
    table(spark, "documents", enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scan_df = pii_scan(spark, str(tmp_path))
    assert not uses_python_workers(scan_df)
    for text, (_, *counts, base_sha256, spans) in zip(
        texts, rows_of(scan_df), strict=True
    ):
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(pii_type, match[0])
            ]
            for pii_type, pattern in REFERENCE_PATTERNS.items()
        ]
        expected_spans = ",".join(sum(spans_by_type, []))
        assert counts == list(map(len, spans_by_type)) and spans.startswith(
            expected_spans
        ), text
        assert base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_masking_depends_on_checksums_and_context(spark):
    masked = {
        f"🙂 a@b.example, {CARD_NUMBER}.": "🙂 [EMAIL], [CARD].",
        "to root@10.0.0.1 or 10.0.0.2": "to [EMAIL] or [IP]",
        "GB82 WEST 1234 5698 7654 32 BIC": "[IBAN] BIC",
        "amex 3782 822463 10005": "amex [SHORT_CARD]",
        "call (212) 555-0100 now": "call [LOCAL_PHONE] now",
        "call +1 (212) 555-0100": "call [PHONE]",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    unchanged = [
        "GB82 WEST 1234 5698 7654 33",
        "3782 822463 10005",
        "212-555-0100",
        "123-45-6789",
    ]
    unchanged += [
        "ssn 666-45-6789",
        "call about order 212-555-0100",
        "1.2.3.256",
        *EDGE_CASE_TEXTS,
    ]
    unchanged += ["7" * 300_000, "1 " * 150_000, "a." * 150_000 + "@"]
    docs = documents(spark, [*masked, *unchanged])
    result_df = mask_pii(docs)
    assert result_df.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        result_df
    )
    originals = rows_of(docs, "doc_id", "text")
    expected = [(doc_id, masked.get(text, text)) for doc_id, text in originals]
    assert rows_of(result_df, "doc_id", "text", "n_chars", "spans") == [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "version 10.0.0.1",
        "10.0.0.1",
        "10.0.0.1 is the host",
        f"host{' ' * 50}10.0.0.1",
    ]
    docs = table(spark, "documents", enumerate(texts))
    scores = rows_of(docs.select("doc_id", find_pii(F.col("text"))[0]["score"]))
    assert scores == list(enumerate([0.5, 0.75, 1.0, 0.75]))


def test_context_window_spans_adjacent_matches(spark):
    masked = {
        "Phone: 212-555-0101, 212-555-0102": "Phone: [LOCAL_PHONE], [LOCAL_PHONE]",
        "212-555-0101, 212-555-0102 (fax)": "[LOCAL_PHONE], [LOCAL_PHONE] (fax)",
        "🙂 SSN 123-45-6789, 123-45-6780": "🙂 SSN [SSN], [SSN]",
        "amex, ends 12/30: 3782 822463 10005": "amex, ends 12/30: [SHORT_CARD]",
        f"call {'🙂' * 34} 212-555-0101": f"call {'🙂' * 34} [LOCAL_PHONE]",
    }
    outside_window = f"call {'🙂' * 35} 212-555-0101"
    result_df = mask_pii(
        table(spark, "documents", enumerate([*masked, outside_window]))
    )
    assert rows_of(result_df, "doc_id", "text") == list(
        enumerate([*masked.values(), outside_window])
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(mask_pii(documents(spark, []))) == []
