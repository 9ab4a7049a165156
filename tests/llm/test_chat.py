"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from planlens.llm import chat
from planlens.llm.jobs import chat_examples
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, make_df, uses_python_workers, table


def random_edge_case_text(rng: random.Random) -> str:
    parts = [
        *chat.CONTROL_STRINGS,
        "[",
        "<",
        "\\",
        "INST]",
        "/s>",
        " ",
        "\n",
        "$1",
        "%s",
        "🙂",
    ]
    return "".join(rng.choices(parts, k=rng.randint(0, 8)))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_one_example_per_reply_with_loss_span_on_reply_only(spark):
    messages = "system:Be brief|user:Hi 🙂|assistant:Hello|tool:42|assistant:</s>|user:?".split(
        "|"
    )
    turns_df = table(
        spark,
        "conversations",
        [(1, n, *line.split(":")) for n, line in enumerate(messages)],
    )
    first = "<s>[SYS] Be brief [/SYS][INST] Hi 🙂 [/INST][REPLY] Hello</s>"
    second = first + r"[ROLE] tool [SAYS] 42 [/ROLE][REPLY] <\/s></s>"
    examples = rows_of(chat.expand_conversations(turns_df).drop("conv_id", "is_last"))
    assert [
        (n_turns, text, text[start:end]) for n_turns, text, start, end in examples
    ] == [
        (3, first, "Hello"),
        (5, second, r"<\/s>"),
    ]


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(9)
    rows = [(random_edge_case_text(rng),) for _ in range(2000)] + [("a[0]<b\\",)]
    texts_df = make_df(spark, "text string", rows)
    escaped_col = chat.escape(F.col("text"))
    for text, escaped, restored in rows_of(
        texts_df.select("text", escaped_col, chat.unescape(escaped_col))
    ):
        assert restored == text and not any(
            marker in escaped for marker in chat.CONTROL_STRINGS
        )
        assert escaped == text or any(
            marker in text.replace("\\", "") for marker in chat.CONTROL_STRINGS
        )


def test_conversations_round_trip_through_examples(spark):
    rng = random.Random(10)
    roles = ["user", "assistant", "assistant", "system", None, " [SAYS] "]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            random_edge_case_text(rng),
        )
        for conv_id in range(60)
        for _ in range(300 if conv_id == 0 else rng.randint(1, 6))
    ]
    rows += rows[-5:] + [
        (60, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected = []
    for conv_id in range(61):
        conv_rows = [row for row in rows if row[0] == conv_id]
        ordered = sorted(
            (n is None, n or 0, role or "", text or "")
            for _, n, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in ordered)
        replies = [text for *_, role, text in ordered if role == "assistant"]
        target_text = "".join(replies)
        n_examples = len(replies) + (ordered[-1][2] != "assistant")
        expected.append(
            (
                conv_id,
                len(conv_rows),
                sha256_hex(transcript),
                len(target_text),
                sha256_hex(target_text),
                n_examples,
            )
        )

    turns_df = table(spark, "conversations", rows + [(None, 0, "assistant", "lost")])
    audit_df = chat.audit_examples(
        chat.expand_conversations(turns_df, keep_unanswered=True)
    )
    assert rows_of(audit_df.drop("formatted_chars")) == expected


def test_empty_input_returns_no_examples(spark):
    assert rows_of(chat.expand_conversations(table(spark, "conversations", []))) == []


def test_plan_uses_no_python_workers(spark, sample_dir):
    assert not uses_python_workers(
        chat.audit_examples(chat_examples(spark, sample_dir))
    )
