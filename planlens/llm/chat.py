"""Build training examples from conversations by prefix-target expansion, without UDFs.

Every assistant turn becomes an example: all preceding turns are its context, and the loss mask
covers only its own text. The chat template is

    <s>[SYS] text [/SYS][INST] text [/INST][REPLY] text</s>[ROLE] other role [SAYS] text [/ROLE]

Control strings in the text are escaped by inserting a backslash after their first character, even
if backslashes are already there. This prevents turn injection and keeps escaping reversible.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlens.functions.columns import map_lookup

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
ROLE_PREFIXES = {"system": "[SYS] ", "user": "[INST] ", ASSISTANT: "[REPLY] "}
ROLE_SUFFIXES = {"system": " [/SYS]", "user": " [/INST]", ASSISTANT: "</s>"}
CUSTOM_ROLE_MARKERS = OTHER_OPENER, OTHER_SAYS, OTHER_CLOSER = (
    "[ROLE] ",
    " [SAYS] ",
    " [/ROLE]",
)
CONTROL_STRINGS = tuple(
    marker.strip()
    for marker in (
        BOS_TOKEN,
        *ROLE_PREFIXES.values(),
        *ROLE_SUFFIXES.values(),
        *CUSTOM_ROLE_MARKERS,
    )
)

# Output size is quadratic in conversation length, so split longer ones across tasks to limit skew.
EXAMPLES_PER_PART = 32


def _control_pattern(backslash: str) -> str:
    """Build a regex matching a control string's first character followed by ``backslash``.

    Any further backslashes are allowed but not consumed.
    """
    alternatives = "|".join(
        rf"(?<={re.escape(marker[0])}){backslash}(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return rf"([<\[])(?:{alternatives})"


def escape(text: Column) -> Column:
    """Escape all control strings in the text, leaving everything else unchanged."""
    return F.regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, _control_pattern(r"\\"), "$1")


def expand_conversations(
    turns_df: DataFrame, *, keep_unanswered: bool = False
) -> DataFrame:
    """Expand conversations into one training example per assistant reply.

    Returns ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_end`` and ``is_last``. The
    loss mask is a zero-based, end-exclusive range of code points. With ``keep_unanswered``, a
    conversation that doesn't end with a reply is also emitted in full, with an empty mask.
    ``is_last`` marks the example that contains the conversation's last turn.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows are kept as
    separate turns. Null roles and texts become empty strings, and text is never truncated. Rows
    with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    conversations_df = _render_conversations(turns_df, keep_unanswered)
    n_targets = F.size("targets")
    chunks_df = (
        conversations_df.filter(n_targets > EXAMPLES_PER_PART)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), n_targets, F.lit(EXAMPLES_PER_PART))),
        )
        .withColumn("targets", F.slice("targets", "first", EXAMPLES_PER_PART))
        .repartition(
            turns_df.sparkSession.sparkContext.defaultParallelism, "conv_id", "first"
        )
        .drop("first")
    )
    example = F.col("example")
    return (
        conversations_df.filter(n_targets <= EXAMPLES_PER_PART)
        .union(chunks_df)
        .select("conv_id", "text", F.explode("targets").alias("example"))
        .select(
            "conv_id",
            example["n_turns"].alias("n_turns"),
            F.left("text", example["end"]).alias("text"),
            *(
                example[name].alias(name)
                for name in ("loss_start", "loss_end", "is_last")
            ),
        )
    )


def _render_conversations(turns_df: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Return each conversation's full formatted ``text`` and the ``targets`` where examples end."""
    role, text = F.col("role"), F.col("text")
    custom_role_prefix = F.concat(F.lit(OTHER_OPENER), escape(role), F.lit(OTHER_SAYS))
    formatted_turn = F.concat(
        F.coalesce(map_lookup(ROLE_PREFIXES, role), custom_role_prefix),
        escape(text),
        F.coalesce(map_lookup(ROLE_SUFFIXES, role), F.lit(OTHER_CLOSER)),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_offsets_df = (
        turns_df.filter("conv_id IS NOT NULL")
        .select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
        .repartition("conv_id")
        .withColumn("marked", formatted_turn)
        .withColumn("n_turns", F.row_number().over(turn_window))
        .withColumn(
            "end", len(BOS_TOKEN) + F.sum(F.length("marked")).over(cumulative_window)
        )
        .withColumn("is_last", F.lead(role).over(turn_window).isNull())
    )

    end, is_reply = F.col("end"), role == ASSISTANT
    reply_start = end - F.length("marked") + len(ROLE_PREFIXES[ASSISTANT])
    target = F.struct(
        "n_turns",
        end,
        F.when(is_reply, reply_start).otherwise(end).alias("loss_start"),
        F.when(is_reply, end - len(ROLE_SUFFIXES[ASSISTANT]))
        .otherwise(end)
        .alias("loss_end"),
        "is_last",
    )
    is_target = is_reply | (F.col("is_last") & keep_unanswered)
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "marked")))["marked"]
    return turn_offsets_df.groupBy("conv_id").agg(
        F.concat(F.lit(BOS_TOKEN), F.array_join(sorted_turns, "")).alias("text"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
    )


def extract_loss_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        def strip_markers(prefix: str, suffix: str) -> Column:
            return F.substring(
                formatted_turn,
                len(prefix) + 1,
                F.length(formatted_turn) - len(prefix + suffix),
            )

        def build_turn(role: Column, content: Column) -> Column:
            return F.struct(role.alias("role"), unescape(content).alias("text"))

        standard_role_cases = (
            F.when(
                formatted_turn.startswith(prefix),
                build_turn(F.lit(role), strip_markers(prefix, ROLE_SUFFIXES[role])),
            )
            for role, prefix in ROLE_PREFIXES.items()
        )
        custom_role_parts = F.split(
            strip_markers(OTHER_OPENER, OTHER_CLOSER), re.escape(OTHER_SAYS)
        )
        return F.coalesce(
            *standard_role_cases,
            build_turn(
                unescape(F.get(custom_role_parts, 0)), F.get(custom_role_parts, 1)
            ),
        )

    prefix_pattern = "|".join(map(re.escape, (*ROLE_PREFIXES.values(), OTHER_OPENER)))
    formatted_turns = F.split(
        F.substr(text, F.lit(len(BOS_TOKEN) + 1)), rf"(?=\[)(?={prefix_pattern})"
    )
    return F.transform(formatted_turns, parse_turn)


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with their source.

    ``n_turns`` and ``turns_sha256`` cover each turn's role and text, each followed by a newline;
    they are null unless an example contains the last turn. ``loss_chars`` and ``loss_sha256`` cover
    all target text in order. ``formatted_chars`` and ``n_examples`` cover all examples.
    """
    text, turns = F.col("text"), F.col("turns")
    lines = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    loss_text = extract_loss_text(text, F.col("loss_start"), F.col("loss_end"))
    all_loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["trained"], "")
    return (
        examples_df.select(
            "conv_id",
            F.when(F.col("is_last"), parse_turns(text)).alias("turns"),
            F.struct("n_turns", loss_text.alias("trained")).alias("reply"),
            F.length(text).alias("n_chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max(F.array_size(turns)).cast("long").alias("n_turns"),
            F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
            F.length(all_loss_text).cast("long").alias("loss_chars"),
            F.sha2(all_loss_text, 256).alias("loss_sha256"),
            F.sum("n_chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
    )
