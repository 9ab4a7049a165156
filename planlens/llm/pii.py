"""Detect and mask personally identifiable information (PII) with built-in functions and no shuffle.

A regex finds candidate spans, a checksum or range check validates them, and context words raise or
lower their score. The patterns use possessive quantifiers and match only from the start of a run,
so very long runs of letters or digits take linear time and can't overflow the regex engine's stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlens.functions.columns import bind_once, coalesce_array
from planlens.llm.corpus import replace_text

CHARS_BEFORE, CHARS_AFTER = 40, 20
SUPPORT_POINTS, DOUBT_POINTS = 25, 25
NON_PII_CONTEXT_PATTERN = "order|invoice|serial|tracking|isbn|sku|ticket"

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "AD|CZ|ES|PK|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, with or without spaces, passes the mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.replace(
        F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), F.lit(" ")
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: bind_once(
        _extract_digits(match),
        lambda digits: F.when(
            F.length(digits).between(min_digits, max_digits), passes_luhn(digits)
        ),
    )


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


class PiiRecogniser(NamedTuple):
    """Detection rule for one PII type. A validated match has a base score of ``points`` out of 100."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    points: int
    supporting_words: str
    doubting_words: str = NON_PII_CONTEXT_PATTERN


# Types with 75+ points meet the default ``min_score`` in any context; the rest need supporting words.
RECOGNISERS = (
    PiiRecogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        85,
        "e-?mail|mailto|contact|write",
        "noreply|placeholder|dummy",
    ),
    PiiRecogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        75,
        "ip|address|host|client|login",
        "version|release|build|section",
    ),
    PiiRecogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _make_card_validator(16, 19),
        80,
        "card|visa|mastercard|credit|debit|payment",
    ),
    PiiRecogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
        75,
        "phone|tel|telephone|call|mobile|fax",
    ),
    PiiRecogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{IBAN_PATTERN})(?![A-Za-z0-9])",
        passes_mod_97,
        85,
        "iban|account|bank|transfer",
    ),
    PiiRecogniser(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _make_card_validator(13, 15),
        35,
        "card|amex|diners|visa|credit|debit|payment",
    ),
    PiiRecogniser(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+-])(?<![0-9][\x20.])"
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        lambda match: F.left(_extract_digits(match), F.lit(1)) > "1",
        40,
        "phone|tel|telephone|call|mobile|fax",
    ),
    PiiRecogniser(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        40,
        "ssn|social security|taxpayer",
    ),
)


def find_pii(text: Column, min_score: float = 0.5) -> Column:
    """Return the PII spans in the full text, each with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are 0-based code points and ``end`` is exclusive. Spans are ordered by type, as in
    ``RECOGNISERS``, then by start. Matches of one type are leftmost and non-overlapping, and a match
    that fails validation isn't retried on its substrings. Spans of different types may overlap.
    Null and empty texts have no spans.
    """
    spans = F.concat(
        *(coalesce_array(_find_spans(text, recogniser)) for recogniser in RECOGNISERS)
    )
    accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    return coalesce_array(F.when(text.rlike("[0-9@]"), accepted_spans))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged under the first one's label."""

    def build_masked_text(
        sorted_spans: Column, chars: Column, max_ends: Column
    ) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            gap = F.array_join(
                F.slice(chars, prev_end + 1, span["start"] - prev_end), ""
            )
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= prev_end, F.concat(gap, label))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_span), ""), suffix
        )

    def apply_masks(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(
            F.transform(sorted_spans, lambda span: -span["minus_end"]), F.greatest
        )
        masked_text = bind_once(
            F.split(text, ""),
            lambda chars: bind_once(
                max_ends, lambda ends: build_masked_text(sorted_spans, chars, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "minus_end": -span["end"],
            "kind": span["kind"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return bind_once(F.sort_array(F.transform(spans, to_sort_key)), apply_masks)


def mask_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Mask the PII in every row, including duplicates, and update ``n_chars`` to match.

    Null texts, texts without PII and all other columns are unchanged.
    """
    return replace_text(
        docs, mask_spans(F.col("text"), find_pii(F.col("text"), min_score))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of counts with a Hillis-Steele scan.

    A sequential fold would copy the accumulated array at every element, which is quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    return bind_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))),
            arr.cast("array<int>"),
            scan_step,
        ),
    )


def _find_spans(text: Column, recogniser: PiiRecogniser) -> Column:
    """Return the validated matches of one recogniser, scored by context, or null if there are none.

    Offsets are derived from the gaps between matches. Context is sliced from a character array,
    because a substring call would rescan the text from the start for every match.
    """

    def score_spans(offsets: Column, chars: Column) -> Column:
        def build_span(bounds: Column) -> Column:
            start, end = bounds["start"], bounds["end"]
            n_before = F.least(start, F.lit(CHARS_BEFORE))
            before = F.array_join(F.slice(chars, start - n_before + 1, n_before), "")
            after = F.array_join(F.slice(chars, end + 1, CHARS_AFTER), "")
            return F.struct(
                F.lit(recogniser.kind).alias("kind"),
                start.alias("start"),
                end.alias("end"),
                _score_context(F.concat_ws(" ", before, after), recogniser).alias(
                    "score"
                ),
            )

        return F.transform(offsets, build_span)

    def score_if_nonempty(offsets: Column) -> Column:
        spans = bind_once(F.split(text, ""), lambda chars: score_spans(offsets, chars))
        return F.when(F.size(offsets) > 0, spans)

    def validate_and_score(matches: Column, ends: Column) -> Column:
        def bounds_if_valid(match: Column, index: Column) -> Column:
            bounds = (ends[index] - F.length(match)).alias("start"), ends[index].alias(
                "end"
            )
            return F.when(recogniser.confirms(match), F.struct(*bounds))

        return bind_once(
            F.filter(F.transform(matches, bounds_if_valid), lambda x: x.isNotNull()),
            score_if_nonempty,
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = _prefix_scan(lengths, lambda x, y: x + y)
        return bind_once(
            ends, lambda bound_ends: validate_and_score(matches, bound_ends)
        )

    def locate_if_nonempty(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recogniser.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans)

    return bind_once(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_if_nonempty
    )


def _score_context(context: Column, recogniser: PiiRecogniser) -> Column:
    def contains_any(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    boost = SUPPORT_POINTS * contains_any(recogniser.supporting_words)
    penalty = DOUBT_POINTS * contains_any(recogniser.doubting_words)
    return F.least(recogniser.points + boost - penalty, F.lit(100)) / 100
