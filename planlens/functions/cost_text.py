"""Reading the issuers' own words for a charge, such as ``$40 copay; up to 20 visits a year``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlens.functions.columns import map_lookup

NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3})*(?:\.[0-9]++)?"

# Spelled-out numbers in English and Spanish.
NUMBER_WORDS = {
    1: "one uno una un",
    2: "two dos",
    3: "three tres",
    4: "four cuatro",
    5: "five cinco",
    6: "six seis",
    7: "seven siete",
    8: "eight ocho",
    9: "nine nueve",
    10: "ten diez",
    11: "eleven once",
    12: "twelve doce",
    13: "thirteen trece",
    14: "fourteen catorce",
    15: "fifteen quince",
    16: "sixteen dieciséis",
    17: "seventeen diecisiete",
    18: "eighteen dieciocho",
    19: "nineteen diecinueve",
    20: "twenty veinte",
    30: "thirty treinta",
    40: "forty cuarenta",
    50: "fifty cincuenta",
    60: "sixty sesenta",
    70: "seventy setenta",
    80: "eighty ochenta",
    90: "ninety noventa",
}
WORD_TO_NUMBER = {
    word: value for value, words in NUMBER_WORDS.items() for word in words.split()
}

_NUMBER_WORD = "(?:" + "|".join(WORD_TO_NUMBER) + r")\b"
_WORD_SEPARATOR = r"(?:-| y | )"
_COUNT = rf"([0-9]{{1,4}}\b|{_NUMBER_WORD}(?:{_WORD_SEPARATOR}{_NUMBER_WORD})?)"
_LIMIT_PREFIX = (
    r"\b(?:up to|no more than|not to exceed|at most|first|limit(?:ed to| of)?|max(?:imum)?(?: of)?"
    r"|hasta|primer[oa]s|l[ií]mite(?: de)?|m[aá]ximo(?: de)?)[.:]?\s+"
)
_PERIOD = r"\s*(?:/|a|per|each|every|por|al)\s*(?:plan |calendar |benefit )?(year|month|stay|año|mes)\b"
_NEGATION = r"(?<!not covered )\b(?:no|not|without|sin)(?: (?:needs?|for|require|se|requiere|an?)){0,3}"
PERIOD_NAMES = {
    "year": "year",
    "año": "year",
    "month": "month",
    "mes": "month",
    "stay": "stay",
}

VISITS_PATTERN = r"(?:visits?|sessions?|visitas?|sesi[oó]n(?:es)?)\b"
DAYS_PATTERN = r"(?:days?|nights?|d[ií]as?)\b"
APPROVAL_PATTERN = r"(?:pre-?|prior )?(?:approval|authori[sz]ation|certification)|(?:autoriza|aproba)ci[oó]n"
REFERRAL_PATTERN = r"referral|referido|(?:remisi|derivaci)[oó]n"


def _extract_number(text: Column, pattern: str) -> Column:
    return F.replace(F.regexp_extract(text, pattern, 1), F.lit(",")).try_cast("double")


def extract_dollar_amount(text: Column) -> Column:
    """Extract the first number directly after a dollar sign."""
    return _extract_number(text, rf"\$({NUMBER_PATTERN})")


def extract_percent_rate(text: Column) -> Column:
    """Extract the first number directly before a percent sign, as a fraction."""
    return _extract_number(text, rf"(?<![0-9])({NUMBER_PATTERN})%") / 100


def is_after_deductible(text: Column) -> Column:
    """Return whether the text says that the charge applies only after the deductible is met."""
    return F.coalesce(text.rlike("(?i)after deductible"), F.lit(False))


def _extract_count(text: Column, *patterns: str) -> Column:
    """Extract the count captured by the first matching pattern, in digits or spelled out."""
    matches = (
        F.nullif(F.regexp_extract(F.lower(text), p, 1), F.lit("")) for p in patterns
    )
    return F.aggregate(
        F.split(F.coalesce(*matches), _WORD_SEPARATOR),
        F.lit(0),
        lambda acc, token: acc
        + F.coalesce(token.try_cast("int"), map_lookup(WORD_TO_NUMBER, token)),
    )


def extract_limit(text: Column, unit_pattern: str) -> Column:
    """Extract a visit or day limit, as in ``up to 20 visits`` or ``30 days a year``.

    ``unit_pattern`` is ``VISITS_PATTERN`` or ``DAYS_PATTERN``.
    """
    quantity = rf"{_COUNT}\s+{unit_pattern}"
    return _extract_count(
        text,
        _LIMIT_PREFIX + quantity,
        rf"(?<![$,.])\b{quantity}(?:{_PERIOD}|\s+(?:only|max))",
    )


def extract_unitless_limit(text: Column) -> Column:
    """Extract a limit that has no unit, as in ``limit: 30 per plan year``."""
    return _extract_count(text, _LIMIT_PREFIX + _COUNT + _PERIOD)


def extract_limit_period(text: Column) -> Column:
    """Extract the period of a limit: ``year``, ``month`` or ``stay``; null if not stated."""
    period = F.regexp_extract(
        F.lower(text),
        rf"(?<![$,.])\b{_COUNT}(?:\s+(?:{VISITS_PATTERN}|{DAYS_PATTERN}))?{_PERIOD}",
        2,
    )
    return map_lookup(PERIOD_NAMES, period)


def is_limit_extendable_by_review(text: Column) -> Column:
    """Whether care goes on beyond the limit after a review: ``twelve sessions without review``."""
    review_pattern = (
        rf"(?:without|before|sin) (?:a )?(?:review|revisi[oó]n|{APPROVAL_PATTERN})"
    )
    return F.lower(text).rlike(
        rf"{_COUNT}\s+(?:{VISITS_PATTERN}|{DAYS_PATTERN})\s+{review_pattern}"
    )


def mentions_requirement(text: Column, pattern: str) -> Column:
    """Return whether the text mentions a requirement, ignoring negated or waived mentions.

    ``pattern`` is ``APPROVAL_PATTERN`` or ``REFERRAL_PATTERN``.
    """
    waiver_pattern = (
        rf"{_NEGATION} (?:{pattern})(?: n?or (?:{APPROVAL_PATTERN}|{REFERRAL_PATTERN}))?"
        rf"|\bno (?:{APPROVAL_PATTERN}|{REFERRAL_PATTERN}) n?or (?:{pattern})"
        rf"|(?:{pattern})s? (?:is |are )?(?:not|waived)\b"
    )
    return F.regexp_replace(F.lower(text), waiver_pattern, "").rlike(
        rf"\b(?:{pattern})"
    )
