"""Parse nested values serialised as Python literals, such as ``[{'covered': True}]``."""

import ast
import json
import re
from collections.abc import Callable
from contextlib import suppress
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from planlens.schemas import BOOLEAN, DOUBLE
from planlens.session import register_pickle_by_value

STRING_LITERAL_PATTERN = re.compile(r"""('(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")""")
PYTHON_TO_JSON_KEYWORDS = {"True": "true", "False": "false", "None": "null"}
JSON_ONLY_KEYWORDS = (*PYTHON_TO_JSON_KEYWORDS.values(), "NaN", "Infinity")


def parse_list_literal(
    text: Column, schema: ArrayType, non_list_as_empty: bool = False
) -> Column:
    """Parse a Python list literal into ``schema`` without executing any code.

    Null or ``None`` returns an empty list, as does any non-list literal if ``non_list_as_empty``
    is set. Any other input returns null. Missing and mistyped values within the list become null.
    """
    register_pickle_by_value()
    arrow_type = to_arrow_type(schema)
    coerce = _make_coercer(schema)

    def parse_cell(cell: str | None, to_json: Callable[[str], str]) -> list | None:
        try:
            value = _parse_literal(cell or "None", to_json)
            is_empty = value is None or (non_list_as_empty and type(value) is not list)
            return [] if is_empty else coerce(value)
        except (
            SyntaxError,
            ValueError,
            TypeError,
            OverflowError,
            MemoryError,
            RecursionError,
        ):
            return None

    @F.arrow_udf(schema)
    def parse(cells: pa.Array) -> pa.Array:
        to_json = cache(_token_to_json)
        values = (parse_cell(cell, to_json) for cell in cells.to_pylist())
        return pa.array(values, arrow_type, size=len(cells))

    return parse(text)


def _parse_literal(text: str, to_json: Callable[[str], str]) -> object:
    """Parse a Python literal by converting it to JSON, falling back to ``ast.literal_eval``.

    The same few tokens recur in every cell, so cached conversion is faster than parsing Python.
    """
    with suppress(SyntaxError, ValueError):
        return json.loads("".join(map(to_json, STRING_LITERAL_PATTERN.split(text))))
    return ast.literal_eval(text)


def _token_to_json(piece: str) -> str:
    """Convert a string literal, or the text between two string literals, to JSON."""
    if piece.startswith(("'", '"')):
        return json.dumps(ast.literal_eval(piece))
    if any(keyword in piece for keyword in JSON_ONLY_KEYWORDS):
        raise ValueError("Not a Python literal")
    for python_keyword, json_keyword in PYTHON_TO_JSON_KEYWORDS.items():
        piece = piece.replace(python_keyword, json_keyword)
    return piece


def _make_coercer(data_type: DataType) -> Callable[[object], object]:
    """Build a function that coerces a value to ``data_type``, setting mistyped parts to None."""
    if isinstance(data_type, ArrayType):
        coerce_item = _make_coercer(data_type.elementType)
        return lambda value: (
            list(map(coerce_item, value)) if type(value) is list else None
        )
    if isinstance(data_type, StructType):
        field_coercers = [
            (field.name, _make_coercer(field.dataType)) for field in data_type
        ]
        return lambda value: (
            {name: coerce(value.get(name)) for name, coerce in field_coercers}
            if type(value) is dict
            else None
        )
    if data_type == DOUBLE:
        return lambda value: float(value) if type(value) in (int, float) else None
    if data_type == BOOLEAN:
        return lambda value: value if type(value) is bool else None
    return lambda value: value.encode(errors="replace") if type(value) is str else None
