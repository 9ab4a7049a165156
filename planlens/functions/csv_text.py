"""Parse CSV stored in a string column, where Spark's file reader can't be used.

Fields are separated by commas and records by LF or CRLF. A quoted field may span lines and
escapes quotes by doubling them. A backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from planlens.schemas import BOOLEAN, DOUBLE

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping blank lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. An unclosed quote consumes the remainder."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({FIELD_PATTERN})"), 1
    )


def parse_header(text: Column) -> Column:
    """Parse the column names from the first record of CSV text."""
    header = F.regexp_extract(text, rf"\A(?:\r?\n)*+({RECORD_PATTERN})", 1)
    return F.transform(split_fields(header), unquote)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unescaped = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    is_empty = field.isin("", '"', '""')
    return (
        F.when(is_empty, None).when(field.startswith('"'), unescaped).otherwise(field)
    )


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as a double, boolean or string. Unlike a cast, rejects ``NaN`` and ``yes``."""
    if data_type == DOUBLE:
        return F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast(DOUBLE))
    if data_type == BOOLEAN:
        return F.when(F.lower(cell).isin("true", "false"), cell.try_cast(BOOLEAN))
    return cell
