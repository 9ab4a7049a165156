"""Strict, typed parsing of unvalidated JSON text.

``from_json`` is the fastest way to read a few typed fields, but on its own it ignores text after
the closing brace, reports type mismatches the same way as syntax errors, and drops a whole array
if one element is mistyped. :func:`parse_object` handles these cases and still parses valid input
only once.
"""

import secrets
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from planlens.functions.columns import bind_once, map_lookup, coalesce_array
from planlens.schemas import VARIANT, BOOLEAN, TEXT, struct_of

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

# Marks content that this module injects into the JSON. It is random, so input can't forge it.
SENTINEL = secrets.token_hex(16)

NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-+.eE0-9]++)'
# Matches parser output that may differ from the source text: containers and normalised numbers.
REFORMATTED_PATTERN = r"\A(?:[\[{]|(?:0|-?[0-9]++\.[-E0-9]++|.?-?Infinity.?)\z)"

ObjectType = StructType | MapType


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into ``schema``, returning null unless it is exactly one JSON object.

    A value that doesn't match its declared type becomes null without affecting other values.
    String fields accept any value, storing non-strings as JSON text. Variant fields distinguish a
    missing key (SQL null) from an explicit JSON null.
    """

    def validate_and_unwrap(envelope: Column) -> Column:
        prefix, payload, suffix = (
            F.get(envelope["values"], index) for index in range(3)
        )
        is_single_value = (
            (F.size(envelope["values"]) == 3)
            & (prefix["seal"] == SENTINEL)
            & (suffix["seal"] == SENTINEL)
        )
        value = F.when(is_single_value, payload.dropFields("seal"))
        # Each fallback parse runs only for rows that failed the previous one.
        has_valid_structure = envelope["misfit"].isNull() | _matches_schema(
            text, _drop_leaf_fields(schema)
        )
        is_well_formed = _matches_schema(text, struct_of())
        return F.when(has_valid_structure, value).when(
            is_well_formed, _reparse_arrays(value, text, schema)
        )

    return bind_once(_parse_with_sentinels(text, schema), validate_and_unwrap)


def _parse_with_sentinels(text: Column, schema: StructType) -> Column:
    """Parse ``text`` between two sentinels, which both parse only if it is one complete value."""
    sentinel_json = f'{{"seal":"{SENTINEL}"}}'
    envelope_json = F.concat(
        F.lit(f'{{"values":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
    )
    envelope_schema = struct_of(
        values=ArrayType(StructType([*schema, *struct_of(seal=TEXT)])), misfit=TEXT
    )
    return F.from_json(
        envelope_json,
        envelope_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )


def _matches_schema(text: Column, schema: StructType) -> Column:
    return _parse_with_sentinels(text, schema)["misfit"].isNull()


def _object_array_fields(schema: ObjectType) -> dict[str, ObjectType]:
    """Map the name of each array-of-objects field to its element type."""
    fields = schema if isinstance(schema, StructType) else ()
    arrays = {
        f.name: f.dataType.elementType
        for f in fields
        if isinstance(f.dataType, ArrayType)
    }
    return {
        name: item_type
        for name, item_type in arrays.items()
        if isinstance(item_type, ObjectType)
    }


def _drop_leaf_fields(schema: ObjectType) -> ObjectType:
    arrays = {
        name: ArrayType(_drop_leaf_fields(item_type))
        for name, item_type in _object_array_fields(schema).items()
    }
    return struct_of(**arrays) if isinstance(schema, StructType) else schema


def _reparse_arrays(value: Column, text: Column, schema: ObjectType) -> Column:
    """Reparse the arrays in ``value`` element by element, so only mistyped elements become null."""
    for key, item_type in _object_array_fields(schema).items():
        value = value.withField(key, _parse_elements(elements(text, key), item_type))
    return value


def _parse_elements(texts: Column, schema: ObjectType) -> Column:
    def parse_element(text: Column) -> Column:
        value = _reparse_arrays(
            F.from_json(text, schema, STRICT_JSON_OPTIONS), text, schema
        )
        return F.when(text.startswith("{"), value)

    return F.transform(texts, parse_element)


def last_per_key(members: Column) -> Column:
    """Deduplicate the keys of a parsed map, keeping each key's first position and last value."""
    keys = F.map_keys(members)
    values = F.map_values(members)

    def last_value(key: Column) -> Column:
        return F.element_at(values, -F.array_position(F.reverse(keys), key).cast("int"))

    distinct_keys = F.array_distinct(keys)
    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, last_value)
    )
    return F.when(F.size(distinct_keys) < F.size(members), deduplicated).otherwise(
        members
    )


def restore_source_text(
    value: Column, text: Column, schema: StructType, keys: Collection[str]
) -> Column:
    """Restore the source formatting of the ``keys`` fields in a :func:`parse_object` result.

    The parser turns 9000.50 into 9000.5, and variants sort an object's keys. Where that may have
    happened, ``text`` is reparsed with every number quoted as a string.
    """
    pruned_schema = _prune_schema(schema, keys)
    quoted_text = F.regexp_replace(text, NEXT_NUMBER_PATTERN, f'$1"{SENTINEL}$2"')
    reparsed = bind_once(
        quoted_text, lambda bound_text: parse_object(bound_text, pruned_schema)
    )
    restored = bind_once(
        reparsed,
        lambda source: _restore_formatting(value, source, schema, pruned_schema),
    )
    return F.when(
        _may_be_reformatted(value, schema, pruned_schema), restored
    ).otherwise(value)


def _prune_schema(schema: StructType, keys: Collection[str]) -> StructType:
    arrays = {
        key: ArrayType(_prune_schema(item_type, keys))
        for key, item_type in _object_array_fields(schema).items()
    }
    return struct_of(**{key: TEXT for key in schema.names if key in keys}, **arrays)


def _may_be_reformatted(
    value: Column, data_type: DataType, pruned_type: DataType
) -> Column:
    if isinstance(pruned_type, ArrayType):
        return F.exists(
            value,
            lambda item: _may_be_reformatted(
                item, data_type.elementType, pruned_type.elementType
            ),
        )
    if isinstance(pruned_type, StructType):
        conditions = (
            _may_be_reformatted(value[f.name], data_type[f.name].dataType, f.dataType)
            for f in pruned_type
        )
        return reduce(or_, conditions, F.lit(False))
    if data_type == VARIANT:
        return ~F.schema_of_variant(value).isin(*SCALAR_TYPES)
    # Most values are words or prices, which string comparisons rule out faster than the regex.
    return (
        ((value < "A") | (value >= "["))
        & ~value.startswith("$")
        & value.rlike(REFORMATTED_PATTERN)
    )


def _restore_formatting(
    value: Column, source: Column, data_type: DataType, pruned_type: DataType
) -> Column:
    if isinstance(pruned_type, ArrayType):
        item_types = data_type.elementType, pruned_type.elementType
        return F.zip_with(
            value,
            source,
            lambda item, source_item: _restore_formatting(
                item, source_item, *item_types
            ),
        )
    if isinstance(pruned_type, StructType):
        fields = {
            f.name: _restore_formatting(
                value[f.name], source[f.name], data_type[f.name].dataType, f.dataType
            )
            for f in pruned_type
        }
        return _rebuild_struct(
            value, {key: fields.get(key, value[key]) for key in data_type.names}
        )
    return F.coalesce(
        F.regexp_replace(source, f'"?{SENTINEL}([^"]*+)"?', "$1").cast(data_type), value
    )


def _rebuild_struct(value: Column, fields: dict[str, Column]) -> Column:
    return F.when(
        value.isNotNull(),
        F.struct(*(field.alias(key) for key, field in fields.items())),
    )


def cast_variant_fields(value: Column, data_type: DataType) -> Column:
    """Cast the variant fields of ``value`` as if it had been parsed directly into ``data_type``."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: cast_variant_fields(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return _rebuild_struct(
            value,
            {f.name: cast_variant_fields(value[f.name], f.dataType) for f in data_type},
        )
    if data_type == TEXT:
        return value.cast(data_type)
    actual_type = F.schema_of_variant(value)
    is_compatible = (
        actual_type == "BOOLEAN"
        if data_type == BOOLEAN
        else ~actual_type.isin(*SCALAR_TYPES)
    )
    return F.when(is_compatible, value.try_cast(data_type))


def extract_array(text: Column, key: str, item_type: DataType = TEXT) -> Column:
    """Extract the array under ``key`` in a JSON object. With ``TEXT``, strings are unquoted."""
    return F.from_json(
        text, struct_of(**{key: ArrayType(item_type)}), STRICT_JSON_OPTIONS
    )[key]


def elements(text: Column, key: str) -> Column:
    """Return the JSON text of each element of the array under ``key``, regardless of its type."""

    def to_json_text(as_text: Column, value: Column) -> Column:
        is_string_or_null = F.schema_of_variant(value).isin("STRING", "VOID")
        return F.when(is_string_or_null, F.to_json(value)).otherwise(as_text)

    return F.zip_with(
        extract_array(text, key),
        coalesce_array(extract_array(text, key, VARIANT)),
        to_json_text,
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    # Detect containers with a cast, because schema_of_variant would traverse all their contents.
    scalar_type = F.coalesce(
        map_lookup(SCALAR_TYPES, F.schema_of_variant(value)), F.lit("number")
    )
    return (
        F.when(value.try_cast("array<variant>").isNotNull(), "array")
        .when(value.try_cast("map<string,variant>").isNotNull(), "object")
        .when(value.isNotNull(), scalar_type)
    )


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
