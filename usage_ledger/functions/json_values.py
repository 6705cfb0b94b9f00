"""Strict parsing of potentially malformed JSON."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = f"s{uuid.uuid4().hex[:15]}"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_MEMBER_PATTERN = (
    rf'\G(?:[^":]++|{_JSON_STRING_PATTERN}|:(?!\s*+"))*+:\s*+{_JSON_STRING_PATTERN}'
)


def with_json_object(
    df: DataFrame,
    name: str,
    text: ColumnOrName,
    data_type: str,
    text_fields: Sequence[str] = (),
) -> DataFrame:
    """Add ``text`` parsed as ``data_type`` (a struct or map), or null unless it is exactly one complete JSON object.

    A field of the wrong type becomes null without affecting the others. For duplicate keys, the last value is used.
    String fields accept any value as its JSON text, but those in ``text_fields`` accept only strings and numbers.

    ``from_json`` alone stops at the end of the first object and returns the same row for ``{}`` as for
    malformed input. The text is therefore wrapped in an array and followed by a sentinel object. The array
    and the sentinel use a random key, so input that closes the array early can't forge them.
    """
    text, is_map = as_column(text), data_type.startswith("map")
    item_type = (
        data_type
        if is_map
        else f"{data_type.removesuffix('>')}, {_SENTINEL_KEY} boolean>"
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL_KEY} array<{item_type}>", _STRICT_JSON_OPTIONS
    )

    def unwrap(wrapper: Column) -> Column:
        items = wrapper[_SENTINEL_KEY]
        return F.when(
            (F.size(items) == 2) & F.get(items, 1)[_SENTINEL_KEY].isNotNull(),
            F.get(items, 0),
        )

    # A single-element generator evaluates this once per row and keeps it out of downstream generated code.
    singleton_array = F.transform(F.array(parsed), unwrap)
    if text_fields:
        singleton_array = F.transform(
            singleton_array,
            lambda struct: _nullify_non_text_fields(struct, text, text_fields),
        )
    parsed_df = df.withColumn(name, F.explode(singleton_array))
    # Dropping a field copies all the others, which is slow inside a lambda because lambdas are interpreted.
    return (
        parsed_df
        if is_map
        else parsed_df.withColumn(name, F.col(name).dropFields(_SENTINEL_KEY))
    )


def _nullify_non_text_fields(
    parsed: Column, text: Column, fields: Sequence[str]
) -> Column:
    """Set the struct's string ``fields`` to null where the value in ``text`` is an array, object or boolean.

    Spark returns those values as JSON text, so an object is reparsed only if one of its values looks like such text.
    A sentinel key is inserted after every string value, and the resulting key order identifies the real strings.
    Unlike parsing into variants, this also works with duplicate keys.
    """
    values = F.array(*(parsed[name] for name in fields))

    def is_ambiguous(value: Column) -> Column:
        return (
            value.startswith("[") | value.startswith("{") | value.isin("true", "false")
        )

    def validate_values(reversed_keys: Column) -> Column:
        def keep_if_text(value: Column, name: Column) -> Column:
            next_key = F.get(
                reversed_keys, F.array_position(reversed_keys, name).cast("int") - 2
            )
            return F.when(~is_ambiguous(value) | (next_key == _SENTINEL_KEY), value)

        return F.zip_with(values, F.lit(list(fields)), keep_if_text)

    def replace_fields(new_values: Column) -> Column:
        return reduce(
            lambda struct, i: struct.withField(fields[i], new_values[i]),
            range(len(fields)),
            parsed,
        )

    keys = F.reverse(
        F.json_object_keys(
            F.regexp_replace(
                text, _NEXT_STRING_MEMBER_PATTERN, f'$0,"{_SENTINEL_KEY}":0'
            )
        )
    )
    cleaned = F.transform(F.transform(F.array(keys), validate_values), replace_fields)[
        0
    ]
    return F.when(F.exists(values, is_ambiguous), cleaned).otherwise(parsed)


def has_json_field(json_object: Column, name: str) -> Column:
    """Return whether a JSON object has the key, even with a null value. Reparses, so use only for fields parsed as null."""
    return F.coalesce(
        F.array_contains(F.json_object_keys(json_object), name), F.lit(False)
    )


def variant_to_int(value: Column) -> Column:
    """Cast a variant to a 32-bit integer; null for strings, fractions, out-of-range values and other types."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def variant_kind(value: Column) -> Column:
    """Return a variant's three-letter type code, ignoring object fields, array element types and decimal precision."""
    return F.substring(F.schema_of_variant(value), 1, 3)


def json_type(kind: Column) -> Column:
    """Map a ``variant_kind`` code to its JSON type name."""
    non_numeric_types = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    return F.coalesce(
        *(F.when(kind == code, name) for code, name in non_numeric_types.items()),
        F.lit("number"),
    )
