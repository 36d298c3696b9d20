"""Strict JSON parsing with no partial results.

``from_json`` alone is too permissive for ingestion: it ignores content after the first value,
returns partial results for corrupt records, and reformats numbers that it reads as strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    is_valid_utf8,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    # The default parser limits reject long strings, long numbers and deep nesting as malformed.
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"(?!-0\b)-?\d++(?![.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Spark may reformat -0 and numbers with an exponent, a fractional part that ends in 0 or starts
# with 000, or at least eight digits on either side of the decimal point.
_LOSSY_NUMBER = (
    r"\d(?:[.eE](?:(?<=[eE])|\d+0\b|000|\d{8}|(?<=\d{8}\.))[\d.eE+-]*+|(?<=-0))[\s,}\]]"
)


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first character that is not JSON whitespace, or an empty string if none exists."""
    return regexp_extract(text, r"[^ \t\r\n]", 0)


def is_valid_json(text: Column) -> Column:
    """Return whether the text is valid UTF-8 and consists of exactly one valid JSON value."""
    return _parse_with_sentinels(text, StringType()).isNotNull()


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value, returning null if it is invalid or does not fit ``data_type``.

    Numbers in string fields keep their original formatting. ``data_type`` must not contain
    fractional types.
    """
    return _parse_with_sentinels(text, data_type)[0]


def _quote_fractions(text: Column, data_type: DataType) -> Column:
    """Quote non-integer numbers, and ``-0`` in string fields, to preserve their formatting.

    This prevents ``1.50`` from being read as ``1.5`` and does not change whether the JSON is valid.
    Most inputs have no affected numbers, so a much cheaper check runs first to skip the rewrite.
    """
    string_fields = "|".join(sorted(_string_field_names(data_type)))
    non_string_neg_zero = rf'(?!"(?:{string_fields})"){_STRING}\s*+:\s*+-0(?![\d.eE])'
    # Skips strings, integers and punctuation up to the next number to quote.
    next_number = rf'\G((?:{non_string_neg_zero}|{_STRING}|[^"\d-]++|{_INTEGER})*+)({_NUMBER})(?!\s*+:)'
    quoted = regexp_replace(text, next_number, '$1"$2"')
    return when(text.rlike(_LOSSY_NUMBER), quoted).otherwise(text)


def _string_field_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _string_field_names(data_type.elementType)
    fields = data_type.fields if isinstance(data_type, StructType) else []
    top_level_names = {
        field.name for field in fields if isinstance(field.dataType, StringType)
    }
    return top_level_names.union(
        *(_string_field_names(field.dataType) for field in fields)
    )


def _parse_with_sentinels(text: Column, data_type: DataType) -> Column:
    """Return an array whose first element is the parsed value, or null if parsing fails.

    The text is wrapped between two sentinel keys derived from its hash, so it cannot spoof them.
    It is a single complete JSON value only if the parsed map has exactly those two keys.
    """
    text_hash = xxhash64(text).cast("string")
    start_key = concat(lit("<"), text_hash)
    end_key = concat(lit(">"), text_hash)
    wrapped_json = concat(
        *(lit('{"sealed":{"'), start_key, lit('":')),
        _quote_fractions(text, data_type),
        *(lit(',"'), end_key, lit('":null}}')),
    )
    expected_keys = array(start_key, end_key)
    schema = (
        StructType()
        .add("sealed", MapType(StringType(), data_type))
        .add("damaged", "string")
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["damaged"].isNull() & (
            map_keys(parsed["sealed"]) == expected_keys
        )
        return when(is_valid, map_values(parsed["sealed"]))

    # Bind the result to a lambda argument so that repeated references parse the text only once.
    values = transform(
        array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), extract_if_valid
    )[0]
    return when(is_valid_utf8(text), values)
