"""Lenient type conversions for feed strings. Invalid values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    convert_timezone,
    lit,
    regexp_extract,
    substring_index,
    trim,
    when,
)

_DECIMAL = r"\A *[+-]?(?:\d+\.?\d*|\.\d+) *\z"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)\z"
_TIME_IN_UTC = rf"\A{_DATE}(?:{_TIME_OF_DAY}Z?)?\z"
_TIME_WITH_OFFSET = rf"\A{_DATE}{_TIME_OF_DAY}{_OFFSET}"


def to_int(text: Column) -> Column:
    """Truncate a decimal string toward zero. Return null on invalid input or 32-bit overflow."""
    integer_part = substring_index(trim(text), ".", 1)
    value = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )
    return when(text.rlike(_DECIMAL), value)


def to_utc_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime as a UTC ``timestamp_ntz``, or return null if invalid.

    A plain cast is not enough: it accepts partial dates such as ``2024``, and either drops the
    offset or assumes the session time zone when there is no offset.
    """
    local_time = text.try_cast("timestamp_ntz")
    utc_time = convert_timezone(
        regexp_extract(text, _OFFSET, 0), lit("UTC"), local_time
    )
    return when(text.rlike(_TIME_IN_UTC), local_time).when(
        text.rlike(_TIME_WITH_OFFSET), utc_time
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def array_size_or_zero(array: Column | str) -> Column:
    """Return the array size including null elements, or 0 if the array is null."""
    return coalesce_zero(array_size(array))


def nested_array_size(arrays: Column | str) -> Column:
    """Sum the sizes of the inner arrays, treating null arrays at either level as empty."""
    zero = lit(0).cast("long")
    return coalesce_zero(
        aggregate(arrays, zero, lambda acc, inner: acc + array_size_or_zero(inner))
    )
