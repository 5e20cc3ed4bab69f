"""Strict parsers for string columns. Surrounding spaces are trimmed, and malformed values parse to null.

Spark's casts are too permissive here (they accept `1.2d`, `2025`, `yes`), so values are validated against a
regex before casting. Possessive quantifiers keep matching linear on long malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    regexp_extract,
    right,
    substring,
    substring_index,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

from tickledger.functions.clock import MICROS_PER_SECOND, integer_divide

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"{_HOUR_MINUTE}:[0-5]\d"
_ZONE = rf"(?:Z|[+-]{_HOUR_MINUTE})"
_NAIVE = rf"{DATE_PATTERN}[ T]{_TIME}(?:\.\d{{1,9}})?"
_EPOCH_NANOS = r"\d{18,19}"

_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PRICE = rf"(?i){_DECIMAL}(?:e[+-]?\d++)?|[+-]?inf"

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_INTEGER = r"-?(?:0|[1-9]\d*+)"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

STATUSES = ("ok", "warn", "error")


def _full_match_or_null(cell: str, pattern: str) -> Column:
    """Return the trimmed value if it fully matches `pattern`, otherwise null."""
    trimmed = trim(cell)
    return when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)


def _json_list_pattern(item_pattern: str) -> str:
    padded_item = f"{item_pattern}{_JSON_SPACE}"
    return rf"\[{_JSON_SPACE}(?:{padded_item}(?:,{_JSON_SPACE}{padded_item})*+)?\]"


def parse_count(cell: str) -> Column:
    """Parse a plain decimal and truncate the fraction, so `812.0` becomes 812. Exact over the full bigint range."""
    integer_part = substring_index(_full_match_or_null(cell, _DECIMAL), ".", 1)
    return when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("bigint")
    )


def parse_row_count(cell: str = "rows") -> Column:
    """Parse a manifest's tick count, defaulting to 0 if it is missing or malformed."""
    return coalesce(parse_count(cell), lit(0))


def parse_flag(cell: str) -> Column:
    """Parse `true` or `false` (case-insensitive) as a boolean."""
    return _full_match_or_null(cell, "(?i)true|false").cast("boolean")


def parse_status(cell: str) -> Column:
    """Parse one of `STATUSES` (case-insensitive) and normalize it to lowercase."""
    return coalesce(
        *(
            when(isnotnull(_full_match_or_null(cell, f"(?i){status}")), status)
            for status in STATUSES
        )
    )


def integer_list_length(cell: str) -> Column:
    """Return the length of a JSON array of integers, or null if it is malformed."""
    return json_array_length(
        _full_match_or_null(cell, _json_list_pattern(_JSON_INTEGER))
    )


def string_list_length(cell: str) -> Column:
    """Return the length of a JSON array of strings, or null if it is malformed."""
    return json_array_length(
        _full_match_or_null(cell, _json_list_pattern(_JSON_STRING))
    )


def parse_manifest_time(cell: str) -> Column:
    """Parse a timestamp in the manifest format, which ends in `+00:00`."""
    return _full_match_or_null(
        cell, rf"{DATE_PATTERN} {_TIME}(?:\.\d++)?\+00:00"
    ).try_cast("timestamp")


def parse_price(cell: str) -> Column:
    """Parse an ASCII decimal with an optional exponent, or `inf` with an optional sign, as a double."""
    return _full_match_or_null(cell, _PRICE).try_cast("double")


def is_unreadable_price(cell: str) -> Column:
    """Return true if the value is neither a valid price nor a missing-value marker (null, empty, `nan`)."""
    return isnotnull(cell) & isnull(_full_match_or_null(cell, f"{_PRICE}|nan|"))


def parse_instant(cell: str) -> Column:
    """Parse epoch nanoseconds or a datetime string (UTC by default) as a timestamp, truncated to microseconds."""
    epoch_micros = integer_divide(
        _full_match_or_null(cell, _EPOCH_NANOS).try_cast("bigint"), 1_000
    )
    datetime_text = _full_match_or_null(cell, f"{_NAIVE}{_ZONE}?")
    local_ts = concat(regexp_extract(datetime_text, _NAIVE, 0), lit("Z")).try_cast(
        "timestamp"
    )
    # Parse the UTC offset manually because Spark does not support offsets beyond 18 hours.
    offset = right(datetime_text, lit(6))
    minutes = substring(offset, 2, 2).try_cast("bigint") * 60 + substring(
        offset, 5, 2
    ).try_cast("bigint")
    offset_minutes = (
        when(offset.startswith("+"), minutes)
        .when(offset.startswith("-"), -minutes)
        .otherwise(0)
    )
    return timestamp_micros(
        coalesce(
            epoch_micros,
            unix_micros(local_ts) - offset_minutes * (60 * MICROS_PER_SECOND),
        )
    )


def detect_timestamp_format(cell: str) -> Column:
    """Classify a value accepted by `parse_instant` as `epoch`, `naive` or `zoned`."""
    return (
        when(isnotnull(_full_match_or_null(cell, _EPOCH_NANOS)), "epoch")
        .when(isnotnull(_full_match_or_null(cell, _NAIVE)), "naive")
        .otherwise("zoned")
    )
