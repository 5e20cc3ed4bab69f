"""Test string parsing edge cases. The malformed values are synthetic."""

import pytest

from tests.building import at, create_df, collect_rows
from tickledger.errors import SchemaError
from tickledger.functions import parsing
from tickledger.operators.cleaning import cast_numeric_columns

EXPECTED = {
    parsing.parse_count: {
        "9007199254740993.9": 9007199254740993,
        ".5": 0,
        "7.": 7,
        "9" * 30: None,
        "8\n": None,
    },
    parsing.integer_list_length: {
        str(list(range(20_000))): 20_000,
        "[ ]": 0,
        "[01]": None,
        "[1,]": None,
    },
    parsing.string_list_length: {
        f'["{"x" * 100_000}"]': 1,
        '["\\u00e9", "]"]': 2,
        '["\\q"]': None,
    },
    parsing.parse_instant: {
        "2025-10-12 00:00:00.123456789+23:30": at("2025-10-11 00:30:00.123456"),
        "1969-12-31T23:59:59.9999999Z": at("1969-12-31 23:59:59.999999"),
        "2025-10-12 23:59:60": None,
        "2025-10-12 10:00:00+02:60": None,
        "2025-10-12 10:00:00.1234567890": None,
    },
}


@pytest.mark.parametrize("parse", EXPECTED, ids=lambda parse: parse.__name__)
def test_parser_edge_cases(spark, parse):
    input_df = create_df(spark, [(text,) for text in EXPECTED[parse]], "cell string")
    assert dict(collect_rows(input_df.select("cell", parse("cell")))) == EXPECTED[parse]


def test_strict_cast_rejects_only_non_numeric_strings(spark):
    schema = "bid string, ask string, bid_volume int, ask_volume float"
    raw_df = create_df(spark, [("1.1", "nan", 3, 0.5), ("1,1", "", 3, 0.5)], schema)
    assert collect_rows(
        cast_numeric_columns(raw_df.filter("bid = '1.1'"), strict=True)
    ) == [(1.1, None, 3.0, 0.5, "")]
    with pytest.raises(SchemaError, match="1 rows"):
        cast_numeric_columns(raw_df, strict=True)
    with pytest.raises(SchemaError, match="ask_volume"):
        cast_numeric_columns(raw_df.drop("ask_volume"))
