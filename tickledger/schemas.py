"""Column groups and schemas for all input and output tables."""

DAY_KEY = ("symbol", "date")
HOUR_KEY = ("symbol", "date", "hour")

PRICE_COLUMNS = ("bid", "ask")
VOLUME_COLUMNS = ("bid_volume", "ask_volume")
NUMERIC_COLUMNS = (*PRICE_COLUMNS, *VOLUME_COLUMNS)
QUOTE_COLUMNS = ("timestamp_utc", *NUMERIC_COLUMNS)

# Sort by timestamp, breaking ties by arrival order.
TICK_ORDER = ("timestamp_utc", "tick_id")

NUMERIC_FIELDS = "bid double, ask double, bid_volume double, ask_volume double"
QUOTE_FIELDS = f"timestamp_utc timestamp, {NUMERIC_FIELDS}"

# Manifest CSV columns that follow symbol and date, in file order.
MANIFEST_VALUE_COLUMNS = (
    "rows",
    "min_ts",
    "max_ts",
    "missing_hours",
    "dup_ts_count",
    "dropped_dupes",
    "is_weekend",
    "is_us_holiday",
    "is_expected_data",
    "status",
    "warnings",
)
SYMBOL_MANIFEST_SCHEMA = "date date, " + ", ".join(
    f"{column} string" for column in MANIFEST_VALUE_COLUMNS
)
SYMBOL_REPORT_SCHEMA = "date date, issue string, detail string, severity string"
MANIFEST_SCHEMA = f"symbol string, {SYMBOL_MANIFEST_SCHEMA}"
REPORT_SCHEMA = f"symbol string, {SYMBOL_REPORT_SCHEMA}"

CALENDAR_SCHEMA = (
    "date date, year int, month int, quarter int, day_of_week int, day_name string, is_weekend boolean, "
    "is_us_holiday boolean, us_holiday_name string, is_expected_data boolean"
)
SECOND_BARS_SCHEMA = (
    "symbol string, date date, ts_second timestamp, ticks bigint, open double, high double, low double, "
    "close double, last_bid double, last_ask double, max_spread double, bid_volume double, ask_volume double"
)
EVENTS_SCHEMA = (
    "symbol string, date date, ts_second timestamp, event_type string, magnitude double"
)

# `date` comes from the tick's source file and may not match its timestamp.
DAILY_TICKS_SCHEMA = f"tick_id bigint, symbol string, date date, {QUOTE_FIELDS}"
DOWNLOAD_SCHEMA = "symbol string, date date, hour int, fetched_at timestamp, content binary, error string"
HOUR_BLOBS_SCHEMA = f"blob_id bigint, {DOWNLOAD_SCHEMA}"

INPUT_TABLE_SCHEMAS = {
    "daily_ticks": DAILY_TICKS_SCHEMA,
    "archive_ticks": f"archive_row_id bigint, symbol string, {QUOTE_FIELDS}",
    "hour_blobs": HOUR_BLOBS_SCHEMA,
    "ingest_requests": "request_id bigint, symbol string, start_date date, end_date date",
    "legacy_ticks": (
        "legacy_row_id bigint, symbol string, timestamp_text string, bid string, ask string, "
        "bid_volume float, ask_volume float"
    ),
    "manifest_history": f"entry_id bigint, run_id bigint, {MANIFEST_SCHEMA}",
    "report_history": f"line_id bigint, run_id bigint, {REPORT_SCHEMA}",
    "stored_files": (
        "listing_id bigint, file_name string, is_file boolean, size_bytes bigint, modified_at timestamp"
    ),
    "holiday_dates": "date date, holiday_name string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [field.split()[0] for field in schema.split(",")]
