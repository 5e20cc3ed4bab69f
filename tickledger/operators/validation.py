"""Run thirteen data quality checks on each day, and build the manifest and report from the results.

Ticks are aggregated to one row of counters per day, and every rule is evaluated on that row. Rules only report
issues; they never filter out ticks.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    inline,
    size,
    when,
)

from tickledger.functions.clock import hour_start
from tickledger.functions.hours import (
    ALL_HOURS_MASK,
    mask_to_hours,
    missing_tick_hours_mask,
)
from tickledger.functions.text import (
    format_code_list,
    fill_template,
    format_flag,
    format_number_list,
    format_timestamp,
)
from tickledger.limits import DEFAULT_LIMITS, PIPS_PER_UNIT, QuoteLimits
from tickledger.operators.calendar import fill_missing_days, with_calendar
from tickledger.operators.counters import compute_day_counters
from tickledger.operators.coverage import unexpected_missing_mask
from tickledger.operators.day_layout import split_days
from tickledger.schemas import DAY_KEY, MANIFEST_VALUE_COLUMNS

CALENDAR_FLAGS = ("is_weekend", "is_us_holiday", "is_expected_data")

# Maps each issue code to the template for its `detail` message in the report.
MESSAGE_TEMPLATES = {
    "empty_expected_day": "0 rows on expected-data day (weekend=False, holiday=False)",
    "missing_hours": "{n} hours missing: {hours}",
    "ts_out_of_day": "min={earliest}, max={latest}, expected [{start}, {end})",
    "timestamps_outside_day": "{n} rows outside [{start}, {end})",
    "unsorted_timestamps": "timestamp_utc is not non-decreasing",
    "high_dup_ts_count": "dup_ts_count={n}",
    "bad_values": "{n} NaN/inf in column '{column}'",
    "bid_gt_ask": "{n} rows where bid > ask",
    "bad_volume_values": "{n} NaN/inf in '{column}'",
    "negative_volume": "{n} rows with negative '{column}'",
    "spread_too_large": "{n} rows with spread > {max_spread} ({max_pips:.0f} pips)",
    "spread_elevated": "{n} rows with spread > {elevated_spread} ({elevated_pips:.0f} pips)",
    "price_out_of_bounds": "{n} rows outside [{min_price}, {max_price}]",
}


@dataclass(frozen=True)
class Rule:
    """Validation rule that flags a day when its `count` is positive.

    `count` and `is_error` are SQL expressions over the day's counters. A `{name}` placeholder is replaced with
    the matching `QuoteLimits` field.
    """

    issue: str
    count: str
    column: str = ""
    is_error: str = "true"

    def outcome(self, limits: QuoteLimits) -> Column:
        """Build this rule's result struct for a day's `issues` array."""
        count, is_error = (
            sql.format_map(vars(limits)) for sql in (self.count, self.is_error)
        )
        return expr(
            f"struct('{self.issue}' AS issue, '{self.column}' AS column_name, bigint({count}) AS n, "
            f"if({is_error}, 'error', 'warn') AS severity)"
        )


COMPLETENESS_RULES = (
    Rule(
        "empty_expected_day",
        "rows = 0 AND is_expected_data AND NOT (is_weekend OR is_us_holiday)",
    ),
    Rule(
        "missing_hours",
        "bit_count(gap_mask)",
        is_error="bit_count(gap_mask) > {max_missing_hours}",
    ),
)
TIMESTAMP_RULES = (
    Rule("ts_out_of_day", "outside_day"),
    Rule("timestamps_outside_day", "outside_day"),
    # Days are stored sorted, so only null timestamps can violate the sort order.
    Rule("unsorted_timestamps", "null_timestamp"),
    Rule(
        "high_dup_ts_count",
        "if(dup_ts_count > {max_repeated_timestamps}, dup_ts_count, 0)",
        is_error="false",
    ),
)
QUOTE_RULES = (
    Rule("bad_values", "bad_bid", column="bid"),
    Rule("bad_values", "bad_ask", column="ask"),
    Rule("bid_gt_ask", "crossed"),
    Rule("bad_volume_values", "bad_bid_volume", column="bid_volume"),
    Rule("negative_volume", "negative_bid_volume", column="bid_volume"),
    Rule("bad_volume_values", "bad_ask_volume", column="ask_volume"),
    Rule("negative_volume", "negative_ask_volume", column="ask_volume"),
    Rule("spread_too_large", "too_wide"),
    Rule("spread_elevated", "if(too_wide = 0, elevated, 0)", is_error="false"),
    Rule("price_out_of_bounds", "off_scale"),
)
# Rule order determines the order of a day's issue codes in the manifest.
ALL_RULES = (*COMPLETENESS_RULES, *TIMESTAMP_RULES, *QUOTE_RULES)


def with_issues(
    days: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    limits: QuoteLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add `issues` (the rule violations) and `status` (their highest severity) to each row of counters."""
    rule_results = array(*(rule.outcome(limits) for rule in rules))
    status = (
        when(array_contains("issues.severity", "error"), "error")
        .when(size("issues") > 0, "warn")
        .otherwise("ok")
    )
    violations = F.filter(rule_results, lambda result: result["n"] > 0)
    return days.withColumn("issues", violations).withColumn("status", status)


def assess_days(
    counters: DataFrame,
    calendar: DataFrame,
    limits: QuoteLimits = DEFAULT_LIMITS,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Join the counters to the calendar and apply the rules. Null counters indicate a day without ticks."""
    defaults = {
        "rows": 0,
        "dropped_dupes": 0,
        "dup_ts_count": 0,
        "missing_mask": ALL_HOURS_MASK,
    }
    days = counters.fillna(
        {name: value for name, value in defaults.items() if name in counters.columns}
    )
    gap_columns = {
        "gap_mask": unexpected_missing_mask(limits),
        "missing_hours": format_number_list(mask_to_hours("missing_mask")),
    }
    return with_issues(
        with_calendar(days, calendar).withColumns(gap_columns), rules, limits
    )


def assess_ticks(
    ticks: DataFrame,
    calendar: DataFrame,
    limits: QuoteLimits = DEFAULT_LIMITS,
    *,
    fill_gaps: bool = True,
) -> DataFrame:
    """Validate each day in `ticks`, including the missing days between them if `fill_gaps` is set."""
    counters = compute_day_counters(split_days(ticks), limits)
    return assess_days(
        fill_missing_days(counters) if fill_gaps else counters, calendar, limits
    )


def assess_completeness(
    ticks: DataFrame, calendar: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Check only for empty days and missing hours. Duplicates affect neither, so no tick-level shuffle is needed."""
    counters = ticks.groupBy(*DAY_KEY).agg(
        F.count("*").alias("rows"), missing_tick_hours_mask().alias("missing_mask")
    )
    return assess_days(
        fill_missing_days(counters), calendar, limits, COMPLETENESS_RULES
    )


def manifest(assessed_days: DataFrame) -> DataFrame:
    """Return one row per day with counts, time range, missing hours, calendar flags, status and issue codes."""
    return assessed_days.withColumn(
        "warnings", format_code_list("issues.issue")
    ).select(*DAY_KEY, *MANIFEST_VALUE_COLUMNS)


def format_manifest_as_text(assessed_days: DataFrame) -> DataFrame:
    """Return the manifest with its values formatted as strings for CSV output."""
    return manifest(assessed_days).withColumns(
        {
            **{
                name: col(name).cast("string")
                for name in ("rows", "dup_ts_count", "dropped_dupes")
            },
            **{name: format_timestamp(name) for name in ("min_ts", "max_ts")},
            **{name: format_flag(name) for name in CALENDAR_FLAGS},
        }
    )


def explode_issues(
    assessed_days: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    limits: QuoteLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Explode `issues` to one row per day, issue and column, with its count `n` and `detail` message.

    `rules` should be the rules that were used to assess the days.
    """
    detail = _format_detail({rule.issue for rule in rules}, limits).alias("detail")
    issues = assessed_days.select("*", inline("issues"))
    return issues.select(*DAY_KEY, "issue", "column_name", detail, "severity", "n")


def report(assessed_days: DataFrame, limits: QuoteLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return one row per day and issue code. If both bid and ask have the same issue, only the ask is reported."""
    deduped_issues = expr(
        "filter(issues, (entry, i) -> NOT array_contains(slice(issues.issue, i + 2, size(issues)), entry.issue))"
    )
    return explode_issues(
        assessed_days.withColumn("issues", deduped_issues), limits=limits
    ).drop("column_name")


def _format_detail(issue_codes: Collection[str], limits: QuoteLimits) -> Column:
    values = {
        **vars(limits),
        "max_pips": limits.max_spread * PIPS_PER_UNIT,
        "elevated_pips": limits.elevated_spread * PIPS_PER_UNIT,
        "n": col("n"),
        "column": col("column_name"),
        "hours": col("missing_hours"),
        "earliest": format_timestamp("min_ts"),
        "latest": format_timestamp("max_ts"),
        "start": format_timestamp(hour_start("date")),
        "end": format_timestamp(hour_start("date", 24)),
    }
    code = col("issue")
    templates = [
        (issue, template)
        for issue, template in MESSAGE_TEMPLATES.items()
        if issue in issue_codes
    ]
    return coalesce(
        *(
            when(code == issue, fill_template(template, **values))
            for issue, template in templates
        )
    )
