"""Column expressions that format typed values as strings for manifests and reports."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    instr,
    lit,
    regexp_replace,
    replace,
    rpad,
    timestamp_add,
    to_json,
    unix_micros,
    when,
)


def fill_template(template: str, **values: Column | float | str) -> Column:
    """Render a `str.format` template whose values may be columns. Literals are formatted once, on the driver."""
    parts, text = [], ""
    for literal, name, spec, _ in Formatter().parse(template):
        text += literal
        if name is None:
            continue
        if isinstance(values[name], Column):
            parts += [lit(text), values[name].cast("string")]
            text = ""
        else:
            text += format(values[name], spec)
    return concat(*parts, lit(text))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp like `2024-01-02 03:04:05.123000+00:00`, omitting fractional seconds if they are zero."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("timestamp_ntz'1970-01-01'")
    )
    text = utc_ntz.cast("string")
    dot_pos = instr(text, ".")
    return concat(
        when(dot_pos > 0, rpad(text, dot_pos + 6, "0")).otherwise(text), lit("+00:00")
    )


def format_number_list(numbers: Column | str) -> Column:
    """Format an array of numbers like `[3, 4]` or `[]`."""
    return concat(lit("["), array_join(numbers, ", "), lit("]"))


def format_code_list(codes: Column | str) -> Column:
    """Format an array of codes like `["a", "b"]` or `[]`. Codes must not contain commas."""
    return replace(to_json(codes), lit(","), lit(", "))


def format_flag(flag_col: str) -> Column:
    """Format a boolean column as `True` or `False`, preserving nulls."""
    return when(col(flag_col), "True").when(~col(flag_col), "False")


def format_csv_record(*columns: str) -> Column:
    """Format the columns as one CSV record with no line terminator, quoting fields only when necessary."""

    def format_field(name: str) -> Column:
        text = coalesce(col(name).cast("string"), lit(""))
        quoted = format_string('"%s"', regexp_replace(text, '"', '""'))
        return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, columns))
