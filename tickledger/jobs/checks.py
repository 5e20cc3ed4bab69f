"""Row count reconciliation checks that detect lost or duplicated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least, lit

from tickledger.errors import IntegrityError
from tickledger.operators.keyed import union_all

_MAX_EXAMPLES = 5


def count_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count per key in a `rows` column."""
    return df.groupBy(*keys).agg(count("*").alias("rows"))


def require_equal_counts(keys: Sequence[str], **counts: DataFrame) -> None:
    """Raise `IntegrityError` unless the per-key sum of `rows` matches across all inputs. Missing keys count as 0."""
    combined = union_all(
        df.select(*keys, "rows", lit(name).alias("side")) for name, df in counts.items()
    )
    totals = combined.groupBy(*keys).agg(
        *(expr(f"sum(if(side = '{name}', rows, 0)) AS {name}") for name in counts)
    )
    mismatches = totals.filter(least(*counts) != greatest(*counts)).take(_MAX_EXAMPLES)
    if mismatches:
        raise IntegrityError(
            f"Row counts differ, for example in {[row.asDict() for row in mismatches]}"
        )
