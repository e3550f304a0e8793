"""Expressions for claim dates, coverage spans and UTC time buckets. Columns are passed by name."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from caretier.study import DateWindow

DAYS_PER_MONTH = 30.4375
SECONDS_PER_HOUR = 3600

# The IN list is embedded in the query plan, so longer windows fall back to parsing dates.
MAX_IN_LIST_DAYS = 4_000


def _parse_date_sql(column: str) -> str:
    text_sql = f"string(`{column}`)"
    digits_sql = f"replace({text_sql}, '-')"
    # Cast the common yyyy-MM-dd format directly, which is several times faster than reformatting.
    return rf"""try_cast(CASE
        WHEN {text_sql} RLIKE r'^(?!0000)\d\d\d\d-\d\d-\d\d\z' THEN {text_sql}
        WHEN {digits_sql} RLIKE r'^(?!0000)\d{{8}}\z'
            THEN overlay(overlay({digits_sql}, '-', 7, 0), '-', 5, 0)
        END AS date)"""


def _format_compact_date(day: date) -> str:
    return day.isoformat().replace("-", "")


def _on_or_before_sql(text_sql: str, end_date: date) -> str:
    # Use an exclusive bound just past the end date, since its digits may have trailing dashes.
    return f"{text_sql} < '{int(_format_compact_date(end_date)) + 1:08d}'"


def _is_date_type(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DateType)


def parse_date(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyyMMdd`` strings, returning null for invalid dates."""
    return F.expr(_parse_date_sql(column))


def read_date(df: DataFrame, column: str) -> Column:
    """Return ``column`` as a date, parsing it unless it is already a ``DateType``."""
    return F.col(column) if _is_date_type(df, column) else parse_date(column)


def in_window(date_col: str, window: DateWindow | None) -> Column:
    """Check whether ``date_col`` is in ``window``. With no window, all rows match, even nulls."""
    if window is None:
        return F.lit(True)
    return F.expr(
        f"{date_col} >= DATE '{window.first}' AND {date_col} <= DATE '{window.last}'"
    )


def date_pushdown_filter(
    df: DataFrame, column: str, window: DateWindow | None
) -> Column:
    """Build a prefilter that keeps every row dated within ``window`` without parsing dates.

    For date columns, both bounds are pushed down to the Parquet scan. For strings, only the upper
    bound is, since dashes sort before digits. The only false positives are invalid date strings.
    """
    if window is None or _is_date_type(df, column):
        return in_window(column, window)
    text_sql = f"string(`{column}`)"
    first = _format_compact_date(window.first)
    last = _format_compact_date(window.last)
    upper_bound_sql = _on_or_before_sql(text_sql, window.last)
    return F.expr(
        f"{upper_bound_sql} AND replace({text_sql}, '-') BETWEEN '{first}' AND '{last}'"
    )


def exact_date_filter(df: DataFrame, column: str, window: DateWindow | None) -> Column:
    """Build a predicate that matches exactly the rows dated within ``window``.

    Strings are matched against an IN list of dates, which is several times faster than parsing.
    """
    if window is None or _is_date_type(df, column):
        return in_window(column, window)
    num_days = (window.last - window.first).days + 1
    if num_days > MAX_IN_LIST_DAYS:
        return date_pushdown_filter(df, column, window) & parse_date(column).isNotNull()
    text_sql = f"string(`{column}`)"
    in_list = ", ".join(
        f"'{_format_compact_date(window.first + timedelta(offset))}'"
        for offset in range(num_days)
    )
    return F.expr(
        f"{_on_or_before_sql(text_sql, window.last)} AND replace({text_sql}, '-') IN ({in_list})"
    )


def months_in_window(start: str, end: str, window: DateWindow | None = None) -> Column:
    """Return the rounded number of months from ``start`` to ``end``, clipped to ``window``.

    The result is 0 if either date is null or ``start`` is after ``end``.
    """
    is_valid_range = f"{start} <= {end}"
    if window is not None:
        start = f"greatest({start}, DATE '{window.first}')"
        end = f"least({end}, DATE '{window.last}')"
    days_sql = f"if({is_valid_range}, greatest(datediff({end}, {start}), 0), 0)"
    return F.expr(f"bigint(rint({days_sql} / {DAYS_PER_MONTH}D))")


def format_year(date_col: str) -> Column:
    """Format the year of ``date_col`` as a zero-padded four-digit string."""
    return F.expr(f"lpad(year({date_col}), 4, '0')")


def period_start(timestamp_col: str, seconds: int | str) -> Column:
    """Floor a timestamp to its epoch-aligned period, regardless of the session time zone."""
    epoch_sql = f"unix_seconds({timestamp_col})"
    return F.expr(f"timestamp_seconds({epoch_sql} - pmod({epoch_sql}, {seconds}))")
