"""Date helpers. Ledger timestamps are timezone-naive; the session time zone is never applied."""

from datetime import date, datetime, time

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date, trunc


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_start(day: date, month_offset: int = 0) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month that overlaps `start` to `end`, inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [month_start(start, offset) for offset in range(num_months)]


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal, comparable with ledger timestamps."""
    return lit(datetime.combine(day, time()).isoformat()).cast("timestamp_ntz")


def lag_months(value_col: str, months: int, per: list[str]) -> Column:
    """Return `value_col` from `months` calendar months earlier, or null if that month has no row.

    Expects one row per combination of `month` and the `per` columns, so the size of each window
    partition is bounded by the number of months.
    """
    window = Window.partitionBy(*per).orderBy(month_index("month"))
    return F.max(value_col).over(window.rangeBetween(-months, -months))
