"""Exact arithmetic on monetary amounts. All rounding is half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
)

from chargebook.schemas import TOTAL_TYPE

# Individual charges and statement totals are limited to eight digits before the decimal point.
AMOUNT_LIMIT = 100_000_000


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Return the sum of a group's non-null amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL_TYPE)


def mean(amount: Column | str) -> Column:
    """Return a group's mean as a double. `avg` would limit a decimal mean to eight places."""
    return safe_divide(F.sum(amount), count(amount))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (`corr` would fail)."""
    return safe_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def safe_divide_decimal(dividend: Column, divisor: Column) -> Column:
    """Return the quotient to eight decimal places, or null if the divisor is 0.

    With these operand types Spark produces decimal(38,8) directly, which avoids double rounding.
    """
    return try_divide(dividend.cast("decimal(30,4)"), divisor.cast(TOTAL_TYPE))


def signed_log(amount: Column) -> Column:
    """Apply a signed log1p transform, which also handles zero and negative amounts (refunds)."""
    value = amount.cast("double")
    return signum(value) * log1p(F.abs(value))
