"""Forecast the number of payments per day."""

import math
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    datediff,
    dayofmonth,
    exp,
    least,
    lit,
    log,
    sin,
    weekday,
)

from chargebook import defaults
from chargebook.functions.money import coalesce_zero
from chargebook.models.fitting import fit_regression, traits
from chargebook.operators.series import daily_payments
from chargebook.sources.ledger import Draft, Ledger
from chargebook.sources.scratch import materialize

# Sample weights decay exponentially with this half-life, so the trend reflects recent data.
_HALF_LIFE_DAYS = 120
# Number of Fourier harmonics used to model monthly seasonality.
_MONTHLY_WAVES = 3


def forecast_daily_payments(
    spark: SparkSession,
    ledger_dir: str,
    start: date = defaults.FORECAST_START,
    days: int = 91,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast daily payment counts from `start` onwards, training only on earlier days.

    The forecast is written to `payment_forecast`. `payment_forecast_error` holds its sum of squared
    errors and that of a flat baseline: the daily mean over the same number of days before `start`.
    """
    horizon = timedelta(days)
    last_day = start + horizon - timedelta(1)
    day, count = col("day"), col("payment_count")
    series = daily_payments(Ledger.open(spark, ledger_dir).payments, (start, last_day))
    series = materialize(series.where(day <= last_day))
    forecast = _forecast(series, start)

    recent = series.where((day >= start - horizon) & (day < start))
    baseline = recent.agg(coalesce_zero(F.sum(count)) / days).scalar()
    errors = forecast.withColumn("flat_count", baseline).agg(
        F.sum((col("actual_count") - col("forecast_count")) ** 2).alias(
            "forecast_error"
        ),
        F.sum((col("actual_count") - col("flat_count")) ** 2).alias(
            "flat_forecast_error"
        ),
    )
    draft = Draft.of_folder(spark, output_dir)
    draft.replace("payment_forecast", forecast)
    draft.replace("payment_forecast_error", errors)
    return draft.publish().table("payment_forecast")


def _forecast(series: DataFrame, start: date) -> DataFrame:
    """Forecast by regressing the log count on trend, day of week and monthly seasonality."""
    day, count = col("day"), col("payment_count")
    days_ahead = datediff(day, lit(start))
    angle = 2 * math.pi * dayofmonth(day) / dayofmonth(F.last_day(day))
    numeric_cols = {"years_ahead": days_ahead / 365}
    for k in range(1, _MONTHLY_WAVES + 1):
        numeric_cols |= {f"sine_{k}": sin(k * angle), f"cosine_{k}": cos(k * angle)}
    features = series.withColumns(
        {
            **numeric_cols,
            "traits": traits(weekday=weekday(day)),
            # Adding 0.5 corrects bias: the mean log count then approximates the log of the mean.
            "label": log(count + 0.5),
            "weight": F.pow(2, days_ahead / _HALF_LIFE_DAYS),
        }
    )
    train_df = features.where(day < start)
    model = fit_regression(
        train_df, list(numeric_cols), LinearRegression(regParam=1e-3)
    )
    # Cap the forecast, since a trend fitted to only a few days could grow without bound.
    upper_bound = train_df.agg(2.0 * coalesce_zero(F.max(count))).scalar()
    return model.transform(features.where(day >= start)).select(
        day,
        count.alias("actual_count"),
        least(exp("prediction"), upper_bound).alias("forecast_count"),
    )
