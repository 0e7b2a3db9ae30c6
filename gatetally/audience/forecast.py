"""Daily attendance forecasting from the recent level and day-of-week seasonality."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    lit,
    try_divide,
    when,
)

from gatetally.operators.days import Days, sum_by_day
from gatetally.session import staged

BASELINE_DAYS = 28

# Half-lives of the exponential decay weights. Weekly seasonality changes slowly, so its is longer.
_LEVEL_HALF_LIFE_DAYS = 10
_SEASONALITY_HALF_LIFE_DAYS = 120


class ForecastErrors(NamedTuple):
    """Total absolute errors over the forecast horizon."""

    forecast: float
    baseline: float


def forecast_attendance(
    capacity: DataFrame, first_day: date, horizon: int = 14
) -> DataFrame:
    """Forecast check-ins for `horizon` days, alongside actuals and a trailing-mean baseline.

    Uses all history from the first attendance up to, but excluding, `first_day`. The window
    functions run over just one row per day.
    """
    attendance = staged(
        capacity.selectExpr("checkin_date AS day", "total_checkins AS visitors")
    )
    history_start = attendance.agg(F.min("day")).first()[0] or first_day
    start_date = min(history_start, first_day - timedelta(BASELINE_DAYS))
    date_range = Days(start_date, first_day + timedelta(horizon - 1))
    age = datediff(lit(first_day), "day")
    visitors = col("visitors")
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(dayofweek("day"))

    def decay_weight(half_life: int) -> Column:
        return when(
            (age > 0) & (col("day") >= history_start), F.pow(0.5, age / half_life)
        )

    def ratio_of_sums(
        numerator: Column, denominator: Column, window: WindowSpec
    ) -> Column:
        return try_divide(
            F.sum(numerator).over(window), F.sum(denominator).over(window)
        )

    seasonal_weight = decay_weight(_SEASONALITY_HALF_LIFE_DAYS)
    level_weight = decay_weight(_LEVEL_HALF_LIFE_DAYS)
    level = ratio_of_sums(
        level_weight * visitors, level_weight * col("usual"), global_window
    )
    baseline = avg(when(age.between(1, BASELINE_DAYS), visitors)).over(global_window)
    return (
        sum_by_day(attendance, "day", date_range)
        .withColumn(
            "usual",
            ratio_of_sums(seasonal_weight * visitors, seasonal_weight, weekday_window),
        )
        .select(
            col("day").alias("forecast_date"),
            visitors.alias("actual_checkins"),
            baseline.alias("baseline_checkins"),
            coalesce(level * col("usual"), lit(0.0)).alias("forecast_checkins"),
        )
        .filter(col("forecast_date") >= first_day)
    )


def compute_forecast_errors(forecast: DataFrame) -> ForecastErrors:
    """Compute the total absolute error of the forecast and the baseline against actuals."""
    prediction_cols = ("forecast_checkins", "baseline_checkins")
    errors = (
        F.sum(F.abs(col(name) - col("actual_checkins"))) for name in prediction_cols
    )
    return ForecastErrors(*forecast.agg(*errors).first())
