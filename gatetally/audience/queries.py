"""Visitor metrics and models. Each query reads from an input directory or a warehouse."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatetally.audience import forecast, no_shows, segments, visitors
from gatetally.defaults import AS_OF, FORECAST_FROM, NO_SHOW_SCORED_FROM
from gatetally.plans.model import open_model
from gatetally.session import staged

log = logging.getLogger(__name__)


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors by number of visits."""
    return visitors.repeat_visits(open_model(spark, data_dir).fact)


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, by channel group and overall."""
    return visitors.monthly_buyers(open_model(spark, data_dir).fact)


def rolling_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct checked-in visitors over rolling 1-, 7- and 28-day windows."""
    return visitors.rolling_visitors(open_model(spark, data_dir).fact)


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts that are transitively linked by shared emails into a single visitor."""
    return visitors.identity_clusters(open_model(spark, data_dir).orders)


def visitor_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.with_segments(
        segments.buyer_profiles(open_model(spark, data_dir).fact, as_of)
    )


def no_show_model(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = NO_SHOW_SCORED_FROM,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train a no-show model on performances before `scored_from` and score tickets for the rest."""
    examples = staged(no_shows.build_examples(open_model(spark, data_dir).wide_fact))
    performance_date = col("performance_date")
    model = no_shows.fit(examples.filter(performance_date < scored_from))
    predictions = no_shows.score(
        model, examples.filter(performance_date >= scored_from)
    )
    losses = no_shows.compute_log_losses(
        model, predictions.filter(performance_date < as_of)
    )
    log.info(
        "Log loss on %d held-out tickets: %s, against %s for the baseline", *losses
    )
    return predictions.select("ticket_id", "performance_date", "no_show_probability")


def attendance_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast check-ins for two weeks from `first_day`, alongside actuals where available."""
    forecast_df = staged(
        forecast.forecast_attendance(open_model(spark, data_dir).capacity, first_day)
    )
    log.info(
        "Forecast error: %.1f, against %.1f for the baseline",
        *forecast.compute_forecast_errors(forecast_df)
    )
    return forecast_df
