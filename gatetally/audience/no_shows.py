"""Predict a ticket's no-show probability from features available at purchase time."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log, when

from gatetally.functions.numbers import total
from gatetally.session import cached

# All features are categorical, so identical examples can be pre-aggregated before fitting.
_FEATURES = {
    "channel": "sales_channel_id",
    "seller_kind": "partner_type",
    "category": "ticket_category",
    "made_in": "origin",
    "price_band": "ceil(gross_price / 20)",
    "lead_time_band": "floor(2 * log2(1 + datediff(performance_date, purchase_date)))",
    "entry_hour": "substring(slot_start_time, 1, 2)",
    "weekday": "dayofweek(performance_date)",
}
_NUM_HASHED_FEATURES = 4096
_REGULARISATION = 0.01
_MIN_PROBABILITY = 1e-4


class NoShowModel(NamedTuple):
    """A logistic regression, or just the base rate if the training data lacks either class."""

    training_share: float
    regression: LogisticRegressionModel | None


class LogLosses(NamedTuple):
    """Mean log losses on held-out tickets. The baseline always predicts the training base rate."""

    tickets: int
    model: float | None
    baseline: float | None


def build_examples(tickets: DataFrame) -> DataFrame:
    """Extract features and labels from the wide fact table for tickets with a performance date."""
    return tickets.filter("performance_date IS NOT NULL").selectExpr(
        "ticket_id",
        "performance_date",
        "CAST(NOT was_redeemed AS double) AS no_show",
        *(f"CAST({expr} AS string) AS {name}" for name, expr in _FEATURES.items()),
    )


def fit(train_df: DataFrame) -> NoShowModel:
    """Fit the model on distinct feature and label combinations, weighted by ticket count."""
    with cached(train_df.groupBy("no_show", *_FEATURES).count()) as weighted_df:
        is_no_show = col("no_show") == 1
        num_tickets, num_no_shows = weighted_df.agg(
            total("count"), total("count", is_no_show)
        ).first()
        if num_no_shows in (0, num_tickets):
            return NoShowModel((num_no_shows + 1) / (num_tickets + 2), None)
        estimator = LogisticRegression(
            labelCol="no_show", weightCol="count", regParam=_REGULARISATION, maxIter=30
        )
        return NoShowModel(
            num_no_shows / num_tickets, estimator.fit(_with_features(weighted_df))
        )


def score(model: NoShowModel, tickets: DataFrame) -> DataFrame:
    """Add a `no_show_probability` column, clipped so that it is never exactly 0 or 1."""
    probability = lit(model.training_share)
    if model.regression:
        tickets = model.regression.transform(_with_features(tickets))
        probability = vector_to_array(col("probability"))[1]
    lower = lit(_MIN_PROBABILITY)
    upper = lit(1 - _MIN_PROBABILITY)
    return tickets.withColumn(
        "no_show_probability", least(greatest(probability, lower), upper)
    )


def compute_log_losses(model: NoShowModel, predictions: DataFrame) -> LogLosses:
    """Compute the model and baseline log loss on scored examples with known labels."""

    def log_loss(probability: Column) -> Column:
        return avg(
            -log(when(col("no_show") == 1, probability).otherwise(1 - probability))
        )

    predicted = col("no_show_probability")
    baseline = lit(model.training_share)
    return LogLosses(
        *predictions.agg(count("*"), log_loss(predicted), log_loss(baseline)).first()
    )


def _with_features(df: DataFrame) -> DataFrame:
    input_cols = list(_FEATURES)
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df)
