"""Campaign attribution of tickets, revenue and visits from web orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    try_divide,
    when,
)

from gatetally.functions.numbers import total
from gatetally.operators.dedup import latest_by
from gatetally.operators.joins import join_many_to_one

REDEMPTION_WINDOW_DAYS = 7

ORIGIN_COLUMNS = ("source", "medium", "campaign", "default_channel_group")
BY_DAY_AND_ORIGIN = ("purchase_date", *ORIGIN_COLUMNS)
BY_CAMPAIGN = ("campaign", "default_channel_group")


def is_mature(as_of: date) -> Column:
    """Check whether a ticket is past the redemption window, making it a no-show if unused."""
    return col("purchase_date") < as_of - timedelta(REDEMPTION_WINDOW_DAYS)


def attribute_last_click(web_purchases: DataFrame) -> DataFrame:
    """Return the latest reported traffic source for each purchase."""
    latest = latest_by(web_purchases, ["transaction_id"], "report_date", "row_id")
    return latest.select("transaction_id", "row_id", "report_date", *ORIGIN_COLUMNS)


def aggregate_campaign_metrics(
    web_purchases: DataFrame,
    orders: DataFrame,
    fact: DataFrame,
    as_of: date,
    group_columns: tuple[str, ...] = BY_DAY_AND_ORIGIN,
) -> DataFrame:
    """Aggregate metrics by `group_columns` for web purchases that match a current order.

    Tickets are pre-aggregated per order so that large orders do not skew the join.
    """
    clicks = attribute_last_click(web_purchases).withColumnsRenamed(
        {"transaction_id": "checkout_id", "report_date": "purchase_date"}
    )
    checkouts = orders.select("transaction_id", "checkout_id")
    attributed_orders = join_many_to_one(checkouts, clicks, ["checkout_id"], "inner")
    tickets = total("tickets")
    redeemed = total("redeemed")

    def sum_redeemed_revenue(column: str) -> Column:
        return F.sum(when(isnull("tickets"), 0.0).otherwise(col(column)))

    return (
        attributed_orders.join(
            _aggregate_order_metrics(fact, as_of), "transaction_id", "left"
        )
        .groupBy(*group_columns)
        .agg(
            count_distinct("checkout_id").alias("orders"),
            tickets.alias("tickets_sold"),
            redeemed.alias("tickets_redeemed"),
            try_divide(redeemed, tickets).alias("redemption_rate"),
            F.sum("gross").alias("gross_revenue"),
            F.sum("net").alias("net_revenue"),
            sum_redeemed_revenue("gross_redeemed").alias("gross_revenue_redeemed"),
            sum_redeemed_revenue("net_redeemed").alias("net_revenue_redeemed"),
            try_divide(F.sum("gross"), tickets).alias("avg_ticket_price"),
            total("comps").alias("comp_tickets"),
            try_divide(F.sum("days_to_visit"), F.sum("timed_visits")).alias(
                "avg_days_to_visit"
            ),
            try_divide(F.sum("no_shows"), F.sum("mature")).alias("no_show_rate"),
        )
    )


def _aggregate_order_metrics(fact: DataFrame, as_of: date) -> DataFrame:
    days_to_visit = datediff("checkin_date", "purchase_date")
    return fact.groupBy("transaction_id").agg(
        count("*").alias("tickets"),
        count_if("was_redeemed").alias("redeemed"),
        count_if("is_complimentary").alias("comps"),
        F.sum("gross_price").alias("gross"),
        F.sum("net_price").alias("net"),
        expr("sum(if(was_redeemed, gross_price, 0))").alias("gross_redeemed"),
        expr("sum(if(was_redeemed, net_price, 0))").alias("net_redeemed"),
        F.sum(days_to_visit).alias("days_to_visit"),
        count(days_to_visit).alias("timed_visits"),
        count_if(is_mature(as_of)).alias("mature"),
        count_if(is_mature(as_of) & ~col("was_redeemed")).alias("no_shows"),
    )
