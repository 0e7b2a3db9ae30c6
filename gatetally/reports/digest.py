"""Daily digest metrics: yesterday compared with the same weekday of the previous week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from gatetally.functions.dates import day_name
from gatetally.functions.numbers import percent_change, percent_of, total
from gatetally.functions.rules import GROUPS, RETAIL, change_colour, channel_bucket
from gatetally.operators.joins import union_by_name
from gatetally.plans.marts import is_paid

HEADLINE_METRICS = ("tickets_sold", "gross_revenue", "net_revenue", "redemptions")


def get_comparison_dates(as_of: date) -> tuple[date, date]:
    """Return the report date (the day before `as_of`) and its week-over-week comparison date."""
    return as_of - timedelta(1), as_of - timedelta(8)


def day_summary(
    sales: DataFrame, capacity: DataFrame, fact: DataFrame, as_of: date
) -> DataFrame:
    """Return exactly one summary row. Missing metrics are 0 for yesterday, null for the prior week.

    `total_net_revenue` double-counts retail revenue to match what the digest has always shown.
    Use `net_revenue` for calculations.
    """
    report_date, comparison_date = get_comparison_dates(as_of)
    combined = union_by_name(
        sales,
        capacity.selectExpr(
            "checkin_date AS report_date", "total_checkins AS redemptions"
        ),
        fact.filter(is_paid() & (col("purchase_date") == report_date)).select(
            col("purchase_date").alias("report_date"),
            "net_price",
            (col("ticket_category") == "package").alias("is_gift_card"),
            (col("channel_group") == GROUPS).alias("is_group"),
        ),
    ).filter(col("report_date").isin(report_date, comparison_date))
    is_report_date = col("report_date") == report_date
    net_revenue = total("net_revenue", is_report_date)
    retail_net_revenue = total(
        "net_revenue", is_report_date & (col("channel_group") == RETAIL)
    )
    metrics = combined.agg(
        total("tickets_sold", is_report_date).alias("total_tickets_sold"),
        total("orders", is_report_date).alias("orders"),
        total("gross_revenue", is_report_date).alias("gross_revenue"),
        net_revenue.alias("net_revenue"),
        retail_net_revenue.alias("retail_net_revenue"),
        (net_revenue + retail_net_revenue).alias("total_net_revenue"),
        total("comp_tickets_sold", is_report_date).alias("comp_tickets"),
        total("redemptions", is_report_date).alias("total_redemptions"),
        count_if("is_gift_card").alias("gift_card_tickets"),
        total("net_price", col("is_gift_card")).alias("gift_card_revenue"),
        count_if("is_group").alias("group_tickets"),
        total("net_price", col("is_group")).alias("group_revenue"),
        *(
            F.sum(when(~is_report_date, col(name))).alias(f"prev_{name}")
            for name in HEADLINE_METRICS
        ),
    )
    return metrics.select(
        lit(report_date).alias("report_date"),
        day_name(lit(report_date)).alias("day_of_week"),
        "*",
    )


def headline_metrics() -> Column:
    """Build an array of `day_summary`'s headline metrics with week-over-week change and colour."""
    summary_columns = {
        "tickets_sold": "total_tickets_sold",
        "redemptions": "total_redemptions",
    }

    def build_metric_struct(name: str) -> Column:
        current = col(summary_columns.get(name, name)).cast("double")
        previous = col(f"prev_{name}").cast("double")
        change_pct = percent_change(current, previous)
        return struct(
            lit(name).alias("metric"),
            "report_date",
            current.alias("current_value"),
            previous.alias("previous_value"),
            change_pct.alias("change_pct"),
            change_colour(change_pct).alias("colour"),
        )

    return array(*map(build_metric_struct, HEADLINE_METRICS))


def breakdowns(fact: DataFrame, as_of: date) -> DataFrame:
    """Aggregate yesterday's sales by show (paid tickets only) and channel bucket (all tickets)."""
    report_date, _ = get_comparison_dates(as_of)
    labels = create_map(
        lit("event"),
        when(is_paid(), coalesce("event_name", lit("Other"))),
        lit("channel"),
        channel_bucket(col("channel_group")),
    )
    breakdown_total = F.sum("net_revenue").over(Window.partitionBy("breakdown"))
    return (
        fact.filter(col("purchase_date") == report_date)
        .select("*", explode(labels).alias("breakdown", "label"))
        .filter("label IS NOT NULL")
        .groupBy("breakdown", "label")
        .agg(
            count("*").alias("tickets_sold"),
            total("gross_price", is_paid()).alias("gross_revenue"),
            total("net_price", is_paid()).alias("net_revenue"),
        )
        .withColumn("pct_of_total", percent_of(col("net_revenue"), breakdown_total))
    )
