"""Web analytics and search aggregations. Ratios are computed from sums, not by averaging ratios."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    nullifzero,
    regexp_extract,
    try_divide,
    when,
)

from gatetally.functions.numbers import sum_columns, weighted_mean
from gatetally.functions.text import null_if_empty
from gatetally.tables.web import ACQUISITION, SESSIONS, TECHNOLOGY, Report

# Traffic channels and devices to pivot on, mapped to their output column names.
CHANNEL_COLUMNS = {
    "Organic Search": "sessions_organic",
    "Paid Search": "sessions_paid_search",
    "Paid Social": "sessions_paid_social",
    "Organic Social": "sessions_organic_social",
    "Direct": "sessions_direct",
    "Referral": "sessions_referral",
    "Email": "sessions_email",
    "Display": "sessions_display",
}
DEVICE_COLUMNS = {
    device: f"sessions_{device}" for device in ("mobile", "desktop", "tablet")
}

_URL_PATH = r"\A(?:https?://[^/?#]*)?([^?#]*)"


def traffic_split(details: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot daily sessions by channel and device from the session and technology reports.

    A report's columns are null on days for which it has no rows.
    """
    daily = details.groupBy("report_date").agg(
        *_pivot_sessions(
            SESSIONS, "default_channel_group", CHANNEL_COLUMNS, "total_sessions"
        ),
        *_pivot_sessions(TECHNOLOGY, "device_category", DEVICE_COLUMNS, "device_total"),
        *extra_aggs,
    )
    return daily.withColumn(
        "mobile_share", try_divide("sessions_mobile", "device_total")
    )


def _pivot_sessions(
    report: Report, pivot_col: str, columns: Mapping[str, str], total_col: str
) -> list[Column]:
    sessions = when(col("report") == report.name, col("sessions"))
    exprs = {
        name: sessions * (col(pivot_col) == value).cast("int")
        for value, name in columns.items()
    }
    return [
        F.sum(expr).alias(name)
        for name, expr in ({total_col: sessions} | exprs).items()
    ]


def _ratio_of_sums(name: str, numerator: str, denominator: str) -> Column:
    return try_divide(F.sum(numerator), F.sum(denominator)).alias(name)


def daily_web(overview: DataFrame, details: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the funnel from site users to ticket revenue for each date in `overview`.

    `details` contains the rows of the session, technology and purchase reports.
    """
    site_metrics = overview.groupBy("report_date").agg(
        *sum_columns(
            "active_users",
            dau="active_1_day_users",
            wau="active_7_day_users",
            mau="active_28_day_users",
        ),
        *sum_columns("total_users", "new_users", "returning_users"),
        _ratio_of_sums("new_user_rate", "new_users", "total_users"),
        *sum_columns("sessions", "engaged_sessions"),
        _ratio_of_sums("engagement_rate", "engaged_sessions", "sessions"),
        _ratio_of_sums(
            "avg_engagement_time_sec", "user_engagement_duration", "active_users"
        ),
        *sum_columns("page_views"),
        _ratio_of_sums("pages_per_session", "page_views", "sessions"),
        *sum_columns("conversions", "event_count"),
    )
    traffic = traffic_split(
        details,
        nullifzero(count_distinct("transaction_id")).alias("web_orders"),
        *sum_columns(
            web_items_purchased="items_purchased",
            web_purchase_revenue="purchase_revenue",
        ),
    )
    daily_sales = sales.groupBy("report_date").agg(
        *sum_columns(ticket_net_revenue="net_revenue", tickets_sold="tickets_sold")
    )
    traffic_metrics = traffic.select(
        "report_date",
        *CHANNEL_COLUMNS.values(),
        *DEVICE_COLUMNS.values(),
        "mobile_share",
        "web_orders",
        "web_items_purchased",
        "web_purchase_revenue",
    )
    return (
        site_metrics.join(traffic_metrics, "report_date", "left")
        .withColumn("web_conversion_rate", try_divide("web_orders", "sessions"))
        .join(daily_sales, "report_date", "left")
    )


def page_performance(pages: DataFrame) -> DataFrame:
    """Aggregate daily page metrics, weighting duration by engaged sessions and bounce rate by views."""
    return pages.groupBy("report_date", "page_path", "page_title").agg(
        *sum_columns("page_views", users="active_users"),
        *sum_columns("new_users", "engaged_sessions"),
        weighted_mean("avg_session_duration", "engaged_sessions").alias(
            "avg_session_duration"
        ),
        weighted_mean("bounce_rate", "page_views").alias("bounce_rate"),
        *sum_columns("conversions"),
        _ratio_of_sums("conversion_rate", "conversions", "active_users"),
    )


def user_acquisition(acquisition: DataFrame) -> DataFrame:
    """Aggregate users, engagement and conversions by day and first-touch acquisition source."""
    return acquisition.groupBy("report_date", *ACQUISITION.dimensions).agg(
        *sum_columns("new_users", "total_users", "sessions", "engaged_sessions"),
        _ratio_of_sums("engagement_rate", "engaged_sessions", "sessions"),
        *sum_columns("conversions"),
        _ratio_of_sums("conversion_rate", "conversions", "total_users"),
        _ratio_of_sums(
            "avg_engagement_time_sec", "user_engagement_duration", "total_users"
        ),
    )


def search_funnel(search: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate search metrics by day and page path, then left join on-site page metrics."""
    search_metrics = (
        search.withColumn("page_path", regexp_extract("page", _URL_PATH, 1))
        .filter("page_path != ''")
        .groupBy("report_date", "page_path")
        .agg(
            count_distinct(null_if_empty("query")).alias("queries"),
            *sum_columns("clicks", "impressions"),
            _ratio_of_sums("ctr", "clicks", "impressions"),
            weighted_mean("avg_position", "impressions").alias("avg_position"),
        )
    )
    page_metrics = pages.groupBy("report_date", "page_path").agg(
        *sum_columns("page_views", "conversions")
    )
    return search_metrics.join(page_metrics, ["report_date", "page_path"], "left")
