"""Views that combine the marts and the budget by report date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    extract,
    isnotnull,
    lit,
    weekofyear,
    when,
)

from gatetally.functions.dates import day_name
from gatetally.operators.days import explode_report_dates
from gatetally.operators.joins import union_by_name
from gatetally.plans.marts import event_date_cohorts, is_paid
from gatetally.tables.analytics import COMBINED_VIEW, ISO_WEEK_VIEW


def metrics_from_marts(sales: DataFrame, capacity: DataFrame) -> DataFrame:
    """Union the marts into rows that sum to daily ticket sales, redemptions and revenue."""
    return union_by_name(
        sales.select("report_date", "tickets_sold", "gross_revenue", "net_revenue"),
        capacity.selectExpr(
            "checkin_date AS report_date",
            "total_checkins AS redemptions",
            "gross_revenue_redeemed",
            "net_revenue_redeemed",
        ),
    )


def metrics_from_fact(fact: DataFrame) -> DataFrame:
    """Return rows with the same totals as `metrics_from_marts` in one pass over the fact table."""
    is_purchase = col("dated_by") == "purchase_date"
    gross = col("gross_price")
    net = col("net_price")
    one = lit(1).cast("bigint")
    return explode_report_dates(fact, "purchase_date", "checkin_date").select(
        "report_date",
        when(is_purchase, one).alias("tickets_sold"),
        when(is_purchase & is_paid(), gross).alias("gross_revenue"),
        when(is_purchase & is_paid(), net).alias("net_revenue"),
        when(~is_purchase, one).alias("redemptions"),
        when(~is_purchase, gross).alias("gross_revenue_redeemed"),
        when(~is_purchase, net).alias("net_revenue_redeemed"),
    )


def daily_combined(
    sales: DataFrame, capacity: DataFrame, budgets: DataFrame, fact: DataFrame
) -> DataFrame:
    """Combine daily sales, attendance and budget with the redemption rate by event date.

    Unlike the rate in the revenue mart, this rate does not lag for advance purchases. A source's
    columns are null on dates it has no rows for. A null date matches nothing and has null metrics.
    """
    metrics = union_by_name(
        sales.selectExpr(
            "report_date",
            "tickets_sold",
            "orders",
            "gross_revenue",
            "net_revenue",
            "comp_tickets_sold AS comp_tickets",
        ),
        capacity.selectExpr(
            "checkin_date AS report_date",
            "total_checkins AS redemptions",
            "paid_checkins",
            "comp_checkins",
        ),
        budgets.withColumnRenamed("budget_date", "report_date"),
    )
    has_date = isnotnull("report_date")
    daily_totals = metrics.groupBy("report_date").agg(
        *(when(has_date, F.sum(name)).alias(name) for name in metrics.columns[1:])
    )
    cohorts = event_date_cohorts(fact).withColumnRenamed("event_date", "report_date")
    return daily_totals.join(cohorts, "report_date", "left").to(COMBINED_VIEW.schema)


def by_iso_week(combined: DataFrame) -> DataFrame:
    """Key the combined metrics by ISO week and weekday for year-over-year comparison.

    Weekdays are numbered from Sunday, so Sunday sorts first even though it ends the ISO week.
    """
    week = weekofyear("report_date")
    weekday = dayofweek("report_date")
    keys = {
        "iso_year": extract(lit("YEAROFWEEK"), "report_date"),
        "iso_week": week,
        "day_of_week": weekday,
        "day_name": day_name("report_date"),
        "sort_key": week * 10 + weekday,
    }
    return combined.withColumns(keys).to(ISO_WEEK_VIEW.schema)
