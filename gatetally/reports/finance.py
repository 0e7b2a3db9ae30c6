"""Finance reports: week-over-week and year-over-year revenue, budget pacing and cash flow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    month,
    try_divide,
    when,
    year,
)

from gatetally.functions.dates import month_start
from gatetally.functions.numbers import percent_change, sum_columns, total
from gatetally.functions.rules import trend_colour
from gatetally.operators.days import (
    Days,
    sum_by_day,
    aggregate_trailing_days,
    explode_report_dates,
)
from gatetally.plans.marts import is_paid

_CASH_STATUSES = ("collected", "partner_settlement", "pending", "dispute", "refund")

# Maps each budgeted metric to its attainment column name.
_ATTAINMENT_COLUMNS = {
    "tickets_sold": "tickets_attainment",
    "redemptions": "redemptions_attainment",
    "net_revenue": "net_attainment",
}


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Compare each day with the same weekday a week earlier and the average of the prior 7 days."""

    def get_lagged_value(name: str, days_back: int) -> Column:
        return F.max(when(col("days_back") == days_back, col(name)))

    metrics = ("net_revenue", "tickets_sold", "tickets_redeemed")
    change_pct = percent_change(
        get_lagged_value("net_revenue", 0), get_lagged_value("net_revenue", 7)
    )
    is_prior_day = col("days_back") > 0
    return aggregate_trailing_days(
        sales.groupBy("report_date").agg(*sum_columns(*metrics)),
        "report_date",
        7,
        *(get_lagged_value(name, 0).alias(name) for name in metrics),
        get_lagged_value("net_revenue", 7).alias("prev_net_revenue"),
        change_pct.alias("change_pct"),
        trend_colour(change_pct).alias("trend"),
        *(
            avg(when(is_prior_day, col(name))).alias(f"trailing_{name}")
            for name in metrics
        ),
    )


def revenue_history(all_time_fact: DataFrame) -> DataFrame:
    """Compare monthly sales per channel group year over year, across both ticketing systems."""
    monthly_sales = (
        all_time_fact.filter("purchase_date IS NOT NULL")
        .groupBy(month_start("purchase_date").alias("purchase_month"), "channel_group")
        .agg(
            count("*").alias("tickets_sold"),
            count_if("is_legacy").alias("legacy_tickets"),
            count_if(is_paid() & col("was_redeemed")).alias("tickets_redeemed"),
            total("gross_price", is_paid()).alias("gross_revenue"),
            total("net_price", is_paid()).alias("net_revenue"),
        )
    )
    month_index = year("purchase_month") * 12 + month("purchase_month")
    prev_year_window = (
        Window.partitionBy("channel_group").orderBy(month_index).rangeBetween(-12, -12)
    )
    metrics = ("tickets_sold", "net_revenue")
    return monthly_sales.withColumns(
        {f"prev_year_{n}": F.max(n).over(prev_year_window) for n in metrics}
    )


def budget_pacing(actuals_and_budget: DataFrame, date_range: Days) -> DataFrame:
    """Compare month-to-date actuals with the month-to-date budget for every day in `date_range`."""
    metrics = [
        *_ATTAINMENT_COLUMNS,
        *(f"budgeted_{name}" for name in _ATTAINMENT_COLUMNS),
    ]
    extended_range = Days(date_range.first.replace(day=1), date_range.last)
    mtd_window = Window.partitionBy(month_start("report_date")).orderBy("report_date")
    attainment_exprs = {
        attainment_col: try_divide(f"mtd_{name}", f"mtd_budgeted_{name}")
        for name, attainment_col in _ATTAINMENT_COLUMNS.items()
    }
    return (
        sum_by_day(
            actuals_and_budget.select("report_date", *metrics),
            "report_date",
            extended_range,
        )
        .select(
            "report_date",
            *(F.sum(n).over(mtd_window).alias(f"mtd_{n}") for n in metrics),
        )
        .withColumns(attainment_exprs)
        .filter(date_range.hold("report_date"))
    )


def daily_cashflow(fact: DataFrame) -> DataFrame:
    """Aggregate each day's net sales by current cash flow status, with refunds issued that day."""
    is_purchase, is_refund = (
        col("dated_by") == name for name in ("purchase_date", "refund_date")
    )
    return (
        explode_report_dates(fact, "purchase_date", "refund_date")
        .groupBy("report_date")
        .agg(
            *(
                total(
                    "net_price", is_purchase & (col("cashflow_status") == status)
                ).alias(f"net_{status}")
                for status in _CASH_STATUSES
            ),
            count_if(is_refund).alias("tickets_paid_back"),
            total("net_price", is_refund).alias("net_paid_back"),
        )
    )
