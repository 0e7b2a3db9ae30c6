"""Daily rollups of the ticket fact table. All ticket statuses are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide

from gatetally.functions.numbers import sum_columns, total
from gatetally.tables.analytics import REVENUE

SELLER_KINDS = ("direct", "hotel", "ota", "group")


def is_paid() -> Column:
    """Check whether a ticket has a nonzero price. A null price yields null, never true."""
    return ~col("is_complimentary")


def daily_sales(fact: DataFrame, **extra_totals: str) -> DataFrame:
    """Build the revenue mart without fee totals, the only measures that need the orders table.

    Tickets are pre-aggregated per order to avoid two distinct counts, which would triple the rows.
    """
    paid = is_paid()
    comp = col("is_complimentary")
    redeemed = col("was_redeemed")
    keys = [
        "report_date",
        "sales_channel_id",
        "partner_name",
        "partner_type",
        "channel_group",
    ]
    tickets = fact.withColumnRenamed("purchase_date", "report_date")
    order_totals = tickets.groupBy(*keys, "transaction_id").agg(
        count("*").alias("tickets_sold"),
        count_if(paid).alias("paid_tickets"),
        total("gross_price", paid).alias("gross_revenue"),
        total("net_price", paid).alias("net_revenue"),
        total(col("gross_price") - col("net_price"), paid).alias("commission_amount"),
        count_if(paid & redeemed).alias("tickets_redeemed"),
        count_if(comp).alias("comp_tickets_sold"),
        count_if(comp & redeemed).alias("comp_tickets_redeemed"),
        *(total(column).alias(name) for name, column in extra_totals.items()),
    )
    is_redeemed_order = isnotnull("transaction_id") & (col("tickets_redeemed") > 0)
    return order_totals.groupBy(*keys).agg(
        *sum_columns("tickets_sold"),
        count("transaction_id").alias("orders"),
        *sum_columns("gross_revenue", "net_revenue", "commission_amount"),
        try_divide(F.sum("gross_revenue"), F.sum("paid_tickets")).alias(
            "avg_ticket_price"
        ),
        *sum_columns("tickets_redeemed"),
        count_if(is_redeemed_order).alias("unique_transactions_redeemed"),
        *sum_columns("comp_tickets_sold", "comp_tickets_redeemed"),
        try_divide(F.sum("tickets_redeemed"), F.sum("paid_tickets")).alias(
            "redemption_rate"
        ),
        *sum_columns(*extra_totals),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate sales, commission, fees and eventual redemptions by purchase date and channel."""
    sales = daily_sales(
        fact,
        total_inner_charges="inner_charge_per_ticket",
        total_outer_charges="outer_charge_per_ticket",
    )
    return sales.select([name for name in REVENUE.columns if name in sales.columns])


def daily_capacity(fact: DataFrame) -> DataFrame:
    """Aggregate daily check-ins, with counts per partner type, and redeemed revenue."""
    comp_count = count_if("is_complimentary")
    return (
        fact.filter("checkin_date IS NOT NULL")
        .groupBy("checkin_date")
        .agg(
            count("*").alias("total_checkins"),
            count_if(is_paid()).alias("paid_checkins"),
            comp_count.alias("comp_checkins"),
            *(
                count_if(col("partner_type") == partner_type).alias(
                    f"checkins_{partner_type}"
                )
                for partner_type in SELLER_KINDS
            ),
            comp_count.alias("checkins_complimentary"),
            F.sum("gross_price").alias("gross_revenue_redeemed"),
            F.sum("net_price").alias("net_revenue_redeemed"),
        )
    )


def event_date_cohorts(fact: DataFrame) -> DataFrame:
    """Compute ticket counts and the redemption rate of paid tickets for each event date."""
    paid = count_if(is_paid())
    redeemed = count_if(is_paid() & col("was_redeemed"))
    return (
        fact.filter("event_date IS NOT NULL")
        .groupBy("event_date")
        .agg(
            count("*").alias("tickets_for_event_date"),
            paid.alias("paid_tickets_for_event_date"),
            redeemed.alias("redeemed_for_event_date"),
            try_divide(redeemed, paid).alias("redemption_rate"),
        )
    )
