"""Reconciliation checks that measure under- and overcounting caused by the mart definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, zeroifnull

from gatetally.functions.numbers import total


def web_order_coverage(web_purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Count total, matched and multi-order web purchases by each purchase's latest report date."""
    purchases = web_purchases.groupBy(col("transaction_id").alias("checkout_id")).agg(
        F.max("report_date").alias("report_date")
    )
    order_counts = orders.groupBy("checkout_id").agg(count("*").alias("orders"))
    return (
        purchases.join(order_counts, "checkout_id", "left")
        .groupBy("report_date")
        .agg(
            count("*").alias("purchases"),
            count("orders").alias("matched_purchases"),
            count_if(col("orders") > 1).alias("purchases_with_several_orders"),
            (count("orders") / count("*")).alias("match_rate"),
        )
    )


def reconcile_fee_allocation(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compare each channel's charged order fees with the fees allocated in the revenue mart.

    Each ticket is allocated its order's fee divided by the number of line items. The fee is
    therefore double-counted for an order with two admissions in one line item, and omitted for an
    order with no tickets.
    """
    admission_counts = tickets.groupBy("transaction_id").agg(
        count("*").alias("admissions")
    )
    fee = zeroifnull("inner_charge") + zeroifnull("outer_charge")
    allocation_factor = zeroifnull(try_divide("admissions", "ticket_count"))
    return (
        orders.join(admission_counts, "transaction_id", "left")
        .groupBy("sales_channel_id")
        .agg(
            count("*").alias("orders"),
            count_if((fee != 0) & (allocation_factor != 1)).alias(
                "misallocated_orders"
            ),
            total(fee).alias("fees_charged"),
            total(fee * allocation_factor).alias("fees_allocated"),
        )
    )
