"""Unique visitor counts and identity resolution, keyed on email hash."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sort_array,
    when,
)

from gatetally.functions.dates import month_start
from gatetally.functions.text import email_hash, identifies_buyer
from gatetally.operators.components import connected_components
from gatetally.operators.days import aggregate_trailing_days
from gatetally.operators.joins import join_many_to_one
from gatetally.session import staged

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def _buyer_sketch() -> Column:
    return hll_sketch_agg("customer_email_hash", _SKETCH_BITS).alias("sketch")


def _estimate_distinct_buyers(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, True))


def repeat_visits(fact: DataFrame) -> DataFrame:
    """Count visitors by number of visit days, with the average days from first to second visit."""
    # The set is bounded at one entry per calendar day, however many tickets share an email.
    visit_days = sort_array(collect_set("checkin_date"))
    visitors = (
        fact.filter(identifies_buyer() & isnotnull("checkin_date"))
        .groupBy("customer_email_hash")
        .agg(
            F.size(visit_days).cast("bigint").alias("visits"),
            datediff(get(visit_days, 1), get(visit_days, 0)).alias("days_to_return"),
            count("*").alias("tickets"),
        )
    )
    # The unpartitioned window runs over just one row per visit count.
    return visitors.groupBy("visits").agg(
        count("*").alias("visitors"),
        F.sum("tickets").alias("tickets_redeemed"),
        (count("*") / F.sum(count("*")).over(Window.partitionBy())).alias(
            "visitor_share"
        ),
        avg("days_to_return").alias("avg_days_to_return"),
    )


def monthly_buyers(fact: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and channel group, plus an 'All' rollup per month."""
    monthly_sketches = (
        fact.filter(identifies_buyer() & isnotnull("purchase_date"))
        .groupBy(month_start("purchase_date").alias("purchase_month"), "channel_group")
        .agg(count("*").alias("tickets"), _buyer_sketch())
    )
    return (
        monthly_sketches.withColumn(
            "channel_group", explode(array("channel_group", lit("All")))
        )
        .groupBy("purchase_month", "channel_group")
        .agg(
            F.sum("tickets").alias("tickets"),
            _estimate_distinct_buyers(col("sketch")).alias("buyers"),
        )
    )


def rolling_visitors(
    fact: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over rolling N-day windows by merging daily HLL sketches."""
    daily_sketches = (
        fact.filter(identifies_buyer() & isnotnull("checkin_date"))
        .groupBy("checkin_date")
        .agg(count("*").alias("checkins"), _buyer_sketch())
    )

    def limit_to_window(size: int, column: str) -> Column:
        return when(col("days_back") < size, col(column))

    return aggregate_trailing_days(
        daily_sketches,
        "checkin_date",
        max(window_sizes) - 1,
        F.sum(limit_to_window(1, "checkins")).alias("checkins"),
        *(
            _estimate_distinct_buyers(limit_to_window(size, "sketch")).alias(
                f"visitors_{size}d"
            )
            for size in window_sizes
        ),
    )


def identity_clusters(orders: DataFrame) -> DataFrame:
    """Map each account to a visitor ID using connected components over shared emails.

    Each account is linked only to the minimum account ID for each of its emails, so an email
    shared by a million accounts produces a million edges rather than one per pair.
    """
    account_emails = staged(
        orders.filter("customer_id != ''")
        .groupBy("customer_id", email_hash("customer_email").alias("address"))
        .agg(count("*").alias("orders"))
    )
    nonblank_emails = account_emails.filter(identifies_buyer("address"))
    email_stats = nonblank_emails.groupBy("address").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("accounts")
    )
    edges = join_many_to_one(
        nonblank_emails, email_stats.filter("accounts > 1"), ["address"], "inner"
    )
    visitor_ids = connected_components(edges, "customer_id", "anchor")

    accounts = (
        account_emails.groupBy("customer_id")
        .agg(F.sum("orders").alias("own_orders"))
        .join(visitor_ids.toDF("customer_id", "linked_to"), "customer_id", "left")
        .withColumn("visitor_id", coalesce("linked_to", "customer_id"))
    )
    cluster_stats = accounts.groupBy("visitor_id").agg(
        count("*").alias("accounts"), F.sum("own_orders").alias("orders")
    )
    accounts_with_stats = join_many_to_one(accounts, cluster_stats, ["visitor_id"])
    return accounts_with_stats.select("customer_id", "visitor_id", "accounts", "orders")
