"""Ticket sales and net revenue reports by channel, partner and shop."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    map_from_entries,
    rank,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from gatetally.functions.dates import month_start
from gatetally.functions.numbers import MONEY_DECIMALS, percent_of, total
from gatetally.operators.days import Days, sum_by_day
from gatetally.operators.dedup import top_n_by
from gatetally.plans.marts import is_paid
from gatetally.plans.tickets import with_pricing
from gatetally.venue import DEFAULT_VENUE, Venue

# Net price differences within this tolerance are treated as floating-point error.
_PRICE_TOLERANCE = 1e-6

_CHARTED_SELLER_KINDS = ("direct", "ota", "hotel", "group")


def _revenue_aggregates() -> list[Column]:
    return [
        F.sum("gross_price").alias("gross_revenue"),
        F.sum("net_price").alias("net_revenue"),
    ]


def _commission() -> Column:
    return F.sum(col("gross_price") - col("net_price"))


def _net_revenue_desc() -> Column:
    return F.round("net_revenue", MONEY_DECIMALS).desc()


def revenue_by_channel(fact: DataFrame, days: Days) -> DataFrame:
    """Aggregate paid ticket revenue and commission per channel, highest net revenue first."""
    return (
        fact.filter(is_paid() & days.hold("purchase_date"))
        .groupBy("partner_name", "partner_type", "sales_channel_id")
        .agg(
            F.count("*").alias("tickets_sold"),
            count_distinct("transaction_id").alias("orders"),
            *_revenue_aggregates(),
            _commission().alias("commission_paid"),
        )
        .withColumns(
            {
                "net_revenue_per_ticket": try_divide("net_revenue", "tickets_sold"),
                "net_retention_rate": try_divide("net_revenue", "gross_revenue"),
            }
        )
        .orderBy(desc("net_revenue"))
    )


def partner_scorecard(fact: DataFrame) -> DataFrame:
    """Return each partner's sales volume, commission and net revenue rank.

    The unpartitioned windows cover only one row per configured partner.
    """
    partner_totals = (
        fact.filter(is_paid())
        .groupBy("partner_name", "partner_type")
        .agg(
            F.count("*").alias("tickets_sold"),
            *_revenue_aggregates(),
            _commission().alias("commission_amount"),
        )
    )
    total_net_revenue = F.sum("net_revenue").over(Window.partitionBy())
    return partner_totals.withColumns(
        {
            "net_per_ticket": try_divide("net_revenue", "tickets_sold"),
            "effective_commission_rate": try_divide(
                "commission_amount", "gross_revenue"
            ),
            "pct_of_net": percent_of(col("net_revenue"), total_net_revenue),
            "net_rank": rank().over(Window.orderBy(_net_revenue_desc())),
        }
    )


def top_shops(tickets: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` private shops by net revenue per month, from the wide fact table.

    The monthly total is a subtotal row with a null shop that sorts first. This lets each task
    apply the top-N limit locally before the rows are shuffled by month.
    """
    month_col = "purchase_month"
    shop_col = "undershop_id"
    monthly_sales = (
        tickets.filter(is_paid() & isnotnull("purchase_date") & (col(shop_col) != ""))
        .withColumn(month_col, month_start("purchase_date"))
        .groupingSets([[month_col, shop_col], [month_col]], month_col, shop_col)
        .agg(F.count("*").alias("tickets_sold"), *_revenue_aggregates())
    )
    order_by = [isnotnull(shop_col), _net_revenue_desc(), col(shop_col)]
    month_window = Window.partitionBy(month_col).orderBy(*order_by)
    month_total = first("net_revenue").over(month_window)
    ranked = top_n_by(monthly_sales, [month_col], order_by, count + 1).select(
        month_col,
        shop_col,
        (row_number().over(month_window) - 1).alias("net_rank"),
        "tickets_sold",
        "gross_revenue",
        "net_revenue",
        percent_of(col("net_revenue"), month_total).alias("pct_of_month"),
    )
    return ranked.filter(col("net_rank") > 0)


def revenue_overview(sales: DataFrame, days: Days) -> DataFrame:
    """Return gross and net revenue for every day in the range, with net split by partner type."""
    partner_type = col("partner_type")
    net_revenue = col("net_revenue")
    metrics = sales.select(
        "report_date",
        "tickets_sold",
        "gross_revenue",
        "net_revenue",
        "commission_amount",
        *(
            when(partner_type == name, net_revenue).alias(f"net_{name}")
            for name in _CHARTED_SELLER_KINDS
        ),
        when(partner_type.isin(*_CHARTED_SELLER_KINDS), None)
        .otherwise(net_revenue)
        .alias("net_other"),
    )
    return sum_by_day(metrics, "report_date", days)


def channel_trend(fact: DataFrame, days: Days) -> DataFrame:
    """Return zero-filled daily ticket and comp counts per partner type with sales in the range."""
    counts = struct(
        F.count("*").alias("tickets"), count_if("is_complimentary").alias("comps")
    )
    # Each partner type's map is bounded: it has at most one entry per day in the range.
    counts_by_partner_type = (
        fact.filter(days.hold("purchase_date"))
        .groupBy("partner_type", "purchase_date")
        .agg(counts.alias("sold"))
        .groupBy("partner_type")
        .agg(
            map_from_entries(collect_list(struct("purchase_date", "sold"))).alias(
                "by_day"
            )
        )
    )
    date_spine = explode(sequence(*days.bounds())).alias("report_date")
    daily_counts = try_element_at("by_day", "report_date")
    return counts_by_partner_type.select("*", date_spine).select(
        "report_date",
        "partner_type",
        zeroifnull(daily_counts["tickets"]).alias("tickets_sold"),
        zeroifnull(daily_counts["comps"]).alias("comp_tickets"),
        try_divide(daily_counts["comps"], daily_counts["tickets"]).alias("comp_share"),
    )


def rate_restatement(
    tickets: DataFrame,
    ticket_types: DataFrame,
    old_partners: DataFrame,
    new_partners: DataFrame,
    venue: Venue = DEFAULT_VENUE,
) -> DataFrame:
    """Reprice current tickets at new partner rates and sum the net revenue change per channel."""
    old_pricing = with_pricing(tickets, ticket_types, old_partners, venue).select(
        *tickets.columns, col("net_price").alias("old_net_price")
    )
    price_delta = col("net_price") - col("old_net_price")
    is_changed = F.abs(price_delta) > _PRICE_TOLERANCE
    return (
        with_pricing(old_pricing, ticket_types, new_partners, venue)
        .groupBy("sales_channel_id")
        .agg(
            F.count("*").alias("tickets"),
            total("old_net_price").alias("old_net_revenue"),
            total("net_price").alias("new_net_revenue"),
            count_if(is_changed).alias("changed_tickets"),
            total(price_delta, is_changed).alias("net_change"),
        )
    )
