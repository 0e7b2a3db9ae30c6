"""Pricing audits that check whether the charged price is reliable as the ticket price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from gatetally.functions.numbers import percent_of
from gatetally.functions.rules import first_match
from gatetally.operators.decoding import with_parsed_json
from gatetally.operators.dedup import latest_by
from gatetally.operators.joins import semi_join, union_by_name
from gatetally.session import staged

_LINE_ITEMS_SCHEMA = (
    "array<struct<ticketTypeId: string, name: string, amount: bigint, price: double,"
    " netPrice: double>>"
)

# Accuracy for percentile_approx: the rank error is at most the order count divided by this value.
_QUANTILE_ACCURACY = 2000


def _shop() -> Column:
    return coalesce("undershop_id", lit("DIRECT")).alias("shop")


def _distinct_prices(column: str) -> Column:
    return sort_array(collect_set(column))


def line_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item and compare each price with its net price."""
    items = with_parsed_json(
        orders, "items", "tickets_json", _LINE_ITEMS_SCHEMA
    ).select("transaction_id", _shop(), posexplode("items").alias("index", "item"))
    price = col("item.price")
    net_price = col("item.netPrice")
    return items.select(
        "transaction_id",
        (col("index") + 1).alias("line_no"),
        "shop",
        col("item.ticketTypeId").alias("ticket_type_id"),
        "item.name",
        "item.amount",
        price,
        net_price.alias("net_price"),
        (price - net_price).alias("price_diff"),
        when(
            (price - net_price).isNotNull(), percent_of(price - net_price, price)
        ).alias("diff_pct"),
        (~price.eqNullSafe(net_price)).alias("is_mismatch"),
    )


def classify_price_overrides(tickets: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return one row classifying list price overrides: none, shops only, or direct sales too."""
    match_flags = union_by_name(
        tickets.select(
            (coalesce("undershop_id", lit("")) == "").alias("is_direct"),
            col("real_price").eqNullSafe(col("regular_price")).alias("at_list_price"),
        ),
        line_items.select("is_mismatch"),
    )
    is_direct = col("is_direct")
    at_list_price = col("at_list_price")

    def build_match_metrics(prefix: str, condition: Column) -> list[Column]:
        ticket_count = count_if(condition)
        match_count = count_if(condition & at_list_price)
        return [
            ticket_count.alias(f"{prefix}_tickets"),
            match_count.alias(f"{prefix}_matches"),
            percent_of(match_count, ticket_count).alias(f"{prefix}_match_pct"),
        ]

    verdict_rules = [
        (bool_or(is_direct & ~at_list_price), "direct_too"),
        (bool_or(~at_list_price), "shops_only"),
    ]
    return match_flags.agg(
        *build_match_metrics("direct", is_direct),
        *build_match_metrics("shop", ~is_direct),
        first_match(verdict_rules, "none").alias("verdict"),
        count("is_mismatch").alias("line_items"),
        count_if("is_mismatch").alias("line_item_mismatches"),
    )


def price_variance(tickets: DataFrame) -> DataFrame:
    """Return per-shop prices for ticket types sold at multiple prices and in multiple shops."""
    shop_prices = tickets.groupBy("ticket_type_id", _shop()).agg(
        count("*").alias("tickets"),
        _distinct_prices("real_price").alias("real_prices"),
        _distinct_prices("regular_price").alias("regular_prices"),
    )
    # Wrap the join key in a struct to make the join null-safe.
    shop_prices = staged(shop_prices).withColumn("type", struct("ticket_type_id"))
    has_multiple_prices = F.min(array_min("real_prices")) < F.max(
        array_max("real_prices")
    )
    ticket_types = shop_prices.groupBy("type").agg(
        (has_multiple_prices & (count("*") > 1)).alias("varies")
    )
    return semi_join(shop_prices, ticket_types.filter("varies").select("type")).drop(
        "type"
    )


def shop_discounts(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each shop's average discount from list price, treating null prices as 0."""
    records = union_by_name(
        *(
            df.select(lit(level).alias("level"), _shop(), "real_price", "regular_price")
            for level, df in (("ticket", tickets), ("order", orders))
        )
    ).fillna(0.0)
    avg_list_price = avg("regular_price")
    return records.groupBy("level", "shop").agg(
        count("*").alias("records"),
        avg("real_price").alias("avg_real_price"),
        avg_list_price.alias("avg_regular_price"),
        percent_of(avg(expr("regular_price - real_price")), avg_list_price).alias(
            "diff_pct"
        ),
    )


def prices_by_name(offers: DataFrame) -> DataFrame:
    """Collect the distinct retail prices for each ticket type name across events."""
    event_offers = offers.filter("event_id IS NOT NULL")
    return (
        latest_by(event_offers, ["event_id", "ticket_type_id"], "line_no", "position")
        .groupBy("ticket_name")
        .agg(count("*").alias("offers"), _distinct_prices("base_price").alias("prices"))
        .withColumn("varies", size("prices") > 1)
    )


def order_value_distribution(orders: DataFrame) -> DataFrame:
    """Approximate paid order value percentiles per channel using mergeable per-task sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "real_price", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        orders.filter("real_price > 0")
        .groupBy("sales_channel_id")
        .agg(
            count("*").alias("orders"),
            F.min("real_price").alias("min_value"),
            F.max("real_price").alias("max_value"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
