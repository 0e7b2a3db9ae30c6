"""Audits of channel-to-private-shop relationships and missing channel configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    array_sort,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    flatten,
    least,
    lit,
    struct,
    substr,
)

from gatetally.functions.numbers import RATIO_DECIMALS, total
from gatetally.operators.dedup import top_n_by
from gatetally.operators.joins import join_many_to_one
from gatetally.sources.sheets import CHANNEL_ID_PREFIX

NULL_LABEL = "(none)"

# A shop whose mean price is below this is probably charging a reseller's net price.
LOW_PRICE_THRESHOLD = 43.0


def _fill_null_label(column: str) -> Column:
    return coalesce(column, lit(NULL_LABEL))


def unconfigured_channels(raw_tickets: DataFrame, partners: DataFrame) -> DataFrame:
    """Return channels with tickets but no partner row (active or inactive), with a sample ticket."""
    sample_ticket = F.min(struct("ticket_id", "real_price"))
    channels = (
        raw_tickets.filter("sales_channel_id IS NOT NULL")
        .groupBy("sales_channel_id")
        .agg(
            count("*").alias("ticket_count"),
            sample_ticket["ticket_id"].alias("sample_ticket_id"),
            sample_ticket["real_price"].alias("sample_price"),
        )
    )
    return channels.join(partners, "sales_channel_id", "left_anti")


def unresolved_channels(channel_registry: DataFrame) -> DataFrame:
    """Return registered channels that still need partner terms, newest first."""
    return (
        channel_registry.filter("NOT resolved")
        .select(
            "sales_channel_id",
            "first_seen_at",
            "ticket_count",
            "sample_ticket_id",
            "sample_price",
            "resolved",
        )
        .orderBy(desc("first_seen_at"), "sales_channel_id")
    )


def shop_matrix(tickets: DataFrame, sample_size: int = 5) -> DataFrame:
    """Count tickets by channel and shop, with subtotals and the `sample_size` lowest ticket prices."""
    group_keys = ["channel", "shop"]
    price_counts = tickets.groupBy(
        _fill_null_label("sales_channel_id").alias("channel"),
        _fill_null_label("undershop_id").alias("shop"),
        "real_price",
    ).count()
    ticket_counts = price_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("tickets")
    )
    repeated_prices = array_repeat(
        "real_price", least("count", lit(sample_size)).cast("int")
    )
    sorted_prices = array_sort(array_compact(flatten(collect_list(repeated_prices))))
    sample_prices = (
        top_n_by(price_counts, group_keys, [asc_nulls_last("real_price")], sample_size)
        .groupBy(*group_keys)
        .agg(F.slice(sorted_prices, 1, sample_size).alias("sample_prices"))
    )
    matrix = ticket_counts.join(sample_prices, group_keys)
    for key in group_keys:
        subtotals = ticket_counts.groupBy(key).agg(
            F.sum("tickets").alias(f"{key}_tickets")
        )
        matrix = join_many_to_one(matrix, subtotals, [key])
    return matrix.select(
        *group_keys,
        "tickets",
        "channel_tickets",
        "shop_tickets",
        col("channel").isin(NULL_LABEL, "").alias("channel_missing"),
        "sample_prices",
    ).orderBy(desc("channel_tickets"), desc("tickets"), *group_keys)


def low_price_shops(
    tickets: DataFrame,
    channel_ids: tuple[str, ...],
    threshold: float = LOW_PRICE_THRESHOLD,
) -> DataFrame:
    """Compute the average price per shop in the given channels and flag those below `threshold`."""
    avg_price = avg("real_price")
    is_low_price = coalesce(F.round(avg_price, RATIO_DECIMALS) < threshold, lit(False))
    return (
        tickets.filter(col("sales_channel_id").isin(*channel_ids))
        .groupBy("sales_channel_id", _fill_null_label("undershop_id").alias("shop"))
        .agg(
            count("*").alias("tickets"),
            avg_price.alias("avg_real_price"),
            is_low_price.alias("is_low_price"),
        )
    )


def id_usage(tickets: DataFrame) -> DataFrame:
    """Count the tickets that reference each channel ID and shop ID."""
    ids = create_map(lit("channel"), "sales_channel_id", lit("shop"), "undershop_id")
    return (
        tickets.select(explode(ids).alias("used_as", "id"))
        .filter("id IS NOT NULL")
        .groupBy("used_as", "id")
        .agg(count("*").alias("tickets"))
    )


def sheet_id_usage(rates: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count the tickets that reference each price sheet channel ID, with or without its prefix."""
    group_keys = ["line_no", "partner_name", "sales_channel_id"]
    unprefixed_id = substr("sales_channel_id", lit(len(CHANNEL_ID_PREFIX) + 1))
    id_variants = create_map(
        lit("as"), "sales_channel_id", lit("bare_as"), unprefixed_id
    )
    candidate_ids = rates.filter("sales_channel_id IS NOT NULL").select(
        *group_keys, explode(id_variants).alias("spelling", "id")
    )
    match_type = concat_ws("_", "spelling", "used_as")
    columns = ("as_channel", "as_shop", "bare_as_channel", "bare_as_shop")
    return (
        candidate_ids.join(id_usage(tickets), "id", "left")
        .groupBy(*group_keys)
        .agg(
            *(total("tickets", match_type == name).alias(name) for name in columns),
            (total("tickets") > 0).alias("found"),
        )
    )


def example_tickets(tickets: DataFrame) -> DataFrame:
    """Return each channel's ticket count and the ticket with the lowest ID."""
    sample_ticket = struct(
        "ticket_id", "undershop_id", "origin", "ticket_name", "real_price"
    )
    return (
        tickets.groupBy(_fill_null_label("sales_channel_id").alias("channel"))
        .agg(count("*").alias("tickets"), F.min(sample_ticket).alias("example"))
        .select("channel", "tickets", "example.*")
    )
