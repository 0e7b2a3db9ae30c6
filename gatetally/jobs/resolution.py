"""Resolve unknown sales channels by adding their partner terms and repricing their tickets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatetally.functions.numbers import sum_columns
from gatetally.jobs import reference, transforms
from gatetally.jobs.reporting import warn_with_ids
from gatetally.operators.joins import semi_join, union_by_name
from gatetally.sources import sheets
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics, raw
from gatetally.tables.reference import PARTNERS, UNKNOWN_CHANNELS

_CHANNEL_KEY = "sales_channel_id"
_METRIC_COLUMNS = ("tickets_sold", "gross_revenue", "net_revenue_before", "net_revenue")


def resolve_channels(
    warehouse: Warehouse, file_lines: DataFrame, seen_at: datetime
) -> DataFrame:
    """Add the listed partners for unknown channels. Returns each channel's status and revenue impact.

    Existing partners are left unchanged. Channels are marked as resolved last, so a resolved
    channel has always been repriced.
    """
    reference.record_unknown_channels(warehouse, warehouse.read(raw.TICKETS), seen_at)
    transforms.refresh_daily_marts(warehouse)
    revenue_before = warehouse.read(analytics.REVENUE)

    channel_ids = warehouse.read(UNKNOWN_CHANNELS).select(_CHANNEL_KEY)
    warehouse.table(PARTNERS).append_new(
        semi_join(sheets.partner_list(file_lines), channel_ids)
    )
    transforms.refresh_daily_marts(warehouse)
    reference.mark_channels_resolved(warehouse)

    channels = warehouse.read(UNKNOWN_CHANNELS).select(
        _CHANNEL_KEY, "resolved", "resolved_at"
    )
    warn_with_ids(
        warehouse,
        channels.filter("NOT resolved"),
        _CHANNEL_KEY,
        "channels still have no terms",
    )
    partners = warehouse.read(PARTNERS).select(
        _CHANNEL_KEY, "partner_name", "partner_type"
    )
    net_before = revenue_before.select(
        _CHANNEL_KEY, col("net_revenue").alias("net_revenue_before")
    )
    combined = union_by_name(net_before, warehouse.read(analytics.REVENUE))
    impact = combined.groupBy(_CHANNEL_KEY).agg(*sum_columns(*_METRIC_COLUMNS))
    return (
        channels.join(partners, _CHANNEL_KEY, "left")
        .join(impact, _CHANNEL_KEY, "left")
        .fillna(0, _METRIC_COLUMNS)
    )
