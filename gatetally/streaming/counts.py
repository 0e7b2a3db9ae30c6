"""Live metrics computed directly from the change feed: daily sales and check-ins, hourly deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    when,
    window,
)

from gatetally.functions.dates import local_date
from gatetally.functions.numbers import sum_columns
from gatetally.operators.days import collect_distinct_dates
from gatetally.operators.decoding import with_parsed_json
from gatetally.session import cached
from gatetally.storage.table import IdempotencyKey
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import live
from gatetally.venue import DEFAULT_VENUE, Venue

_OUTCOMES = ("processed", "ignored", "rejected", "failed")
_PAYLOAD_SCHEMA = (
    "struct<createdAt: timestamp, time: timestamp, type: string, scanResult: string,"
    " ticketId: string>"
)


def update_delivery_rates(
    warehouse: Warehouse, deliveries_df: DataFrame, idempotency_key: IdempotencyKey
) -> None:
    """Add a batch to the hourly counts, however late. `idempotency_key` prevents double counting."""

    def sum_counts(
        existing_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(*key_columns)
            .agg(*sum_columns(*_OUTCOMES))
        )

    hourly_df = deliveries_df.groupBy(
        window("received_at", "1 hour")["start"].alias("hour_start")
    ).agg(*(count_if(col("outcome") == name).alias(name) for name in _OUTCOMES))
    warehouse.table(live.DELIVERY_RATES).merge(hourly_df, sum_counts, idempotency_key)


def distinct_metric_ids(
    deliveries_df: DataFrame, venue: Venue = DEFAULT_VENUE
) -> DataFrame:
    """Return the distinct IDs that count toward each metric (`figure`) per `report_date`."""
    events_df = deliveries_df.filter(
        "message_type IN ('ticket.created', 'scan.created') AND record_id != ''"
    )
    is_sale = col("message_type") == "ticket.created"
    is_checkin = ~is_sale & expr("doc.type = 'checkin' AND doc.scanResult = 'approved'")
    event_time = when(is_sale, col("doc.createdAt")).otherwise(col("doc.time"))
    ids_by_metric = create_map(
        lit("tickets_sold"),
        when(is_sale, col("record_id")),
        lit("checkin_scans"),
        when(is_checkin, col("record_id")),
        lit("tickets_scanned"),
        when(is_checkin, col("doc.ticketId")),
    )
    report_date = local_date(coalesce(event_time, "received_at"), venue.time_zone)
    return (
        with_parsed_json(events_df, "doc", "payload", _PAYLOAD_SCHEMA)
        .select(
            report_date.alias("report_date"),
            explode(ids_by_metric).alias("figure", "id"),
        )
        .filter("id != ''")
        .distinct()
    )


def update_daily_counts(
    warehouse: Warehouse, deliveries_df: DataFrame, venue: Venue = DEFAULT_VENUE
) -> None:
    """Store a batch's new IDs and recompute the daily counts, reading only the affected dates."""
    state_table = warehouse.table(live.COUNTED_IDS)
    counts_table = warehouse.table(live.DAILY_COUNTS)
    with cached(distinct_metric_ids(deliveries_df, venue)) as ids_df:
        days = collect_distinct_dates(ids_df, "report_date")
        state_table.append_new(ids_df, days=days)
    metric_exprs = (
        count_if(col("figure") == name).alias(name)
        for name in counts_table.spec.columns[1:]
    )
    counts_table.merge(state_table.read(days).groupBy("report_date").agg(*metric_exprs))
