"""Track first check-ins and detect stuck scanners from gate scans that may arrive out of order."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from gatetally.functions.dates import utc_date
from gatetally.operators.bursts import find_bursts
from gatetally.operators.days import Days, collect_distinct_dates
from gatetally.operators.joins import semi_join
from gatetally.plans.tickets import aggregate_checkins, with_checkin_details
from gatetally.session import cached
from gatetally.storage.table import IdempotencyKey
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import live
from gatetally.venue import DEFAULT_VENUE, Venue

BURST_GAP = timedelta(seconds=10)
BURST_LIMIT = 5

_TICKET_GATE_KEYS = ["ticket_id", "device_id"]
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def update_first_checkins(
    warehouse: Warehouse,
    scans_df: DataFrame,
    idempotency_key: IdempotencyKey,
    venue: Venue = DEFAULT_VENUE,
) -> None:
    """Merge scans into the check-in aggregates. `idempotency_key` prevents double counting."""

    def merge_aggregates(
        existing_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        grouped = existing_df.unionByName(new_df).groupBy(*key_columns)
        aggregated_df = grouped.agg(
            F.min("first_checkin_at").alias("first_checkin_at"),
            F.min("device_scan").alias("device_scan"),
            F.sum("total_scan_count").alias("total_scan_count"),
        )
        return with_checkin_details(aggregated_df, venue)

    warehouse.table(live.FIRST_CHECKINS).merge(
        aggregate_checkins(scans_df), merge_aggregates, idempotency_key
    )


def update_bursts(
    warehouse: Warehouse,
    scans_df: DataFrame,
    max_gap: timedelta = BURST_GAP,
    threshold: int = BURST_LIMIT,
) -> None:
    """Record bursts of more than `threshold` scans, at most `max_gap` apart, per ticket and gate.

    A batch can only affect scan sessions that share a ticket and gate with it and end no earlier
    than `max_gap` before its earliest scan. Each such session is either a stored burst with a known
    start or has at most `threshold` scans so far, which bounds the lookback into the scan history.

    Changing `max_gap` or `threshold` does not recompute bursts that are already stored.
    """
    state_table = warehouse.table(live.GATE_READS)
    bursts_table = warehouse.table(live.SCAN_BURSTS)
    approved_df = scans_df.filter("scan_type = 'checkin' AND scan_result = 'approved'")
    with cached(
        approved_df.select(state_table.spec.columns).dropna().distinct()
    ) as gate_reads_df:
        min_scan_time = _min_timestamp(gate_reads_df, "scan_time")
        if min_scan_time is None:
            return
        state_table.append_new(
            gate_reads_df,
            days=collect_distinct_dates(gate_reads_df, utc_date("scan_time")),
        )

        keys_df = gate_reads_df.select(_TICKET_GATE_KEYS)
        cutoff = min_scan_time - max_gap
        is_affected = col("burst_end") >= cutoff
        existing_df = semi_join(
            bursts_table.read(Days(cutoff.date())).filter(is_affected), keys_df
        )
        lookback_start = min(
            filter(
                None,
                [
                    cutoff - threshold * max_gap,
                    _min_timestamp(existing_df, "burst_start"),
                ],
            )
        )
        history_df = semi_join(state_table.read(Days(lookback_start.date())), keys_df)
        sessions_df = find_bursts(
            history_df, _TICKET_GATE_KEYS, "scan_time", max_gap
        ).withColumnRenamed("size", "scans")
        bursts_df = sessions_df.filter(is_affected & (col("scans") > threshold))
        bursts_table.swap(
            existing_df.select(*bursts_table.spec.key), bursts_df, Days(cutoff.date())
        )


def _min_timestamp(df: DataFrame, column: str) -> datetime | None:
    micros = df.agg(unix_micros(F.min(column))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
