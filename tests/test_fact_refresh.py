"""Tests for incremental refresh of the fact table. All tickets and orders are synthetic."""

from pathlib import Path

import pytest

from gatetally.jobs import transforms
from gatetally.jobs.fact_basis import FACT_SOURCES, Basis
from gatetally.jobs.transforms import refresh_fact
from gatetally.plans.model import Model
from gatetally.tables import analytics, raw, reference
from gatetally.venue import DEFAULT_VENUE, Venue
from tests.builders import (
    Stopped,
    make_df,
    parse_date,
    make_order,
    make_scan,
    crash_before_commit,
    table,
    make_ticket,
    to_sorted_tuples,
)

EXISTING_ROWS = {
    raw.TICKETS: [
        make_ticket("untouched", transaction_id="kept", real_price=1.0),
        make_ticket("moved", transaction_id="refunded"),
        make_ticket("paid back", transaction_id="refunded"),
        make_ticket("orphaned", transaction_id="deleted"),
        make_ticket("repriced", ticket_type_id="adult", transaction_id="kept"),
        make_ticket("resold", sales_channel_id="agent", real_price=10.0),
        make_ticket("renamed", root_event_id="show"),
        make_ticket("dated", event_id="evening"),
        make_ticket("loses scan"),
        make_ticket("gains scan"),
        make_ticket("read twice"),
    ],
    raw.ORDERS: [
        make_order(order_id, payment_status="RECEIVED")
        for order_id in ("kept", "refunded", "deleted")
    ],
    raw.SCANS: [
        make_scan(f"of {ticket_id}", ticket_id, "2026-08-03 15:00")
        for ticket_id in ("untouched", "repriced", "loses scan", "read twice")
    ],
}

UPSERTED_ROWS = {
    raw.TICKETS: [make_ticket("moved", transaction_id="kept"), make_ticket("new")],
    raw.ORDERS: [make_order("refunded", payment_status="REFUND")],
    raw.SCANS: [make_scan("of loses scan", "gains scan", "2026-08-04 15:00")],
    reference.TICKET_TYPES: [
        {"ticket_type_id": "adult", "base_price": 30.0, "is_active": True}
    ],
    reference.PARTNERS: [
        {"sales_channel_id": "agent", "partner_name": "A", "is_active": True}
    ],
    reference.SHOWS: [{"event_id": "show", "event_name": "The Show"}],
    reference.EVENT_DATES: [
        {"event_id": "evening", "event_date": parse_date("2026-08-09")}
    ],
}


@pytest.fixture
def built(spark, warehouse):
    for spec in FACT_SOURCES:
        if spec in EXISTING_ROWS:
            warehouse.table(spec).append(table(spark, spec, *EXISTING_ROWS[spec]))
        warehouse.table(spec).create()
    refresh_fact(warehouse)
    return warehouse


def assert_matches_full_refresh(warehouse, venue: Venue = DEFAULT_VENUE) -> None:
    stored_df = warehouse.table(analytics.FACT).read_with_bookkeeping()
    assert to_sorted_tuples(stored_df) == to_sorted_tuples(
        Model(warehouse, venue).wide_fact
    )


def test_source_changes_recompute_only_affected_tickets(spark, built):
    for spec, rows in UPSERTED_ROWS.items():
        built.table(spec).merge(table(spark, spec, *rows))
    built.table(raw.ORDERS).delete(make_df(spark, transaction_id=["deleted"]))
    built.table(raw.SCANS).append(table(spark, raw.SCANS, EXISTING_ROWS[raw.SCANS][-1]))
    built.table(raw.SCANS).compact(most_folders=1)

    previous_basis = Basis.of_fact(built, DEFAULT_VENUE)
    current_basis = Basis.current(built, DEFAULT_VENUE)
    recomputed_df = current_basis.model(
        current_basis.tickets_changed_since(previous_basis)
    ).fact
    expected = {"new", *(row["ticket_id"] for row in EXISTING_ROWS[raw.TICKETS])} - {
        "untouched"
    }
    assert to_sorted_tuples(recomputed_df, "ticket_id") == [
        (ticket_id,) for ticket_id in sorted(expected)
    ]
    refresh_fact(built)
    assert_matches_full_refresh(built)
    assert Basis.of_fact(built, DEFAULT_VENUE).is_current()


def test_config_change_or_crash_forces_full_refresh(built):
    tokyo = Venue(time_zone="Asia/Tokyo")
    refresh_fact(built, tokyo)
    assert_matches_full_refresh(built, tokyo)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        crash_before_commit(patch, analytics.FACT)
        refresh_fact(built)
    assert Basis.of_fact(built, tokyo) is Basis.of_fact(built, DEFAULT_VENUE) is None


def test_full_fact_merge_excludes_unchanged_rows_from_join(
    spark, warehouse, monkeypatch
):
    def make_fact(num_tickets: int, price_expr: str):
        return spark.range(num_tickets).selectExpr(
            "string(id) AS ticket_id", f"{price_expr} AS net_price"
        )

    original_changed_rows = transforms.changed_rows
    compared_ids = []

    def spy_changed_rows(stored, new, key):
        compared_ids.extend(to_sorted_tuples(new, "ticket_id"))
        return original_changed_rows(stored, new, key)

    transforms.merge_fact(warehouse, make_fact(500, "1D"))
    monkeypatch.setattr(transforms, "changed_rows", spy_changed_rows)
    transforms.merge_fact(
        warehouse, updated_df := make_fact(501, "if(id = 7, NULL, 1D)")
    )
    assert compared_ids == [("500",), ("7",)]
    assert to_sorted_tuples(
        warehouse.read(analytics.FACT), *updated_df.columns
    ) == to_sorted_tuples(updated_df)


@pytest.mark.parametrize("files", [1, 2])
def test_changed_between_returns_none_after_retention_deletes_files(
    spark, warehouse, files
):
    shows = warehouse.table(reference.SHOWS)
    shows.append(
        spark.range(2, numPartitions=files).selectExpr("string(id) AS event_id")
    )
    before_delete = shows.mark()
    shows.delete(make_df(spark, event_id=["0"]))
    assert to_sorted_tuples(
        shows.changed_between(before_delete, shows.mark(), "event_id")
    ) == [("0",)]
    for stale_path in map(Path, shows.superseded()):
        for file in (
            stale_path.glob("*.parquet") if stale_path.is_dir() else [stale_path]
        ):
            file.unlink()
    assert shows.changed_between(before_delete, shows.mark(), "event_id") is None
