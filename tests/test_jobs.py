"""Tests for batch job outputs, failure handling and idempotency.

All hand-written documents and customers are synthetic test data.
"""

import json
import logging
from pathlib import Path

import pytest

from gatetally.defaults import AS_OF, LOAD_AT
from gatetally.jobs import backfill, digests, queries, reference, transforms
from gatetally.jobs.web import load_web_reports, search_days, web_days
from gatetally.operators.days import ALL_DAYS, Days
from gatetally.plans.model import Model, open_model
from gatetally.quality.channels import unresolved_channels
from gatetally.reports.queries import revenue_overview
from gatetally.statements import build_statement
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics, landed, raw, web
from gatetally.tables.reference import EVENT_DATES, PARTNERS, SHOWS, UNKNOWN_CHANNELS
from tests.builders import (
    utc_timestamp,
    write_input_tables,
    make_line_rows,
    parse_date,
    page,
    make_report_row,
    make_scan,
    table,
    make_ticket,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql


def list_warehouse_files(warehouse: Warehouse) -> list[Path]:
    return sorted(Path(warehouse.path()).rglob("*"))


def test_setup_registers_tables_and_views_and_is_idempotent(spark, warehouse, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "inputs", {raw.TICKETS: [make_ticket("t")]}
    )
    inventory = queries.warehouse_setup(spark, data_dir, warehouse.path())
    assert to_sorted_tuples(
        inventory.filter("row_count > 0"), "layer", "name", "partitioned_by"
    ) == [("raw", "raw_tickets", "partition_date")]
    assert spark.sql("SELECT ticket_id FROM raw_tickets").first()[0] == "t"
    for name in ("ticket_fact", "daily_combined_summary"):
        assert all(column.comment for column in spark.sql(f"DESCRIBE {name}").collect())

    files_before = list_warehouse_files(warehouse)
    queries.warehouse_setup(spark, data_dir, warehouse.path())
    assert list_warehouse_files(warehouse) == files_before


def test_published_raw_layer_matches_input(spark, warehouse, tiny_dir):
    partitions = queries.raw_layer_publish(spark, tiny_dir, warehouse.path())
    assert_same_rows(partitions, run_sql(tiny_dir, build_statement("raw_partitions")))
    for spec in raw.FEED_TABLES:
        assert_same_rows(warehouse.read(spec), run_sql(tiny_dir, f"FROM {spec.name}"))


def test_history_backfill_loads_weekly_batches_and_is_idempotent(spark, warehouse):
    times = [
        "08-15T11:59:59.999",
        "08-15T12:00:00.000",
        "08-22T12:00:00.000",
        "09-15T12:00:00.000",
    ]
    documents = [{"_id": "t", "createdAt": f"2026-{time}Z"} for time in times]
    pages_df = table(
        spark,
        landed.PAGES,
        page(1, "tickets", [*documents, {"_id": "undated"}], "2026-09-15"),
        page(2, "scans", [{"_id": "undated"}], "2026-09-15"),
    )
    totals = {"tickets": 2, "transactions": 0, "scans": 1}
    assert (
        backfill.backfill_history(warehouse, pages_df, LOAD_AT, months=1, dry_run=True)
        == totals
    )
    assert list_warehouse_files(warehouse) == []

    for _ in range(2):
        assert (
            backfill.backfill_history(warehouse, pages_df, LOAD_AT, months=1) == totals
        )
    batches = to_sorted_tuples(warehouse.read(raw.TICKETS), "ingestion_batch_id")
    assert batches == [("backfill-2026-08-15",), ("backfill-2026-08-22",)]
    batch_file, _ = Path(warehouse.path("exports")).rglob("batch=backfill-scans/*.json")
    assert set(raw.SCANS.columns) <= set(json.loads(batch_file.read_text()))


def test_last_fetched_version_in_backfill_run_is_current(spark, warehouse):
    statuses = ["m", "a", "z", "last"]
    documents = [
        {"_id": "x", "createdAt": "2026-09-01T00:00:00.000Z", "status": s}
        for s in statuses
    ]
    pages = page(1, "tickets", documents, "2026-09-15"), page(
        2, "transactions", documents, "2026-09-15"
    )
    backfill.backfill_history(warehouse, table(spark, landed.PAGES, *pages), LOAD_AT)
    model = Model(warehouse)
    assert (
        to_sorted_tuples(model.tickets, "status")
        == to_sorted_tuples(model.orders, "status")
        == [("last",)]
    )
    assert model.tickets.columns == raw.TICKETS.columns


def test_scan_backfill_is_insert_only_and_deduplicates(spark, warehouse):
    warehouse.table(raw.SCANS).replace(
        table(spark, raw.SCANS, make_scan("known", "stored", None))
    )
    documents = [
        {"_id": "known"},
        {"_id": "new", "ticketId": "first"},
        {"_id": "new", "ticketId": "x"},
    ]
    pages_df = table(spark, landed.PAGES, page(1, "scans", documents, "2026-09-02"))
    assert to_sorted_tuples(
        backfill.backfill_scans(warehouse, pages_df), "scan_id"
    ) == [("new",)]
    assert backfill.backfill_scans(warehouse, pages_df).isEmpty()
    stored_rows = to_sorted_tuples(warehouse.read(raw.SCANS), "scan_id", "ticket_id")
    assert stored_rows == [("known", "stored"), ("new", "first")]


def test_web_load_overwrites_only_pulled_dates_within_range(spark, warehouse):
    def make_pull_df(pull_day: str, start_day: int, end_day: int, *report_days: int):
        pull_args = f"2026-01-{pull_day}", (
            f"2026-01-0{start_day}",
            f"2026-01-0{end_day}",
        )
        rows = (
            make_report_row(
                int(pull_day + str(day)),
                "pages",
                [f"2026010{day}"],
                [pull_day],
                *pull_args,
            )
            for day in report_days
        )
        return table(spark, landed.REPORT_ROWS, *rows)

    def read_page_views() -> list[tuple]:
        pages_df = warehouse.read(web.REPORT_TABLES[web.PAGES])
        return to_sorted_tuples(pages_df.selectExpr("day(report_date)", "page_views"))

    load_web_reports(warehouse, make_pull_df("10", 1, 4, 1, 2, 3, 4), ALL_DAYS)
    for _ in range(2):
        load_web_reports(
            warehouse,
            make_pull_df("11", 2, 4, 2, 4),
            Days(last=parse_date("2026-01-03")),
        )
    assert read_page_views() == [(1, 10), (2, 11), (4, 10)]
    for _ in range(2):
        load_web_reports(warehouse, make_pull_df("12", 1, 4, 1), ALL_DAYS, clear=False)
    assert read_page_views() == [(1, 10), (1, 12), (2, 11), (4, 10)]


def test_scheduled_load_date_ranges():
    today = parse_date("2026-09-10")
    assert web_days(today) == (parse_date("2026-09-09"), parse_date("2026-09-09"))
    assert web_days(today, days=7) == (
        parse_date("2026-09-03"),
        parse_date("2026-09-09"),
    )
    assert search_days(today) == (parse_date("2026-09-06"), parse_date("2026-09-06"))
    assert search_days(today, days=2) == (
        parse_date("2026-09-05"),
        parse_date("2026-09-07"),
    )
    assert search_days(today, parse_date("2026-01-01"), today, days=2) == (
        parse_date("2026-01-01"),
        today,
    )
    with pytest.raises(ValueError):
        web_days(today, start=today)


def test_legacy_ticket_migration_is_idempotent(spark, warehouse, tmp_path):
    purchases = [{"row_id": row_id, "audit_action": "purchased"} for row_id in (1, 2)]
    data_dir = write_input_tables(
        tmp_path / "in",
        {landed.LEGACY_AUDIT: purchases, raw.TICKETS: [make_ticket("t")]},
    )
    queries.legacy_ticket_migration(spark, data_dir, warehouse.path())
    queries.ticket_fact(spark, data_dir, warehouse.path())
    queries.legacy_ticket_migration(spark, data_dir, warehouse.path())
    stored_rows = to_sorted_tuples(
        warehouse.read(analytics.FACT), "ticket_id", "origin"
    )
    assert stored_rows == [("t", None), (None, "legacy"), (None, "legacy")]


def test_report_raises_when_mart_is_missing(spark, warehouse):
    warehouse.table(analytics.FACT).create()
    with pytest.raises(LookupError, match="daily_revenue_summary"):
        revenue_overview(spark, warehouse.path())


def test_fact_merge_upserts_across_partitions_and_rerun_is_noop(spark, warehouse):
    def make_fact_df(**purchase_days: int):
        rows = (
            {"ticket_id": t, "purchase_date": parse_date(f"2026-08-0{d}")}
            for t, d in purchase_days.items()
        )
        return table(spark, analytics.FACT, *rows)

    transforms.merge_fact(warehouse, make_fact_df(purged=1, same=2, moved=3))
    for _ in range(2):
        transforms.merge_fact(warehouse, make_fact_df(same=2, moved=4, new=2))
    fact_table = warehouse.table(analytics.FACT)
    assert_same_rows(fact_table.read(), make_fact_df(purged=1, same=2, moved=4, new=2))
    assert fact_table.version == 2
    assert [Path(directory).name for directory in fact_table.superseded()] == [
        "purchase_date=2026-08-03"
    ]


def test_unknown_channel_is_recorded_once_and_resolved_by_partner_reload(
    spark, warehouse
):
    warehouse.table(PARTNERS).replace(
        table(spark, PARTNERS, {"sales_channel_id": "inactive"})
    )
    channels = ["a", "inactive", None, "a", ""]
    ticket_rows = [
        make_ticket(str(n), sales_channel_id=channel)
        for n, channel in enumerate(channels)
    ]
    tickets = table(spark, raw.TICKETS, *ticket_rows)
    assert "'a'" in reference.record_unknown_channels(
        warehouse, tickets.limit(3), utc_timestamp("2026-08-01")
    )
    assert "''" in reference.record_unknown_channels(
        warehouse, tickets, utc_timestamp("2026-08-02")
    )
    assert (
        reference.record_unknown_channels(
            warehouse, tickets, utc_timestamp("2026-08-03")
        )
        is None
    )

    def read_unresolved_channels() -> list[tuple]:
        rows = unresolved_channels(warehouse.read(UNKNOWN_CHANNELS)).collect()
        return [(row.sales_channel_id, row.ticket_count) for row in rows]

    assert read_unresolved_channels() == [("", 1), ("a", 1)]
    partner_lines = make_line_rows("partner_list.json", '[{"sales_channel_id": "a"}]')
    reference.reload_partners(
        warehouse, table(spark, landed.FILE_LINES, *partner_lines)
    )
    assert read_unresolved_channels() == [("", 1)]
    assert to_sorted_tuples(warehouse.read(PARTNERS), "sales_channel_id") == [("a",)]


@pytest.mark.parametrize(
    ("write", "ordered_by"),
    [
        (digests.write_email_payload, "net_revenue"),
        (digests.write_chat_payload, "gross_revenue"),
    ],
)
def test_payload_sorts_both_breakdowns_by_revenue_descending(
    spark, warehouse, medium_dir, write, ordered_by
):
    result = write(warehouse, open_model(spark, medium_dir), AS_OF)
    payload = json.loads(Path(result.path).read_text())
    sql = f"FROM ({build_statement('digest_breakdowns')}) ORDER BY {ordered_by} DESC, label"
    expected = run_sql(medium_dir, sql).to_pylist()
    for breakdown in ("event", "channel"):
        labels = [row["label"] for row in expected if row["breakdown"] == breakdown]
        assert len(labels) > 1
        assert [entry["label"] for entry in payload[f"{breakdown}s"]] == labels


def test_day_without_activity_writes_payload_and_logs_warning(
    spark, warehouse, tiny_dir, caplog
):
    model = open_model(spark, tiny_dir)
    with caplog.at_level(logging.WARNING):
        result = digests.write_email_payload(warehouse, model, parse_date("2020-01-01"))
    payload = json.loads(Path(result.path).read_text())
    assert (payload["net_revenue"], payload["prev_net_revenue"], payload["events"]) == (
        0,
        None,
        [],
    )
    assert "neither sales nor check-ins" in caplog.text
