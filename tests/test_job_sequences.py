"""Tests for sequential job runs on one warehouse, with new input arriving between runs.

All documents, customers and email addresses are synthetic.
"""

import logging
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatetally.jobs import queries as jobs
from gatetally.jobs import reference
from gatetally.sources import pages
from gatetally.statements import build_statement
from gatetally.streaming import queries as streams
from gatetally.tables import analytics, landed, raw, web
from gatetally.tables.reference import PARTNERS
from tests.builders import (
    utc_timestamp,
    write_input_tables,
    append_input_file,
    make_line_rows,
    parse_date,
    page,
    make_report_row,
    table,
    make_ticket,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql

PURCHASED_AT = "2026-08-31T15:00:00.000Z"
ERASED_EMAIL = "gone@example.com"


def find_files_containing(text: str, root: str) -> set[Path]:
    def read_content(file: Path) -> str:
        if file.suffix == ".parquet":
            return str(pq.ParquetFile(file).read().to_pylist())
        return file.read_text(errors="replace")

    return {
        file
        for file in Path(root).rglob("*")
        if file.is_file() and text in read_content(file)
    }


def test_nightly_run_is_incremental_and_late_data_does_not_overwrite_newer_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_pages_report_row(row_id: int, day: str, pulled_at: str) -> dict:
        return make_report_row(
            row_id, "pages", [day.replace("-", "")], [], pulled_at, (day, day)
        )

    tables = {
        landed.PAGES: [
            page(1, "tickets", [{"_id": "a", "status": "newer"}], "2026-09-03")
        ],
        landed.REPORT_ROWS: [
            make_pages_report_row(1, "2026-07-01", "2026-09-03"),
            make_pages_report_row(2, "2026-08-01", "2026-09-03"),
        ],
    }
    input_dir = Path(write_input_tables(tmp_path / "inputs", tables))
    jobs.nightly_run(spark, str(input_dir), warehouse.path())
    unchanged_specs = (*raw.FEED_TABLES, *web.TABLES, analytics.FACT, analytics.REVENUE)
    versions = [warehouse.table(spec).version for spec in unchanged_specs]
    with monkeypatch.context() as patch:
        patch.delattr(pages, "page_items")
        patch.delattr("gatetally.jobs.transforms.merge_fact")
        jobs.nightly_run(spark, str(input_dir), warehouse.path())
    assert [warehouse.table(spec).version for spec in unchanged_specs] == versions

    late_page = page(2, "tickets", [{"_id": "a", "status": "older"}], "2026-09-02")
    append_input_file(
        input_dir,
        landed.PAGES,
        [late_page, page(3, "tickets", [{"_id": "b"}, {}], "2026-09-03")],
    )
    newer_row = make_pages_report_row(3, "2026-08-01", "2026-09-04")
    older_row = make_pages_report_row(4, "2026-07-01", "2026-09-02")
    append_input_file(
        input_dir,
        landed.REPORT_ROWS,
        [newer_row, older_row, make_pages_report_row(5, "2026-07-01", "2026-09-03")],
    )
    jobs.daily_load(spark, str(input_dir), warehouse.path())
    tickets_df = warehouse.read(raw.TICKETS)
    assert to_sorted_tuples(tickets_df, "ticket_id", "status") == [
        ("a", "newer"),
        ("b", None),
    ]
    assert to_sorted_tuples(warehouse.read(raw.CATCHUP_RUNS).drop("feed")) == [
        (utc_timestamp("2026-09-02"), 1, 0, 1, 0),
        (utc_timestamp("2026-09-03"), 3, 1, 1, 1),
    ]
    report_table = warehouse.table(web.REPORT_TABLES[web.PAGES])
    assert to_sorted_tuples(report_table.read(), "row_id") == [(1,), (3,), (5,)]
    assert [Path(path).name for path in report_table.superseded()] == [
        "partition_month=2026-08-01"
    ]


def test_late_audit_row_is_added_to_fact_once_and_all_sheets_are_reported(
    spark, warehouse, tmp_path
):
    rows = [
        {"row_id": n, "source_sheet": str(n), "audit_action": "purchased"}
        for n in range(121)
    ]
    input_dir = Path(
        write_input_tables(tmp_path / "inputs", {landed.LEGACY_AUDIT: rows[:120]})
    )
    jobs.legacy_ticket_migration(spark, str(input_dir), warehouse.path())
    append_input_file(input_dir, landed.LEGACY_AUDIT, rows[120:])
    for job in (jobs.legacy_ticket_migration, jobs.legacy_audit_load):
        job(spark, str(input_dir), warehouse.path())
    assert warehouse.read(analytics.FACT).count() == 121
    assert (
        to_sorted_tuples(warehouse.read(raw.LEGACY_SHEETS), "loaded", "skipped")
        == [(1, 0)] * 121
    )


@pytest.mark.parametrize("count", [25, 130])
def test_all_unknown_channels_are_listed_in_warning_or_csv_report(
    spark, warehouse, count
):
    tickets_df = table(
        spark,
        raw.TICKETS,
        *(make_ticket("t", sales_channel_id=f"sch-{n}") for n in range(count)),
    )
    report_text = reference.record_unknown_channels(
        warehouse, tickets_df, utc_timestamp("2026-09-01")
    )
    if report_dir := report_text.partition("listed in ")[2]:
        report_text = "".join(
            file.read_text() for file in Path(report_dir).glob("*.csv")
        )
    assert len(set(re.findall(r"sch-\d+", report_text))) == count


@pytest.mark.parametrize("text", [(), ('[{"sales_channel_id": "new"}',), ('{"a": 1}',)])
def test_invalid_partner_list_leaves_table_unchanged(
    spark, warehouse, tmp_path, caplog, text
):
    tables = {
        PARTNERS: [{"sales_channel_id": "old"}],
        landed.FILE_LINES: make_line_rows("partner_list.json", *text),
    }
    data_dir = write_input_tables(tmp_path / "inputs", tables)
    assert jobs.partner_list_reload(spark, data_dir, warehouse.path()).isEmpty()
    assert "The reload failed: partner_list.json" in caplog.text
    assert warehouse.table(PARTNERS).version == 0


def test_channel_resolution_reprices_listed_channels_idempotently(
    spark, warehouse, small_dir
):
    channel_totals_sql = f"""
        SELECT sales_channel_id, sum(tickets_sold)::BIGINT AS sold,
               sum(gross_revenue) AS gross, sum(net_revenue) AS net
        FROM ({build_statement("daily_revenue_summary")}) GROUP BY ALL"""
    # Materialize the parsed list first: DuckDB misses matches when joining on it directly.
    expected_sql = f"""
        CREATE TEMP TABLE listed AS {build_statement("partner_list")};
        CREATE TEMP TABLE extended AS {build_statement("partners_after_resolution")};
        SELECT sales_channel_id, coalesce(is_active, false) AS resolved, partner_name, partner_type,
               coalesce(new.sold, 0) AS tickets_sold, coalesce(new.gross, 0) AS gross_revenue,
               coalesce(old.net, 0) AS net_revenue_before, coalesce(new.net, 0) AS net_revenue
        FROM ({build_statement("unconfigured_channels")})
        LEFT JOIN listed USING (sales_channel_id)
        LEFT JOIN ({channel_totals_sql}) old USING (sales_channel_id)
        LEFT JOIN (WITH partners AS (FROM extended) {channel_totals_sql}) new USING (sales_channel_id)"""
    first_run_df = jobs.unknown_channel_resolution(spark, small_dir, warehouse.path())
    assert_same_rows(
        first_run_df, run_sql(small_dir, expected_sql), ignoring=["resolved_at"]
    )
    assert not first_run_df.where(
        "resolved_at IS NOT NULL AND net_revenue < net_revenue_before"
    ).isEmpty()
    second_run_df = jobs.unknown_channel_resolution(spark, small_dir, warehouse.path())
    assert_same_rows(second_run_df, first_run_df, ignoring=["net_revenue_before"])


def test_rollout_views_reflect_each_stage(spark, warehouse, tiny_dir):
    totals_df = jobs.warehouse_rollout(
        spark, tiny_dir, warehouse.path(), parse_date("2026-09-01")
    )
    rows = {(row.stage, row.view_name): row for row in totals_df.collect()}
    assert len(rows) == 24
    catchup_overrides = {
        "raw_tickets": "tickets_after_catchup",
        "raw_transactions": "orders_after_catchup",
        "raw_scans": "scans_after_catchup",
    }
    for view in {view for _, view in rows}:
        assert rows[1, view][2:] == (0, 0, 0, 0, 0)
        for stage, table_overrides in ((2, {}), (3, catchup_overrides)):
            expected = run_sql(
                tiny_dir, build_statement(view, **table_overrides)
            ).to_pandas()
            assert rows[stage, view].row_count == len(expected)
            for metric in set(totals_df.columns) & set(expected.columns):
                assert rows[stage, view][metric] == pytest.approx(
                    expected[metric].sum()
                )
    dated_fact_count = (
        warehouse.read(analytics.FACT).where("purchase_date IS NOT NULL").count()
    )
    tickets_sold = [
        rows[stage, "daily_combined_summary"].tickets_sold for stage in (3, 4)
    ]
    assert tickets_sold[0] < tickets_sold[1] == dated_fact_count
