"""Tests for parsing landed inputs. All documents, names and malformed strings are synthetic."""

import json

from pyspark.sql.functions import isnull

from gatetally.defaults import CUTOVER
from gatetally.functions.text import EMPTY_EMAIL_HASH
from gatetally.sources import legacy, pages, records, search, sheets, web_reports
from gatetally.sources.landing import LandingReader
from gatetally.tables import landed, web
from tests.builders import (
    utc_timestamp,
    make_line_rows,
    parse_date,
    page,
    make_report_row,
    table,
    to_sorted_tuples,
)


def parse_documents(spark, feed: str, *documents: dict):
    landed_page = table(
        spark, landed.PAGES, page(1, feed, list(documents), "2026-09-02")
    )
    return pages.documents(pages.page_items(landed_page))


def test_pages_are_parsed_into_documents_or_rejected(spark):
    bodies = [
        '{"rows":[{"_id":"a"},{"_id":null}],"docs":[{"_id":"ignored"}]}',
        '{"rows":null,"docs":[{"_id":"b"}]}',
        '{"rows":[],"docs":[{"_id":"ignored"}]}',
        '{"rows":[{"_id":"cut"}],"total":',
        '{"error":"too many requests"}',
        None,
    ]
    rows = (
        page(page_id, "scans", body, "2026-09-02")
        for page_id, body in enumerate(bodies, 1)
    )
    items = pages.page_items(table(spark, landed.PAGES, *rows))
    actual = to_sorted_tuples(pages.documents(items), "page_id", "item_no", "record_id")
    assert actual == [(1, 1, "a"), (1, 2, None), (2, 1, "b")]
    rejected_df = pages.rejected(items, isnull("record_id"), "no id")
    assert to_sorted_tuples(rejected_df, "page_id", "item_no") == [
        (1, 2),
        (4, 0),
        (5, 0),
        (6, 0),
    ]


def test_ticket_fields_map_to_columns(spark):
    document = {
        "_id": "t1",
        "customerId": "c1",
        "name": "Ansa Brix",
        "type": "SINGLE",
        "underShopId": "shop",
        "realPrice": 26,
        "createdAt": "2026-02-20T15:30:00.250Z",
        "somethingNew": [1],
    }
    tickets = records.fetched_records(
        parse_documents(spark, "tickets", document, {}), records.TICKETS
    )
    (row,) = tickets.drop("arrival").toArrow().to_pylist()
    assert {name: value for name, value in row.items() if value is not None} == {
        "ticket_id": "t1",
        "customer_id": "c1",
        "customer_name": "Ansa Brix",
        "ticket_type": "SINGLE",
        "undershop_id": "shop",
        "real_price": 26.0,
        "created_at": utc_timestamp("2026-02-20 15:30:00.250"),
        "ingested_at": utc_timestamp("2026-09-02"),
        "ingestion_batch_id": "run-2026-09-02",
    }


def test_order_parsing_counts_line_items_and_preserves_their_json(spark):
    items = [{"name": "Adult", "amount": 2, "unheardOf": {"deep": [1.5]}}]
    documents = [
        {"_id": "a", "tickets": items},
        {"_id": "b"},
        {"_id": "c", "tickets": "none"},
    ]
    orders = records.fetched_records(
        parse_documents(spark, "transactions", *documents), records.ORDERS
    )
    rows = to_sorted_tuples(orders, "transaction_id", "ticket_count", "tickets_json")
    parsed = [(count, json.loads(tickets_json)) for _, count, tickets_json in rows]
    assert parsed == [(1, items), (0, []), (0, [])]


def test_parses_budget_sheets(spark):
    sales_lines = make_line_rows(
        "budget_tickets.csv",
        "1/9,a header that looks like a day,,,1,,,,,1",
        "Date",
        '1/1,,,," 1,779 ",,,,," $74,837.45 "',
        "1/2,,,,5,,,,,5",
        " 01/02 ,,,,-,,,,,",
        "1/1,,,,too short,,,,",
        "2/30,,,,1,,,,,1",
        "",
    )
    redemption_lines = make_line_rows(
        "budget_redemptions.csv", "", "", "1/1,,,,-7", "1/3,,,,8,more"
    )
    budgets = sheets.daily_budgets(
        table(spark, landed.FILE_LINES, *sales_lines, *redemption_lines), 2026
    )
    assert to_sorted_tuples(budgets) == [
        (parse_date("2026-01-01"), 1779, 7, 74837.45),
        (parse_date("2026-01-02"), None, None, None),
        (parse_date("2026-01-03"), None, 8, None),
    ]


def test_parses_partner_rate_sheet(spark):
    rate_lines = make_line_rows(
        "partner_rates.csv",
        "header",
        ',portal, Wander ,"say ""a, b""",sch_1,,20%,,, $40 , $- ,$50,$44',
        ",,Short,,ask them",
        ",,,,sch_2",
    )
    assert to_sorted_tuples(
        sheets.partner_rates(table(spark, landed.FILE_LINES, *rate_lines))
    ) == [
        (2, "Wander", "portal", "sch_1", 0.2, 0.8, None),
        (3, "Short", None, None, None, None, None),
    ]


def test_partner_list_keeps_last_duplicate_and_is_empty_when_truncated(spark):
    json_lines = [
        '[{"sales_channel_id": "a", "partner_name": "old"}, {"partner_name": "no id"}, 5,',
        '{"sales_channel_id": "a", "partner_name": "new"}',
        "]",
    ]
    lines_df = table(
        spark,
        landed.FILE_LINES,
        *reversed(make_line_rows("partner_list.json", *json_lines))
    )
    assert to_sorted_tuples(
        sheets.partner_list(lines_df), "sales_channel_id", "partner_name"
    ) == [("a", "new")]
    assert sheets.partner_list(lines_df.filter("line_no < 3")).isEmpty()


def test_landing_reader_reads_text_files_as_numbered_lines(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "notes.csv").write_bytes(b"one\r\n\r\nthree\n")
    actual = to_sorted_tuples(
        LandingReader(spark, str(tmp_path)).read(landed.FILE_LINES)
    )
    assert actual == [
        ("notes.csv", 1, "one"),
        ("notes.csv", 2, ""),
        ("notes.csv", 3, "three"),
    ]


def test_report_values_are_read_by_position_with_defaults(spark):
    pull_args = "2026-01-02", ("2026-01-01", "2026-01-01")
    report_df = table(
        spark,
        landed.REPORT_ROWS,
        make_report_row(
            1, "purchases", ["20260101", "p1", "", None], ["2", "NaN"], *pull_args
        ),
        make_report_row(2, "purchases", ["20260101", "p2"], None, *pull_args),
        make_report_row(3, "purchases", ["20260101"], ["1", "1"], *pull_args),
        make_report_row(4, "purchases", ["20260101", ""], ["1", "1"], *pull_args),
        make_report_row(5, "purchases", ["(other)", "p5"], ["1", "1"], *pull_args),
    )
    purchases = web_reports.build_report_table(
        web_reports.live_rows(report_df), web.PURCHASES
    )
    assert to_sorted_tuples(
        purchases, "row_id", "source", "medium", *web.PURCHASES.metrics
    ) == [
        (1, "", "(not set)", 2, 0.0),
        (2, "(not set)", "(not set)", 0, 0.0),
    ]
    assert to_sorted_tuples(web_reports.get_rejected_rows(report_df), "row_id") == [
        (5,)
    ]


def test_overview_joins_extra_metrics_when_present(spark):
    pull_args = "2026-01-04", ("2026-01-01", "2026-01-03")
    user_metrics = ["0", "0", "0", "0", "10", "4"]
    report_df = table(
        spark,
        landed.REPORT_ROWS,
        make_report_row(1, "overview", ["20260101"], user_metrics, *pull_args),
        make_report_row(2, "overview", ["20260102"], user_metrics, *pull_args),
        make_report_row(
            3,
            "overview_extra",
            ["20260101"],
            ["0.1", "0", "0", "1", "50", "1"],
            *pull_args
        ),
        make_report_row(
            4,
            "overview_extra",
            ["20260101"],
            ["0.5", "0", "0", "7", "3", "9"],
            *pull_args
        ),
        make_report_row(5, "overview_extra", ["20260103"], ["0.5"], *pull_args),
    )
    overview = web_reports.build_report_table(
        web_reports.live_rows(report_df), web.OVERVIEW
    )
    actual = to_sorted_tuples(
        overview, "row_id", "total_users", "returning_users", "event_count"
    )
    assert actual == [(1, 10, 0, 7), (2, 10, 6, 0)]


def test_unparseable_search_page_still_supersedes_its_date_range(spark):
    search_rows = [
        {"keys": ["2026-08-01", "hours"], "clicks": 2},
        {"keys": ["2026-08-02"]},
        {"keys": []},
    ]
    landed_pages = table(
        spark,
        landed.PAGES,
        page(1, "search", search_rows, "2026-08-05", ("2026-08-01", "2026-08-02")),
        page(2, "search", None, "2026-08-06", ("2026-08-02", "2026-08-03")),
        page(3, "scans", [], "2026-08-07", ("2026-08-01", "2026-08-03")),
    )
    current_df = search.get_current_rows(
        search.parse_search_items(landed_pages), landed_pages
    )
    assert to_sorted_tuples(
        current_df, "report_date", "query", "page", "clicks", "ctr"
    ) == [(parse_date("2026-08-01"), "hours", "", 2, 0.0)]


def test_legacy_actions_end_at_cutover_and_drop_pii_columns(spark):
    just_before_cutover = " 7/8/2025 23:59\xa0"
    audit_df = table(
        spark,
        landed.LEGACY_AUDIT,
        {
            "row_id": 1,
            "occurred_on": just_before_cutover,
            "identity_email": " ",
            "revenue": "4e1",
        },
        {"row_id": 2, "occurred_on": "7/9/2025"},
        {
            "row_id": 3,
            "occurred_on": "#VALUE!",
            "identity_email": "",
            "revenue": "$48.00",
        },
    )
    actions = legacy.legacy_actions(audit_df, CUTOVER)
    assert to_sorted_tuples(
        actions, "row_id", "occurred_on", "identity_email_hash", "revenue"
    ) == [
        (1, utc_timestamp("2025-07-08 23:59"), EMPTY_EMAIL_HASH, 40.0),
        (3, None, None, None),
    ]
    assert not {"identity_name", "identity_email"} & set(actions.columns)
