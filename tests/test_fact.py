"""Tests for the business rules of the ticket fact table and its rollups, using synthetic rows."""

import hashlib
from dataclasses import replace

import pytest

from gatetally.defaults import AS_OF
from gatetally.functions.text import EMPTY_EMAIL_HASH
from gatetally.plans import campaigns, legacy, marts, views
from gatetally.plans.model import open_model
from gatetally.tables import analytics, raw, reference, web
from gatetally.venue import DEFAULT_VENUE
from tests.builders import (
    utc_timestamp,
    write_input_tables,
    parse_date,
    make_order,
    make_scan,
    table,
    make_ticket,
    to_sorted_tuples,
)


def ticket_type(
    type_id: str, price: float | None, category: str, active: bool = True
) -> dict:
    values = (type_id, type_id.title(), price, category, 0.0, active)
    return dict(zip(reference.TICKET_TYPES.columns, values))


def make_partner(
    channel: str,
    name: str | None,
    partner_type: str,
    adult_rate,
    other_rate,
    active: bool = True,
) -> dict:
    values = (
        channel,
        name,
        partner_type,
        "portal",
        0.3,
        adult_rate,
        other_rate,
        active,
    )
    return dict(zip(reference.PARTNERS.columns, values))


def make_sale(
    ticket_id: str, channel: str | None, type_id: str, price: float | None, **overrides
) -> dict:
    return make_ticket(
        ticket_id,
        sales_channel_id=channel,
        ticket_type_id=type_id,
        real_price=price,
        **overrides
    )


TABLES = {
    reference.TICKET_TYPES: [
        ticket_type("adult", 50.0, "adult"),
        ticket_type("adult", 50.0, "adult"),
        ticket_type("youth", 40.0, "youth"),
        ticket_type("guest", 0.0, "comp"),
        ticket_type("passport", 80.0, "other"),
        ticket_type("retired", 99.0, "adult", active=False),
    ],
    reference.PARTNERS: [
        make_partner("sch-web", "Web", "direct", 1.0, 1.0),
        make_partner("sch-kiosk", "Kiosk", "direct", 1.0, 1.0, active=False),
        make_partner("reseller", "Reseller", "ota", 0.5, 0.75),
        make_partner("reseller", "Reseller", "ota", 0.5, 0.75),
        make_partner("no-rates", "Hotel", "hotel", None, None),
        make_partner("nameless", None, "ota", 0.5, 0.5),
    ],
    reference.SHOWS: [{"event_id": "show", "event_name": "Lights", "is_active": False}],
    reference.EVENT_DATES: [
        {"event_id": "dated", "event_date": parse_date("2026-08-09")}
    ],
    raw.TICKETS: [
        make_sale(
            "web", "sch-web", "adult", 50.0, transaction_id="paid", event_id="dated"
        ),
        make_sale(
            "web",
            "old",
            "youth",
            1.0,
            ingested_at=utc_timestamp("2026-08-01"),
            updated_at=utc_timestamp("2026-08-30"),
        ),
        make_sale("resold adult", "reseller", "adult", 25.0, transaction_id="refunded"),
        make_sale("resold youth", "reseller", "youth", 30.0, transaction_id="refunded"),
        make_sale(
            "no rates",
            "no-rates",
            "adult",
            50.0,
            transaction_id="blank",
            customer_email="t@x.test",
        ),
        make_sale("nameless", "nameless", "adult", 50.0, root_event_id="show"),
        make_sale("hidden", "sch-kiosk", "adult", 35.0, undershop_id=""),
        make_sale("hidden on web", "sch-web", "adult", 49.98, undershop_id="shop"),
        make_sale("a cent off", "sch-web", "adult", 49.99, undershop_id="shop"),
        make_sale("free", "reseller", "guest", 10.0),
        make_sale(
            "pass",
            "sch-web",
            "passport",
            80.0,
            created_at=utc_timestamp("2026-08-02 03:59"),
        ),
        make_sale(
            "retired", "sch-internal-booking", "retired", 20.0, ticket_name="Own name"
        ),
        make_sale("unpriced", None, "unlisted", None, created_at=None),
    ],
    raw.ORDERS: [
        make_order(
            "paid", customer_email=" O@x.test", ticket_count=2, inner_charge=3.0
        ),
        make_order(
            "refunded",
            payment_status="REFUND",
            updated_at=utc_timestamp("2026-08-05 02:00"),
            ticket_count=0,
        ),
        make_order(
            "refunded",
            updated_at=utc_timestamp("2026-08-01"),
            ingested_at=utc_timestamp("2026-08-20"),
        ),
        make_order("blank", customer_email="", payment_status=""),
    ],
    raw.SCANS: [
        make_scan("s1", "web", "2026-08-09 14:00", scan_result="declined"),
        make_scan("s2", "web", "2026-08-09 14:30", scan_type="checkout"),
        make_scan("s3", "web", "2026-08-09 15:00", device_id=None),
        make_scan("s5", "web", "2026-08-09 15:01", device_id="second"),
        make_scan("s4", "web", "2026-08-09 15:01", device_id="first"),
        make_scan("s6", "pass", "2026-08-10 01:00"),
        make_scan("s6", "pass", "2026-08-10 01:00"),
        make_scan("s7", "free", None),
        make_scan("s8", "unpriced", "2026-08-11 15:00"),
        make_scan("s9", "never sold", "2026-08-09 15:00"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("inputs"), TABLES)


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return spark.createDataFrame(open_model(spark, data_dir).fact.toArrow())


def index_by_ticket_id(fact, *columns: str) -> dict:
    return {row[0]: row[1:] for row in to_sorted_tuples(fact, "ticket_id", *columns)}


def test_one_row_per_ticket_despite_missing_or_duplicate_inputs(fact):
    assert to_sorted_tuples(fact, "ticket_id") == sorted(
        {(row["ticket_id"],) for row in TABLES[raw.TICKETS]}, key=repr
    )


def test_derives_prices_partners_and_channel_groups(fact):
    columns = (
        "gross_price",
        "net_price",
        "partner_name",
        "partner_type",
        "channel_group",
    )
    assert index_by_ticket_id(fact, *columns) == {
        "web": (50, 50, "Web", "direct", "Web Sales"),
        "resold adult": (50, 25, "Reseller", "ota", "OTA"),
        "resold youth": (40, 30, "Reseller", "ota", "OTA"),
        "no rates": (50, 50, "Hotel", "hotel", "Other"),
        "nameless": (50, 50, None, "ota", "OTA"),
        "hidden": (
            50,
            35,
            "Unattributed Partner",
            "unattributed",
            "Retail / Box Office",
        ),
        "hidden on web": (50, 50, "Web", "direct", "Unattributed Partner"),
        "a cent off": (50, 50, "Web", "direct", "Web Sales"),
        "free": (0, 0, "Reseller", "ota", "Comp"),
        "pass": (80, 80, "Web", "direct", "Passes"),
        "retired": (20, 20, None, "unknown", "Groups"),
        "unpriced": (None, None, None, "unknown", "Other"),
    }


def test_tickets_are_enriched_with_order_fields(fact):
    actual = index_by_ticket_id(
        fact, "cashflow_status", "inner_charge_per_ticket", "refund_date"
    )
    assert actual["web"] == ("collected", 1.5, None)
    assert actual["resold adult"] == ("refund", None, parse_date("2026-08-04"))
    assert actual["free"] == ("comp", None, None)
    hashes = index_by_ticket_id(fact, "customer_email_hash")
    assert hashes["web"] == (hashlib.sha256(b"o@x.test").hexdigest(),)
    assert (hashes["no rates"], hashes["free"]) == ((EMPTY_EMAIL_HASH,), (None,))


def test_blank_order_email_falls_back_to_ticket_email_when_configured(spark, data_dir):
    fact = open_model(
        spark, data_dir, replace(DEFAULT_VENUE, blank_is_missing=True)
    ).fact
    hashes = index_by_ticket_id(fact, "customer_email_hash")
    assert hashes["no rates"] == (hashlib.sha256(b"t@x.test").hexdigest(),)


def test_aggregates_checkins_per_ticket(fact):
    columns = ("was_redeemed", "first_checkin_at", "checkin_device", "total_scan_count")
    actual = index_by_ticket_id(fact, *columns)
    assert actual["web"] == (True, utc_timestamp("2026-08-09 15:00"), "first", 3)
    assert actual["pass"] == (True, utc_timestamp("2026-08-10 01:00"), "gate", 2)
    assert actual["free"] == (False, None, "gate", 1)
    assert actual["hidden"] == (False, None, None, 0)


def test_dates_are_local_and_event_date_falls_back_to_checkin_date(fact):
    actual = index_by_ticket_id(fact, "purchase_date", "event_date", "event_name")
    assert actual["web"] == (parse_date("2026-08-01"), parse_date("2026-08-09"), None)
    assert actual["pass"] == (parse_date("2026-08-01"), parse_date("2026-08-09"), None)
    assert actual["nameless"] == (parse_date("2026-08-01"), None, "Lights")


def test_analytics_columns_have_comments_and_exclude_pii():
    for spec in (*analytics.TABLES, analytics.COMBINED_VIEW, analytics.ISO_WEEK_VIEW):
        assert all(column.metadata.get("comment") for column in spec.fields)
        assert not {"customer_name", "customer_email", "secret"} & set(spec.columns)


def test_null_price_ticket_counts_in_totals_but_not_as_paid_or_comp_checkin(fact):
    revenue_df = marts.daily_revenue(fact).filter("report_date IS NULL")
    metrics = ("tickets_sold", "comp_tickets_sold", "tickets_redeemed", "net_revenue")
    assert to_sorted_tuples(revenue_df, *metrics, "redemption_rate") == [
        (1, 0, 0, 0.0, None)
    ]
    capacity_df = marts.daily_capacity(fact).filter("checkin_date = '2026-08-11'")
    metrics = (
        "total_checkins",
        "paid_checkins",
        "comp_checkins",
        "net_revenue_redeemed",
    )
    assert to_sorted_tuples(capacity_df, *metrics) == [(1, 0, 0, None)]


def test_combined_view_returns_null_for_missing_source_data(spark, fact):
    budget_row = {"budget_date": parse_date("2027-01-03"), "budgeted_redemptions": 9}
    budgets_df = table(spark, reference.BUDGETS, budget_row)
    combined_df = views.daily_combined(
        marts.daily_sales(fact), marts.daily_capacity(fact), budgets_df, fact
    )
    columns = ("report_date", "tickets_sold", "redemptions", "tickets_for_event_date")
    assert set(to_sorted_tuples(combined_df, *columns)) == {
        (None, None, None, None),
        (parse_date("2026-08-01"), 11, None, None),
        (parse_date("2026-08-09"), None, 2, 2),
        (parse_date("2026-08-11"), None, 1, 1),
        (parse_date("2027-01-03"), None, None, None),
    }
    year_boundary_df = views.by_iso_week(combined_df).filter("budgeted_redemptions = 9")
    keys = ("iso_year", "iso_week", "day_name", "sort_key")
    assert to_sorted_tuples(year_boundary_df, *keys) == [(2026, 53, "Sunday", 531)]


def test_purchase_is_attributed_once_to_last_touch_campaign(spark, fact):
    def make_purchase(row_id: int, checkout_id: str, day: str, campaign: str) -> dict:
        values = {
            "transaction_id": checkout_id,
            "report_date": parse_date(day),
            "campaign": campaign,
        }
        return {"row_id": row_id, **values}

    purchases_df = table(
        spark,
        web.REPORT_TABLES[web.PURCHASES],
        make_purchase(9, "shared", "2026-07-31", "earlier"),
        make_purchase(1, "shared", "2026-08-01", "summer"),
        make_purchase(2, "ticketless", "2026-08-01", "empty"),
        make_purchase(3, "no order", "2026-08-01", "lost"),
    )
    orders_df = table(
        spark,
        raw.ORDERS,
        make_order("paid", checkout_id="shared"),
        make_order("refunded", checkout_id="shared"),
        make_order("nothing", checkout_id="ticketless"),
    )
    result_df = campaigns.aggregate_campaign_metrics(
        purchases_df, orders_df, fact, AS_OF, ("campaign",)
    )
    metrics = (
        "orders",
        "tickets_sold",
        "net_revenue",
        "net_revenue_redeemed",
        "no_show_rate",
    )
    assert to_sorted_tuples(result_df, "campaign", *metrics, "avg_days_to_visit") == [
        ("empty", 1, 0, None, 0.0, None, None),
        ("summer", 1, 3, 105.0, 50.0, 2 / 3, 8.0),
    ]


def test_legacy_purchases_are_enriched_with_redemptions_and_refunds(spark):
    def make_action(
        row_id: int,
        audit_action: str,
        scan_code: str | None,
        occurred_on: str | None,
        **overrides
    ) -> dict:
        base_fields = {
            "row_id": row_id,
            "audit_action": audit_action,
            "scan_code": scan_code,
        }
        return {
            **base_fields,
            "occurred_on": occurred_on and utc_timestamp(occurred_on),
            **overrides,
        }

    actions_df = table(
        spark,
        raw.LEGACY_ACTIONS,
        make_action(
            1,
            "purchased",
            "A",
            "2025-01-01",
            by_identity="Kiosk User",
            ticket_type="Adult",
        ),
        make_action(2, "purchased", "A", "2025-01-02", by_identity="Café 7"),
        make_action(3, "purchased", None, "2025-01-02", ticket_type="Press Comp"),
        make_action(4, "redeemed", "A", "2025-01-05"),
        make_action(5, "redeemed", "A", None),
        make_action(6, "refunded", "A", "2025-01-06"),
        make_action(7, "redeemed", None, "2025-01-05"),
    )
    fact_df = legacy.to_fact_rows(legacy.build_ticket_history(actions_df))
    columns = ("ticket_id", "sales_channel_id", "partner_name", "total_scan_count")
    assert to_sorted_tuples(fact_df, "row_id", *columns, "cashflow_status") == [
        (1, "TKT-A", "TKT-KioskUser", "Box Office (Kiosk)", 2, "refunded"),
        (2, "TKT-A", "TKT-Caf7", "Café 7", 2, "refunded"),
        (3, None, None, "Unknown", 0, "complimentary"),
    ]
