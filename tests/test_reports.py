"""Tests for report and audit edge cases not covered by the generated tables."""

from datetime import timedelta

from pyspark.sql.functions import col

from gatetally.operators.days import Days
from gatetally.quality import feeds, monitor, prices
from gatetally.quality import queries as quality
from gatetally.reports import finance, sales
from gatetally.sources import records
from gatetally.statements import build_statement
from gatetally.tables import analytics, landed, raw
from tests.builders import (
    utc_timestamp,
    make_line_rows,
    parse_date,
    make_order,
    table,
    make_ticket,
    to_sorted_tuples,
)
from tests.comparison import run_sql


def make_paid_ticket(**overrides) -> dict:
    return {
        "is_complimentary": False,
        "purchase_date": parse_date("2026-08-01"),
        **overrides,
    }


def test_partners_that_differ_only_by_rounding_error_share_a_rank(spark):
    net_prices = [("a", 0.1), ("a", 0.2), ("b", 0.3), ("c", 0.0)]
    fact = table(
        spark,
        analytics.FACT,
        *(make_paid_ticket(partner_name=n, net_price=v) for n, v in net_prices),
    )
    ranks = to_sorted_tuples(sales.partner_scorecard(fact), "partner_name", "net_rank")
    assert ranks == [("a", 1), ("b", 1), ("c", 3)]
    shops = sales.top_shops(fact.withColumn("undershop_id", col("partner_name")), 2)
    assert to_sorted_tuples(shops, "undershop_id", "net_rank") == [("a", 1), ("b", 2)]


def test_revenue_trend_compares_calendar_days_across_gaps(spark):
    start_date = parse_date("2026-08-01")
    daily_revenue = [(0, 100.0), (3, 50.0), (7, 105.0), (11, 10.0)]
    rows = (
        {"report_date": start_date + timedelta(offset), "net_revenue": net}
        for offset, net in daily_revenue
    )
    trend = finance.revenue_trend(table(spark, analytics.REVENUE, *rows))
    actual = sorted(
        to_sorted_tuples(trend, "report_date", "trend", "trailing_net_revenue")
    )
    assert [row[1:] for row in actual] == [
        (None, None),
        (None, 100),
        ("yellow", 75),
        (None, 105),
    ]


def test_pacing_month_to_date_includes_days_before_range_start(spark):
    combined_df = table(
        spark,
        analytics.COMBINED_VIEW,
        {
            "report_date": parse_date("2026-01-05"),
            "tickets_sold": 5,
            "budgeted_tickets_sold": 10,
        },
        {"report_date": parse_date("2026-02-01"), "tickets_sold": 1},
    )
    pacing = finance.budget_pacing(
        combined_df, Days(parse_date("2026-01-31"), parse_date("2026-02-01"))
    )
    assert to_sorted_tuples(
        pacing, "report_date", "mtd_tickets_sold", "tickets_attainment"
    ) == [
        (parse_date("2026-01-31"), 5, 0.5),
        (parse_date("2026-02-01"), 1, None),
    ]


def test_price_override_verdict_distinguishes_shop_and_direct_sales(spark):
    tickets = table(
        spark,
        raw.TICKETS,
        make_ticket("1"),
        make_ticket("2", undershop_id="shop", real_price=1.0),
        make_ticket("3", undershop_id="", real_price=1.0, regular_price=2.0),
    )
    # The truncated line item JSON is synthetic test data.
    items = prices.line_items(
        table(spark, raw.ORDERS, make_order("o", tickets_json='[{"price":1},'))
    )
    verdicts = [
        to_sorted_tuples(
            prices.classify_price_overrides(tickets.limit(count), items),
            "verdict",
            "line_items",
        )
        for count in (0, 1, 2, 3)
    ]
    assert verdicts == [
        [("none", 0)],
        [("none", 0)],
        [("shops_only", 0)],
        [("direct_too", 0)],
    ]


def test_order_value_quantiles_are_within_rank_error_bound(spark, medium_dir):
    sql = f"""SELECT sales_channel_id, list(real_price ORDER BY real_price)
              FROM ({build_statement("current_orders")}) WHERE real_price > 0 GROUP BY ALL"""
    values_by_channel = dict(
        row.values() for row in run_sql(medium_dir, sql).to_pylist()
    )
    actual = quality.order_value_percentiles(spark, medium_dir).collect()
    assert {row.sales_channel_id for row in actual} == set(values_by_channel)
    for row in actual:
        values = values_by_channel[row.sales_channel_id]
        assert (row.orders, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.001 * len(values) + 1
            )


def test_order_value_distribution_excludes_unpaid_orders_and_keeps_null_channel(spark):
    values = [None, 0.0, -5.0, 10.0, 10.0, 90.0]
    orders = table(
        spark,
        raw.ORDERS,
        *(make_order(str(n), real_price=v) for n, v in enumerate(values)),
    )
    assert to_sorted_tuples(prices.order_value_distribution(orders)) == [
        (None, 3, 10.0, 90.0, 10.0, 90.0, 90.0)
    ]


def test_empty_feed_is_stale_and_ticket_with_any_linked_version_is_not_orphaned(spark):
    tickets = [
        make_ticket("a", transaction_id="o"),
        make_ticket("a"),
        make_ticket("b", transaction_id="gone"),
    ]
    feed_dfs = {
        records.TICKETS: table(spark, raw.TICKETS, *tickets),
        records.ORDERS: table(
            spark,
            raw.ORDERS,
            make_order("o", ingested_at=utc_timestamp("2026-08-02 09:30")),
        ),
        records.SCANS: table(spark, raw.SCANS),
    }
    health = feeds.summarise_feed_health(feed_dfs, utc_timestamp("2026-08-03 12:00"))
    assert to_sorted_tuples(health.drop("last_ingested_at")) == [
        ("raw_scans", 0, 0, 0, None, True),
        ("raw_tickets", 3, 2, 1, 26.0, False),
        ("raw_transactions", 1, 1, 0, 26.5, True),
    ]


def test_monitor_lookback_is_bounded_for_functions_and_unbounded_for_transforms(spark):
    def make_log_entry(
        job: str, time: str, text: str = "Complete: 1 row", **fields
    ) -> dict:
        return {"job": job, "time": f"2026-06-{time}Z", "text": text, **fields}

    # The log entries are synthetic test data.
    log_lines = make_line_rows(
        "job_log.ndjson",
        make_log_entry("catchup", "01T08:30:00.000"),
        make_log_entry("web_ingest", "01T08:29:59.999"),
        make_log_entry("web_ingest", "01T11:30:00.001"),
        make_log_entry("catchup", "04T09:00:00.000"),
        make_log_entry("catchup", "04T11:30:00.000", "x" * 300, severity="CRITICAL"),
        make_log_entry("fact", "01T11:30:00.001", "first", state="SUCCEEDED"),
        make_log_entry("fact", "01T11:30:00.001", "second", state="FAILED"),
        make_log_entry("revenue", "01T10:00:00.000", state="PENDING"),
        "not JSON",
    )
    statuses = monitor.job_statuses(
        monitor.parse_log_entries(table(spark, landed.FILE_LINES, *log_lines))
    )
    actual = {
        (day.day, job): (status, error)
        for day, job, _, status, error in to_sorted_tuples(statuses)
    }
    assert len(actual) == 12
    assert {
        key: value for key, value in actual.items() if value != ("NO_RUN", None)
    } == {
        (1, "catchup"): ("OK", None),
        (1, "revenue"): ("OK", None),
        (4, "catchup"): ("FAILED", "x" * 200),
        (4, "fact"): ("FAILED", "second"),
        (4, "revenue"): ("OK", None),
    }
    assert len(monitor.report_latest_check(statuses)) == 5
