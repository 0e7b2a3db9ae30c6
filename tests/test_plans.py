"""Tests for physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    input_file_name,
    spark_partition_id,
    when,
)

from gatetally.operators.days import Days
from gatetally.operators.dedup import mark_unique, latest_by
from gatetally.operators.joins import (
    broadcast_if_small,
    join_many_to_one,
    filter_by_key_range,
)
from gatetally.plans import queries as plans
from gatetally.plans.model import open_model
from gatetally.plans.tickets import find_affected_ticket_ids, with_pricing
from gatetally.quality import queries as quality
from gatetally.reports import queries as reports
from gatetally.sources import queries as sources
from gatetally.storage.spec import Partitioning, TableSpec, count, day
from gatetally.storage.table import Table
from gatetally.tables import raw
from tests.builders import make_df, parse_date

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE thresholds so a few megabytes behave like many gigabytes under normal settings.
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def make_skewed_df(spark, hot_key: int | None) -> DataFrame:
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 50_000)
    return spark.range(300_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize(("hot", "partitions"), [(7, "32"), (None, "32"), (7, "2500")])
def test_skewed_join_key_is_split_across_tasks(spark, settings, hot, partitions):
    settings(
        NO_BROADCAST | SMALL_PARTITIONS | {"spark.sql.shuffle.partitions": partitions}
    )
    versions = spark.range(100_000).selectExpr("id % 50000 AS key", "id AS version")
    current_df = mark_unique(latest_by(versions, ["key"], "version"), "key")
    joined_df = join_many_to_one(make_skewed_df(spark, hot), current_df, ["key"])
    task_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    rows_per_task = task_counts.field("counts").to_pylist()
    assert sum(rows_per_task) == 300_000
    assert max(rows_per_task) < 30_000


def test_skewed_channel_is_split_across_tasks_without_partner_broadcast(
    spark, settings, tiny_dir
):
    settings(NO_BROADCAST | SMALL_PARTITIONS)
    tickets = make_skewed_df(spark, 7).selectExpr(
        "string(key) AS sales_channel_id",
        "string(id) AS ticket_type_id",
        "'Adult' AS ticket_name",
        "'shop' AS undershop_id",
        "1D AS real_price",
    )
    lookups = (
        spark.read.parquet(f"{tiny_dir}/{n}.parquet")
        for n in ("ticket_types", "partners")
    )
    priced_df = with_pricing(tickets, *lookups).withColumn("task", spark_partition_id())
    rows_per_task = (
        priced_df.toArrow()["task"].value_counts().field("counts").to_pylist()
    )
    assert sum(rows_per_task) == 300_000
    assert max(rows_per_task) < 30_000


def test_shop_queries_avoid_single_task_per_month_channel_or_type(
    spark, tiny_dir, capsys
):
    plan = get_query_plan(reports.top_shops(spark, tiny_dir), capsys)
    assert "row_number(), 11, Partial" in plan
    assert get_scanned_tables(plan).count("raw_tickets") == 1
    assert "Window" not in get_query_plan(
        quality.price_variance_by_shop(spark, tiny_dir), capsys
    )

    matrix = quality.channel_shop_matrix(spark, tiny_dir)
    matrix.collect()
    plan = get_query_plan(matrix, capsys)
    assert "unboundedfollowing" not in plan
    assert plan.partition("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings(SMALL_PARTITIONS)
    spec = TableSpec(
        "test", "rows", "", (count("id"), day("on")), partitioning=Partitioning("on")
    )
    table = Table(spark, str(tmp_path), spec)
    table.replace(
        make_skewed_df(spark, 0).withColumn("on", expr("date_from_unix_date(key % 20)"))
    )
    rows_per_file = [
        row["count"]
        for row in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 300_000
    assert max(rows_per_file) < 40_000


def test_latest_by_partially_deduplicates_before_shuffle(spark, capsys):
    plan = get_query_plan(latest_by(make_skewed_df(spark, 7), ["key"], "id"), capsys)
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (plans.ticket_pricing, ["partners", "raw_tickets", "ticket_types"]),
        (plans.ticket_payment, ["raw_tickets", "raw_transactions", "ticket_types"]),
        (reports.revenue_overview, ["partners", "raw_tickets", "ticket_types"]),
        (reports.redemption_lag, ["raw_scans", "raw_tickets"]),
        (
            reports.redemption_vs_sales,
            ["partners", "raw_scans", "raw_tickets", "ticket_types"],
        ),
        (
            reports.timeslot_attendance,
            ["event_dates", "raw_scans", "raw_tickets", "ticket_types"],
        ),
    ],
)
def test_fact_query_prunes_unused_tables_and_columns(
    spark, tiny_dir, capsys, query, needed
):
    plan = get_query_plan(query(spark, tiny_dir), capsys)
    assert get_scanned_tables(plan) == needed
    assert "customer_name" not in plan


def test_fact_scans_each_table_once_without_forced_broadcast(
    spark, settings, tiny_dir, capsys
):
    settings(NO_BROADCAST)
    plan = get_query_plan(open_model(spark, tiny_dir).fact, capsys)
    assert len(get_scanned_tables(plan)) == len(set(get_scanned_tables(plan))) == 7
    assert not re.search("Broadcast|Cartesian|Python", plan)
    # Tickets and scans are each shuffled once; the join reuses the partitioning of the reduce step.
    assert plan.count("hashpartitioning(ticket_id") == 2


def test_prices_and_partners_are_joined_after_last_shuffle(
    spark, settings, tiny_dir, capsys
):
    settings(NO_BROADCAST)
    model = open_model(spark, tiny_dir)
    original_read = model.read
    model.read = lambda spec: (
        original_read(spec)
        if spec in raw.FEED_TABLES
        else broadcast(original_read(spec))
    )
    exchanges = re.findall(
        r"\) Exchange\nInput .*barcode.*", get_query_plan(model.fact, capsys)
    )
    assert len(exchanges) == 2
    assert not re.search("partner_name|net_price|channel_group", "".join(exchanges))


def test_key_range_filter_is_pushed_down(spark, tiny_dir, capsys):
    tickets = open_model(spark, tiny_dir).read(raw.TICKETS)
    plan = get_query_plan(
        filter_by_key_range(tickets, make_df(spark, ticket_id=["m", None, "c"])), capsys
    )
    assert "GreaterThanOrEqual(ticket_id,c), LessThanOrEqual(ticket_id,m)" in plan


def test_report_filter_is_pushed_down(spark, tiny_dir, capsys):
    assert "EqualTo(report,sessions)" in get_query_plan(
        sources.web_sessions(spark, tiny_dir), capsys
    )


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (reports.budget_pacing, "raw_tickets", 1),
        (plans.daily_web_summary, "web_report_rows", 3),
    ],
)
def test_large_table_is_not_rescanned_per_metric(
    spark, tiny_dir, capsys, query, table, scans
):
    assert (
        get_scanned_tables(get_query_plan(query(spark, tiny_dir), capsys)).count(table)
        == scans
    )


def test_short_date_range_report_filters_tickets_before_shuffle(
    spark, small_dir, capsys
):
    model = open_model(spark, small_dir)
    date_ranges = [Days(parse_date("2026-08-24"), parse_date("2026-08-31"))]
    ticket_ids = find_affected_ticket_ids(
        model.read(raw.TICKETS), date_ranges, model.read(raw.SCANS), date_ranges
    )
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", get_query_plan(ticket_ids, capsys))
    )
    assert (
        "GreaterThanOrEqual(created_at," in pushed_filters
        and "LessThan(scan_time," in pushed_filters
    )
    for query in (reports.digest_breakdowns, reports.scanner_issues):
        plan = get_query_plan(query(spark, small_dir), capsys)
        assert re.search(
            r"WindowGroupLimit.*\n.*Sort.*\n(.*Project.*\n)?.*HashJoin LeftSemi", plan
        )


def test_broadcast_if_small_respects_row_limit(spark, settings, capsys):
    settings(NO_BROADCAST)
    for num_rows, is_broadcast in ((5, True), (6, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(num_rows), most=5), "id"
        )
        assert (
            "Broadcast" in get_query_plan(joined_df, capsys),
            joined_df.count(),
        ) == (is_broadcast, num_rows)


def test_revenue_mart_plan_has_no_expand_operator(spark, tiny_dir, capsys):
    assert "Expand" not in get_query_plan(open_model(spark, tiny_dir).sales, capsys)
