import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gatetally.audience import forecast, no_shows, queries, segments, visitors
from gatetally.defaults import AS_OF, FORECAST_FROM, NO_SHOW_SCORED_FROM
from gatetally.functions.text import EMPTY_EMAIL_HASH
from gatetally.plans.model import open_model
from gatetally.statements import build_statement
from gatetally.tables import analytics, raw
from tests.builders import (
    INPUT_TABLES,
    make_df,
    append_input_file,
    parse_date,
    make_order,
    table,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("query", "exact_statement", "exact_columns"),
    [
        (queries.unique_visitors_approx, "exact_monthly_buyers", 3),
        (queries.rolling_visitors_approx, "exact_rolling_visitors", 2),
    ],
)
def test_estimates_are_close_to_exact_counts(
    spark, medium_dir, query, exact_statement, exact_columns
):
    def index_by_key(rows) -> dict:
        return {row[:exact_columns]: row[exact_columns:] for row in map(tuple, rows)}

    exact_table = run_sql(medium_dir, build_statement(exact_statement))
    exact = index_by_key(row.values() for row in exact_table.to_pylist())
    estimated = index_by_key(to_sorted_tuples(query(spark, medium_dir)))
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_distinct_counts_deduplicate_buyers_and_exclude_blank_emails(spark):
    first_day = parse_date("2026-08-01")
    week_later = parse_date("2026-08-08")
    sales = [
        ("a", first_day, "OTA"),
        ("a", first_day, "Comp"),
        ("b", week_later, "OTA"),
        ("undated", None, "OTA"),
        (EMPTY_EMAIL_HASH, first_day, "OTA"),
        (None, first_day, "OTA"),
    ]
    columns = ("customer_email_hash", "purchase_date", "checkin_date", "channel_group")
    rows = (
        dict(zip(columns, (email_hash, day, day, group)))
        for email_hash, day, group in sales
    )
    fact_df = table(spark, analytics.FACT, *rows)
    expected_monthly = [
        (first_day, "All", 3, 2),
        (first_day, "Comp", 1, 1),
        (first_day, "OTA", 2, 2),
    ]
    assert to_sorted_tuples(visitors.monthly_buyers(fact_df)) == expected_monthly
    expected_rolling = [(first_day, 2, 1, 1, 1), (week_later, 1, 1, 1, 2)]
    assert to_sorted_tuples(visitors.rolling_visitors(fact_df)) == expected_rolling


def test_identity_clusters_link_accounts_transitively_and_ignore_blank_emails(spark):
    # The accounts and email addresses are synthetic.
    account_emails = [
        ("d", "one@x.test"),
        ("c", " ONE@x.test"),
        ("c", "two@x.test"),
        ("a", "two@x.test\xa0"),
        ("b", ""),
        ("e", " "),
        ("e", None),
        ("", "one@x.test"),
        (None, "one@x.test"),
    ]
    rows = (
        make_order(str(n), customer_id=customer_id, customer_email=email)
        for n, (customer_id, email) in enumerate(account_emails)
    )
    assert to_sorted_tuples(
        visitors.identity_clusters(table(spark, raw.ORDERS, *rows))
    ) == [
        ("a", "a", 3, 4),
        ("b", "b", 1, 1),
        ("c", "a", 3, 4),
        ("d", "a", 3, 4),
        ("e", "e", 1, 2),
    ]


def test_no_show_model_beats_base_rate_on_holdout_set(spark, medium_dir):
    sql = f"""SELECT ticket_id, event_dates.event_date, NOT was_redeemed
              FROM ({build_statement("ticket_fact")}) JOIN event_dates USING (event_id)
              WHERE event_dates.event_date IS NOT NULL"""
    tickets = [tuple(row.values()) for row in run_sql(medium_dir, sql).to_pylist()]
    scores = dict(
        to_sorted_tuples(
            queries.no_show_model(spark, medium_dir).drop("performance_date")
        )
    )
    assert scores.keys() == {
        ticket_id for ticket_id, day, _ in tickets if day >= NO_SHOW_SCORED_FROM
    }
    assert all(0 < probability < 1 for probability in scores.values())

    base_rate = np.mean(
        [is_no_show for _, day, is_no_show in tickets if day < NO_SHOW_SCORED_FROM]
    )
    holdout = [
        (scores[ticket_id], is_no_show)
        for ticket_id, day, is_no_show in tickets
        if ticket_id in scores and day < AS_OF
    ]
    model_log_loss = np.mean(
        [-math.log(p if is_no_show else 1 - p) for p, is_no_show in holdout]
    )
    baseline_log_loss = np.mean(
        [
            -math.log(base_rate if is_no_show else 1 - base_rate)
            for _, is_no_show in holdout
        ]
    )
    assert len(holdout) >= 5000
    assert model_log_loss <= 0.97 * baseline_log_loss


def test_scans_of_scored_tickets_do_not_leak_into_model(spark, tiny_dir, tmp_path):
    scored_tickets_sql = f"""SELECT ticket_id FROM ({build_statement("current_tickets")})
                 JOIN event_dates USING (event_id)
                 WHERE event_date >= DATE '{NO_SHOW_SCORED_FROM}'"""
    for spec in INPUT_TABLES:
        anti_join = (
            f"ANTI JOIN ({scored_tickets_sql}) USING (ticket_id)"
            if spec is raw.SCANS
            else ""
        )
        append_input_file(
            tmp_path, spec, run_sql(tiny_dir, f"FROM {spec.name} {anti_join}")
        )
    with_scans_df, without_scans_df = (
        queries.no_show_model(spark, str(d)) for d in (tiny_dir, tmp_path)
    )
    assert_same_rows(with_scans_df, without_scans_df)


def test_null_and_unseen_categories_score_between_known_categories(spark):
    def make_examples(*outcomes: tuple):
        rows = (
            {"sales_channel_id": channel, "was_redeemed": redeemed}
            for channel, redeemed in outcomes
        )
        # A purchase after the performance has a negative lead time, whose logarithm is undefined.
        dates = {
            "performance_date": lit(AS_OF - timedelta(9)),
            "purchase_date": lit(AS_OF),
        }
        return no_shows.build_examples(
            table(spark, analytics.FACT, *rows).withColumns(dates)
        )

    model = no_shows.fit(make_examples(*[("reliable", True), ("flaky", False)] * 20))
    test_df = make_examples(
        *((channel, False) for channel in ("reliable", "flaky", "new", None))
    )
    scores = dict(
        to_sorted_tuples(
            no_shows.score(model, test_df), "channel", "no_show_probability"
        )
    )
    for unknown_channel in ("new", None):
        assert 0 < scores["reliable"] < scores[unknown_channel] < scores["flaky"] < 1


def test_empty_training_set_yields_constant_probability(spark, tiny_dir):
    examples_df = no_shows.build_examples(open_model(spark, tiny_dir).enriched)
    scored_df = no_shows.score(no_shows.fit(examples_df.limit(0)), examples_df)
    assert to_sorted_tuples(scored_df.select("no_show_probability").distinct()) == [
        (0.5,)
    ]


def test_forecast_beats_trailing_mean_baseline(spark, medium_dir):
    forecast_df = queries.attendance_forecast(spark, medium_dir)
    mart_rows = run_sql(
        medium_dir, build_statement("daily_capacity_summary")
    ).to_pylist()
    checkins_by_date = {row["checkin_date"]: row["total_checkins"] for row in mart_rows}
    trailing_mean = (
        sum(
            checkins_by_date.get(FORECAST_FROM - timedelta(lag), 0)
            for lag in range(1, 29)
        )
        / 28
    )
    forecast_dates = [FORECAST_FROM + timedelta(offset) for offset in range(14)]
    assert sorted(to_sorted_tuples(forecast_df.drop("forecast_checkins"))) == [
        (day, checkins_by_date.get(day, 0), pytest.approx(trailing_mean))
        for day in forecast_dates
    ]
    errors = forecast.compute_forecast_errors(forecast_df)
    assert errors.forecast <= 0.9 * errors.baseline


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    weekly_pattern = [0, 10, 10, 10, 20, 90, 40]
    days = [FORECAST_FROM + timedelta(offset) for offset in range(-800, 14)]
    checkins = [
        weekly_pattern[day.weekday()] if day < FORECAST_FROM else 9999 for day in days
    ]
    capacity_df = make_df(spark, checkin_date=days, total_checkins=checkins)
    for row in forecast.forecast_attendance(capacity_df, FORECAST_FROM).collect():
        assert row.forecast_checkins == pytest.approx(
            weekly_pattern[row.forecast_date.weekday()]
        )
    no_history_forecast_df = forecast.forecast_attendance(
        capacity_df.limit(0), FORECAST_FROM
    )
    assert (
        to_sorted_tuples(no_history_forecast_df, "forecast_checkins") == [(0.0,)] * 14
    )


def test_forecast_training_window_starts_at_first_attendance(spark):
    def forecast_first_day(checkins_by_lag: dict[int, int]) -> float:
        days = [FORECAST_FROM - timedelta(lag) for lag in checkins_by_lag]
        capacity_df = make_df(
            spark, checkin_date=days, total_checkins=checkins_by_lag.values()
        )
        forecast_df = forecast.forecast_attendance(
            capacity_df, FORECAST_FROM, horizon=1
        )
        return forecast_df.first().forecast_checkins

    last_week = {lag: 100 for lag in range(1, 8)}
    assert forecast_first_day(last_week) == pytest.approx(100)
    assert forecast_first_day(last_week | {805: 9000}) > 1.2 * forecast_first_day(
        last_week | {805: 1}
    )


def test_segments_are_compact_clusters_and_profiles_match_sql(spark, small_dir):
    buyers = queries.visitor_segments(spark, small_dir).toArrow()
    assert_same_rows(
        buyers,
        run_sql(small_dir, build_statement("buyer_profiles")),
        ignoring=["segment"],
    )

    features = np.column_stack(
        [buyers[name] for name in ("recency_days", "orders", "net_spend")]
    )
    points = np.log1p(np.maximum(features, 0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = buyers["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("buyers", [0, 3])
def test_too_few_distinct_profiles_yield_single_segment(spark, buyers):
    constant_features = dict.fromkeys(("recency_days", "orders", "net_spend"), lit(1))
    segmented_df = segments.with_segments(
        spark.range(buyers).withColumns(constant_features)
    )
    assert to_sorted_tuples(segmented_df, "segment") == [(0,)] * buyers


def test_two_distinct_profiles_yield_two_segments(spark):
    buyers_df = make_df(
        spark, recency_days=[1, 9, 1, 9], orders=[1] * 4, net_spend=[-5.0] * 4
    )
    labels = to_sorted_tuples(segments.with_segments(buyers_df).distinct(), "segment")
    assert len(labels) == len(set(labels)) == 2
