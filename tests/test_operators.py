import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gatetally.operators import days, dedup, joins, merge
from gatetally.operators.bursts import find_bursts
from gatetally.operators.components import connected_components
from gatetally.operators.decoding import with_parsed_json
from tests.builders import utc_timestamp, make_df, parse_date, to_sorted_tuples


def test_deduplication_keeps_whole_row_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        key="aaabb",
        rank=[1, 2, None, None, None],
        value=["x", None, "z", "c", "c"],
    )
    latest = [("a", 2, None), ("b", None, "c")]
    assert to_sorted_tuples(dedup.latest_by(df, ["key"], "rank")) == latest
    assert to_sorted_tuples(dedup.deduplicate_lookup(df, "key")) == latest
    assert to_sorted_tuples(dedup.earliest_by(df, ["key"], "rank")) == [
        ("a", None, "z"),
        ("b", None, "c"),
    ]


def test_semi_and_anti_joins_do_not_match_null_keys_or_duplicate_rows(spark):
    df = make_df(spark, value=[1, 2, 3, 4], key=["a", "a", "b", None])
    keys_df = make_df(spark, key=["a", "a", None])
    assert to_sorted_tuples(joins.semi_join(df, keys_df)) == [(1, "a"), (2, "a")]
    assert to_sorted_tuples(joins.anti_join(df, keys_df)) == [(3, "b"), (4, None)]


def test_changed_rows_detects_value_moved_between_columns(spark):
    target = make_df(spark, key="abc", left=["x", "x", "x"], right=[None, None, "y"])
    source = make_df(spark, key="abd", left=["x", None, "x"], right=[None, "x", "y"])
    assert to_sorted_tuples(merge.changed_rows(target, source, ["key"]), "key") == [
        ("b",),
        ("d",),
    ]


def test_merge_actions(spark):
    actions = merge.classify_merge_actions(
        make_df(spark, key="abb"), make_df(spark, key="bc"), ["key"]
    )
    labelled_df = merge.with_merge_actions(make_df(spark, key="abc"), actions)
    assert to_sorted_tuples(labelled_df) == [
        ("a", "kept"),
        ("b", "updated"),
        ("c", "inserted"),
    ]


def test_merge_conflicts_are_resolved_by_arrival_order(spark):
    target = make_df(
        spark, key=["original", "older", "same", "newer"], arrival=[None, 1, 5, 9]
    )
    source = make_df(
        spark, key=["original", "older", "same", "newer", "absent"], arrival=[5] * 5
    )
    last_arrival_keys = to_sorted_tuples(
        merge.last_arrival_wins(target, source, ["key"]), "key"
    )
    first_arrival_keys = to_sorted_tuples(
        merge.first_arrival_wins(target, source, ["key"]), "key"
    )
    assert last_arrival_keys == [("absent",), ("older",), ("original",)]
    assert first_arrival_keys == [("absent",), ("newer",)]


def test_parses_only_well_formed_json(spark):
    # The malformed JSON strings are synthetic test data.
    expected = {
        '{"a":1,"b":"x"}': {"a": 1, "b": "x"},
        '{"a":"?","b":"x"}': {"a": None, "b": "x"},
    }
    expected |= dict.fromkeys(['{"a":1,"b":', '{"a":1', '{"a":1} x', "{'a':1}", ""])
    expected |= dict.fromkeys(['[{"a":1}]', "7"])
    parsed_df = with_parsed_json(
        make_df(spark, text=expected), "value", "text", "struct<a: int, b: string>"
    )
    assert dict(to_sorted_tuples(parsed_df)) == expected


def test_daily_totals_fill_missing_dates_and_exclude_dates_outside_range(spark):
    dates = [
        parse_date("2026-02-27"),
        parse_date("2026-03-01"),
        parse_date("2026-03-01"),
        None,
    ]
    date_range = days.Days(parse_date("2026-02-28"), parse_date("2026-03-01"))
    totals = days.sum_by_day(
        make_df(spark, day=dates, sold=[1, 2, 3, 4]), "day", date_range
    )
    assert to_sorted_tuples(totals) == [
        (parse_date("2026-02-28"), 0),
        (parse_date("2026-03-01"), 5),
    ]


def test_trailing_window_counts_calendar_days_not_rows(spark):
    dates = [
        parse_date("2026-01-01"),
        parse_date("2026-01-03"),
        parse_date("2026-01-04"),
    ]
    daily_df = make_df(spark, day=[*dates, None], sold=[1, 10, 100, 1000])
    totals = days.aggregate_trailing_days(
        daily_df, "day", 2, F.sum("sold").alias("sold")
    )
    assert to_sorted_tuples(totals) == list(zip(dates, [1, 11, 110], strict=True))


def test_row_is_superseded_only_by_later_pull_covering_its_date(spark):
    jan_1 = parse_date("2026-01-01")
    jan_2 = parse_date("2026-01-02")
    jan_3 = parse_date("2026-01-03")
    df = make_df(spark, report_date=[jan_1, jan_2, jan_2, jan_3], pulled=[1, 1, 2, 1])
    # The last range ends before it starts, so it covers no dates.
    pulls = make_df(
        spark,
        pulled=[1, 2, 3],
        range_start=[jan_1, jan_2, jan_3],
        range_end=[jan_2, jan_2, jan_1],
    )
    current_df = days.drop_superseded(df, pulls, "pulled")
    assert to_sorted_tuples(current_df) == [(jan_1, 1), (jan_2, 2), (jan_3, 1)]


def reference_sessionize(times: list, max_gap: timedelta) -> list[tuple]:
    sessions = []
    for time in sorted(times):
        if sessions and time - sessions[-1][-1] <= max_gap:
            sessions[-1].append(time)
        else:
            sessions.append([time])
    return [(session[0], session[-1], len(session)) for session in sessions]


@pytest.mark.parametrize("start", ["2026-03-01 23:55", "1969-12-31 23:55"])
@pytest.mark.parametrize("gap", [timedelta(0), timedelta(seconds=10)])
@pytest.mark.parametrize("period_slots", [1, 5, 4096])
def test_bursts_match_reference_sessionization(spark, start, gap, period_slots):
    rng = random.Random(7)
    times_by_key = {
        key: [
            utc_timestamp(start) + timedelta(seconds=rng.randrange(600))
            for _ in range(60)
        ]
        for key in range(30)
    }
    keys, times = zip(
        *((key, time) for key in times_by_key for time in times_by_key[key]),
        strict=True
    )
    bursts = find_bursts(
        make_df(spark, key=keys, time=times), ["key"], "time", gap, period_slots
    )
    expected = [
        (key, *session)
        for key in times_by_key
        for session in reference_sessionize(times_by_key[key], gap)
    ]
    assert sorted(to_sorted_tuples(bursts)) == expected


def test_connected_components_match_reference_label_propagation(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [
        *zip(chain, chain[1:]),
        *((node, 999) for node in range(500, 700)),
        (5000, 5000),
    ]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    src_nodes, dst_nodes = zip(*edges, (None, 1), strict=True)
    components = connected_components(
        make_df(spark, a=src_nodes, b=dst_nodes), "a", "b"
    )
    assert sorted(to_sorted_tuples(components)) == sorted(
        (n, root) for n, root in labels.items() if n != root
    )
