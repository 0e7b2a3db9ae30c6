import hashlib
import sys

from pyspark.sql.functions import col, lit

from gatetally.functions import dates, numbers, parsing, rules, text
from tests.builders import evaluate_expression, utc_timestamp, parse_date


def test_local_date_handles_daylight_saving(spark):
    expected = {
        utc_timestamp("2026-01-15 04:59:59"): parse_date("2026-01-14"),
        utc_timestamp("2026-01-15 05:00:00"): parse_date("2026-01-15"),
        utc_timestamp("2026-03-09 03:59:59"): parse_date("2026-03-08"),
        utc_timestamp("2026-03-09 04:00:00"): parse_date("2026-03-09"),
        utc_timestamp("2026-11-02 04:59:59"): parse_date("2026-11-01"),
        utc_timestamp("1969-12-31 12:00:00"): parse_date("1969-12-31"),
        None: None,
    }
    assert (
        evaluate_expression(spark, dates.local_date("x", "America/New_York"), expected)
        == expected
    )


def test_local_time_formats_hours_and_minutes(spark):
    expected = {
        utc_timestamp("2026-01-15 14:05:59"): "09:05",
        utc_timestamp("2026-07-15 03:30"): "23:30",
        None: None,
    }
    assert (
        evaluate_expression(spark, dates.local_time("x", "America/New_York"), expected)
        == expected
    )


def test_whitespace_matches_unicode_definition():
    python_only_separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - python_only_separators


def test_email_hash_ignores_case_and_padding(spark):
    # The email address is synthetic.
    expected_hash = hashlib.sha256("éva@post.example".encode()).hexdigest()
    expected = {
        "éva@post.example": expected_hash,
        "\t ÉVA@Post.Example\xa0": expected_hash,
        " ": text.EMPTY_EMAIL_HASH,
        None: None,
    }
    assert evaluate_expression(spark, text.email_hash("x"), expected) == expected


def test_parse_sheet_count_keeps_only_digits(spark):
    expected = {" 1,603 ": 1603, "-5": 5, "1,603.5": 16035}
    expected |= dict.fromkeys(["-", "closed", "9" * 30])
    assert (
        evaluate_expression(spark, parsing.parse_sheet_count(col("x")), expected)
        == expected
    )


def test_parse_sheet_amount_keeps_digits_and_decimal_points(spark):
    expected = {
        " $70,389.67 ": 70389.67,
        "21%": 21.0,
        "$-": None,
        "1.2.3": None,
        "n.a.": None,
    }
    assert (
        evaluate_expression(spark, parsing.parse_sheet_amount(col("x")), expected)
        == expected
    )


def test_decimal_parsing_is_strict(spark):
    expected = {"48": 48.0, "-1.5": -1.5, "4.8e1": 48.0, ".5": 0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        ["$48.00", "1,200.00", "NaN", "Infinity", "1d", "0x1p3", "", "1\n"]
    )
    assert (
        evaluate_expression(spark, parsing.decimal_number(col("x")), expected)
        == expected
    )


def test_parse_sheet_timestamp_assumes_utc(spark):
    expected = {
        "1/5/2025 9:03": utc_timestamp("2025-01-05 09:03"),
        "01/05/2025 09:03": utc_timestamp("2025-01-05 09:03"),
        "2025-01-05 09:03:07": utc_timestamp("2025-01-05 09:03:07"),
        "1/5/2025": utc_timestamp("2025-01-05 00:00"),
    }
    expected |= dict.fromkeys(
        ["2/30/2025", "1/5/25", "1/5/2025 24:00", "2025-01-05T09:03:07"]
    )
    assert (
        evaluate_expression(spark, parsing.parse_sheet_timestamp(col("x")), expected)
        == expected
    )


def test_date_parsers_return_null_for_invalid_dates(spark):
    compact = {
        "20260228": parse_date("2026-02-28"),
        "20260230": None,
        "2026228": None,
        "(other)": None,
    }
    iso = {
        "2026-02-28": parse_date("2026-02-28"),
        "2026-02-30": None,
        "2026-2-8": None,
        "2026": None,
    }
    month_day = {
        "2/28": parse_date("2026-02-28"),
        "02/08": parse_date("2026-02-08"),
        "2/29": None,
        "6/3/26": None,
    }
    assert (
        evaluate_expression(spark, parsing.parse_compact_date(col("x")), compact)
        == compact
    )
    assert evaluate_expression(spark, parsing.parse_iso_date(col("x")), iso) == iso
    assert (
        evaluate_expression(spark, parsing.parse_month_day(col("x"), 2026), month_day)
        == month_day
    )


def test_count_csv_cells_includes_empty_cells(spark):
    expected = {
        "": 1,
        "a,,,": 4,
        'a,"1,2",c': 3,
        '"say ""a,b""",c': 2,
        'a 5" nail,b,c"': 3,
    }
    assert (
        evaluate_expression(spark, parsing.count_csv_cells("x"), expected) == expected
    )


def test_live_and_seed_ticket_category_mappings(spark):
    expected = {
        "Adult": ("adult", "adult"),
        "Adult with CHILD": ("child", "adult"),
        "Kids Club": ("other", "youth"),
        "Canada Day": ("ada", "other"),
        "Family Package": ("package", "other"),
        "General Admission": ("adult", "other"),
        "General Admission ": ("other", "other"),
        "Toddler": ("other", "infant"),
        None: ("other", "other"),
    }
    live = evaluate_expression(
        spark, rules.live_ticket_category(col("x"), lit(10.0)), expected
    )
    seed = evaluate_expression(spark, rules.seed_ticket_category(col("x")), expected)
    assert {name: (live[name], seed[name]) for name in expected} == expected
    zero_price_category = rules.live_ticket_category(col("x"), lit(0.0))
    assert evaluate_expression(spark, zero_price_category, ["Adult"]) == {
        "Adult": "comp"
    }


def test_trend_colour_is_yellow_at_exactly_five_percent(spark):
    expected = {
        1.05: "yellow",
        1.051: "green",
        0.95: "yellow",
        0.949: "red",
        None: None,
    }
    colour = rules.trend_colour(numbers.percent_change(col("x"), lit(1.0)))
    assert evaluate_expression(spark, colour, expected) == expected


def test_change_colour_is_grey_for_zero_or_null_baseline(spark):
    expected = {0.0: "grey", None: "grey", 0.1 + 0.2: "green", 0.31: "red"}
    colour = rules.change_colour(numbers.percent_change(lit(0.3), col("x")))
    assert evaluate_expression(spark, colour, expected) == expected
