"""Parsing for manually maintained files: budgets, reseller prices, and partner and show lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from gatetally.functions.parsing import (
    parse_month_day,
    parse_sheet_amount,
    parse_sheet_count,
)
from gatetally.operators.dedup import latest_by
from gatetally.sources.text_lines import parse_csv_rows, parse_json_array

PARTNER_LIST = "partner_list.json"
SHOW_LIST = "show_list.json"
CHANNEL_ID_PREFIX = "sch_"

_PARTNER_FIELDS = (
    "sales_channel_id: string, partner_name: string, partner_type: string,"
    " connection_type: string, commission_rate: double, net_multiplier_adult: double,"
    " net_multiplier_other: double, notes: string"
)
_SHOW_FIELDS = (
    "event_id: string, event_name: string, daily_capacity: bigint, is_active: boolean,"
    " notes: string"
)


def daily_budgets(file_lines: DataFrame, year: int) -> DataFrame:
    """Join the sales and attendance budgets, returning one row per date in either sheet."""
    sales_budget = _parse_budget_sheet(file_lines, "budget_tickets.csv", year, width=10)
    attendance_budget = _parse_budget_sheet(
        file_lines, "budget_redemptions.csv", year, width=5
    )
    return (
        sales_budget.alias("sales")
        .join(attendance_budget.alias("visits"), "budget_date", "full")
        .select(
            "budget_date",
            parse_sheet_count(col("sales.cell5")).alias("budgeted_tickets_sold"),
            parse_sheet_count(col("visits.cell5")).alias("budgeted_redemptions"),
            parse_sheet_amount(col("sales.cell10")).alias("budgeted_net_revenue"),
        )
    )


def _parse_budget_sheet(
    file_lines: DataFrame, file_name: str, year: int, width: int
) -> DataFrame:
    """Return the last complete row per valid date, dropping totals and blank or short lines."""
    df = parse_csv_rows(file_lines, file_name, header_lines=2, width=width)
    dated_df = df.withColumn("budget_date", parse_month_day(col("cell1"), year))
    valid_df = dated_df.filter(
        col("budget_date").isNotNull() & (col("cell_count") >= width)
    )
    return latest_by(valid_df, ["budget_date"], "line_no")


def partner_rates(file_lines: DataFrame) -> DataFrame:
    """Parse price sheet rows that have a partner name. Multipliers are net price / retail price."""

    def parse_amount(cell_no: int) -> Column:
        return parse_sheet_amount(col(f"cell{cell_no}"))

    channel_id = col("cell5")
    df = parse_csv_rows(file_lines, "partner_rates.csv", header_lines=1, width=13)
    return df.filter("cell3 IS NOT NULL").select(
        "line_no",
        col("cell3").alias("partner_name"),
        col("cell2").alias("connection_type"),
        when(channel_id.startswith(CHANNEL_ID_PREFIX), channel_id).alias(
            "sales_channel_id"
        ),
        (parse_amount(7) / 100).alias("commission_rate"),
        try_divide(parse_amount(10), parse_amount(12)).alias("net_multiplier_adult"),
        try_divide(parse_amount(11), parse_amount(13)).alias("net_multiplier_other"),
    )


def partner_list(file_lines: DataFrame) -> DataFrame:
    """Return the configured partners, keeping the last entry for each sales channel."""
    partners = parse_json_array(file_lines, PARTNER_LIST, _PARTNER_FIELDS)
    return _deduplicate_entries(partners, "sales_channel_id").withColumn(
        "is_active", lit(True)
    )


def show_list(file_lines: DataFrame) -> DataFrame:
    """Return the configured shows, with `is_active` defaulting to true."""
    shows = _deduplicate_entries(
        parse_json_array(file_lines, SHOW_LIST, _SHOW_FIELDS), "event_id"
    )
    return shows.fillna({"is_active": True})


def _deduplicate_entries(entries: DataFrame, key: str) -> DataFrame:
    return latest_by(entries.filter(col(key).isNotNull()), [key], "position").drop(
        "position"
    )
