"""Parsing for the legacy ticketing system's spreadsheet export."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gatetally.functions.parsing import decimal_number, parse_sheet_timestamp
from gatetally.functions.text import clean_cell, email_hash, null_if_empty
from gatetally.operators.decoding import with_pushdown_barrier
from gatetally.tables.landed import LEGACY_MONEY_CELLS
from gatetally.tables.raw import LEGACY_ACTIONS

_PASSTHROUGH_COLUMNS = ("row_id", "source_sheet")


def parse_actions(audit: DataFrame) -> DataFrame:
    """Trim and cast the cells of every audit row, hash the email address and drop the name."""
    trimmed_cols = {
        name: clean_cell(name)
        for name in audit.columns
        if name not in _PASSTHROUGH_COLUMNS
    }
    hashed_cols = {"identity_email_hash": email_hash(null_if_empty("identity_email"))}
    money_cols = {name: decimal_number(col(name)) for name in LEGACY_MONEY_CELLS}
    df = audit.withColumns(trimmed_cols | hashed_cols)
    df = with_pushdown_barrier(
        df, "occurred_on", parse_sheet_timestamp(col("occurred_on"))
    )
    df = df.withColumns(
        money_cols | {"session_time": parse_sheet_timestamp(col("session_time"))}
    )
    return df.select(LEGACY_ACTIONS.columns)


def is_before_cutover(cutover: datetime) -> Column:
    """Return whether an action predates the cutover. A null timestamp counts as before it."""
    return coalesce(col("occurred_on") < cutover, lit(True))


def legacy_actions(audit: DataFrame, cutover: datetime) -> DataFrame:
    """Return parsed actions before the cutover. Later ones also exist in the current system."""
    return parse_actions(audit).filter(is_before_cutover(cutover))
