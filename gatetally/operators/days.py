"""Date operators: date ranges, gap filling, trailing windows and range replacement."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from gatetally.operators.joins import broadcast_if_small


class Days(NamedTuple):
    """An inclusive date range. Covers all dates by default."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def before(cls, day: date, num_days: int) -> "Days":
        """Return the range of `num_days` days preceding `day`."""
        return cls(day - timedelta(num_days), day - timedelta(1))

    @classmethod
    def year_to_date(cls, as_of: date) -> "Days":
        """Return the year-to-date range for the day before `as_of`."""
        yesterday = as_of - timedelta(1)
        return cls(yesterday.replace(month=1, day=1), yesterday)

    def bounds(self) -> list[Column]:
        """Return both bounds as date literals, cast from strings so that year 1 also works."""
        return [lit(day.isoformat()).cast("date") for day in self]

    def hold(self, date_col: str) -> Column:
        """Return a predicate that is true when `date_col` is within the range."""
        return col(date_col).between(*self.bounds())

    def rows(self, spark: SparkSession, date_col: str) -> DataFrame:
        """Build a date spine with one row per day in column `date_col`."""
        offsets = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(date_col)
        )


ALL_DAYS = Days()

DaySelection = Days | set[date]


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[date]:
    """Collect the distinct non-null dates. The result is bounded regardless of the row count."""
    return {row[0] for row in df.select(date_col).distinct().dropna().collect()}


def in_date_ranges(timestamp_col: str, ranges: Sequence[Days], timezone: str) -> Column:
    """Build a pushdown-friendly predicate for timestamps within any of the local date ranges."""
    ts = col(timestamp_col)
    tz = ZoneInfo(timezone)
    predicate = lit(False)
    for first, last in ranges:
        start_cond = first == date.min or ts >= datetime.combine(first, time.min, tz)
        end_cond = last == date.max or ts < datetime.combine(
            last + timedelta(1), time.min, tz
        )
        predicate |= lit(start_cond) & lit(end_cond)
    return predicate


def sum_by_day(df: DataFrame, date_col: str, date_range: Days) -> DataFrame:
    """Sum all other columns for each day in the range, filling days without data with 0."""
    metric_cols = [name for name in df.columns if name != date_col]
    date_spine = date_range.rows(df.sparkSession, date_col)
    return (
        df.filter(date_range.hold(date_col))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(date_col)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols))
    )


def explode_report_dates(df: DataFrame, *date_cols: str) -> DataFrame:
    """Emit one row per non-null date as `report_date`, with its source column in `dated_by`.

    This lets a single aggregation group by several date columns without a scan for each.
    """
    date_map = create_map(
        *(expr for name in date_cols for expr in (lit(name), col(name)))
    )
    exploded = df.select("*", explode(date_map).alias("dated_by", "report_date"))
    return exploded.filter("report_date IS NOT NULL")


def aggregate_trailing_days(
    df: DataFrame, date_col: str, lookback_days: int, *agg_exprs: Column
) -> DataFrame:
    """For each date in `df`, aggregate over it and the preceding `lookback_days` calendar days.

    `agg_exprs` can reference the `days_back` column, which is 0 for the date itself.
    """
    exploded = df.select(
        "*", explode(sequence(lit(0), lit(lookback_days))).alias("days_back")
    )
    return (
        exploded.filter(col(date_col).isNotNull())
        .groupBy(date_add(date_col, "days_back").alias(date_col))
        .agg(F.min("days_back").alias("_nearest"), *agg_exprs)
        .filter("_nearest = 0")
        .drop("_nearest")
    )


def latest_pull_per_day(pulls: DataFrame, pulled_at_col: str) -> DataFrame:
    """Return `last_pulled_at` for each `report_date` in any pull's `range_start`..`range_end`."""
    min_date, max_date = ALL_DAYS.bounds()
    ranges = pulls.groupBy(
        greatest("range_start", min_date).alias("first"),
        least("range_end", max_date).alias("last"),
    ).agg(F.max(pulled_at_col).alias("last_pulled_at"))
    return (
        ranges.filter(col("first") <= col("last"))
        .select(
            explode(sequence("first", "last")).alias("report_date"), "last_pulled_at"
        )
        .groupBy("report_date")
        .agg(F.max("last_pulled_at").alias("last_pulled_at"))
    )


def drop_superseded(df: DataFrame, pulls: DataFrame, pulled_at_col: str) -> DataFrame:
    """Drop rows whose `report_date` is covered by a later pull.

    The ranges are exploded into one row per day, which turns a range join into an equi-join.
    """
    latest_pulls = broadcast_if_small(latest_pull_per_day(pulls, pulled_at_col))
    joined = df.join(latest_pulls, "report_date", "left")
    return joined.filter(~is_superseded(pulled_at_col)).select(df.columns)


def is_superseded(pulled_at_col: str) -> Column:
    """Check whether a row's date has a later pull. Requires a join to `latest_pull_per_day`."""
    return coalesce(col("last_pulled_at") > col(pulled_at_col), lit(False))
