"""Sessionize timestamped rows into bursts separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, lit, pmod, unix_micros


def find_bursts(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap: timedelta,
    buckets_per_period: int = 4096,
) -> DataFrame:
    """Return `burst_start`, `burst_end` and `size` per key for bursts of rows at most `gap` apart.

    Rows are first grouped into time buckets of width `gap`. Rows in one bucket always share a
    burst, so they are pre-aggregated before the shuffle. Buckets are sorted within periods of
    `buckets_per_period` buckets, which spreads a hot key across tasks. Only bursts at a period
    boundary (at most two per period) are then merged across periods. Rows with a null timestamp
    are excluded.
    """
    gap_micros = gap // timedelta(microseconds=1)
    bucket_micros = max(gap_micros, 1)
    period_micros = bucket_micros * buckets_per_period
    start = unix_micros("burst_start")
    end = unix_micros("burst_end")

    buckets = df.groupBy(
        *keys,
        _floor_to_interval(unix_micros(timestamp_col), bucket_micros).alias("slot")
    ).agg(
        F.min(timestamp_col).alias("burst_start"),
        F.max(timestamp_col).alias("burst_end"),
        count("*").alias("size"),
    )
    buckets = buckets.withColumn("period", _floor_to_interval(start, period_micros))
    bursts = _merge_adjacent_runs(buckets, [*keys, "period"], gap_micros).drop("period")
    is_interior = _floor_to_interval(
        start - gap_micros, period_micros
    ) == _floor_to_interval(end + gap_micros, period_micros)
    return bursts.filter(is_interior).unionByName(
        _merge_adjacent_runs(bursts.filter(~is_interior), keys, gap_micros)
    )


def _floor_to_interval(micros: Column, interval_micros: int) -> Column:
    return micros - pmod(micros, lit(interval_micros))


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], gap_micros: int
) -> DataFrame:
    """Merge consecutive runs at most `gap_micros` apart. Input runs must not overlap."""
    window = Window.partitionBy(*keys).orderBy("burst_start")
    idle_micros = unix_micros("burst_start") - unix_micros(
        lag("burst_end").over(window)
    )
    return (
        runs.withColumn("burst", count_if(idle_micros > gap_micros).over(window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("size").alias("size"),
        )
        .drop("burst")
    )
