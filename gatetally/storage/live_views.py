"""Spark SQL temp views that refresh when their underlying tables change.

A DataFrame is pinned to the table versions it was created from, so each view's definition is stored
and re-evaluated whenever this application commits to one of those tables. Call `refresh_views` to
pick up commits from other applications.
"""

from collections.abc import Callable, Collection
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class _View(NamedTuple):
    define: Callable[[], DataFrame]
    tables: Collection[str]


_views: dict[tuple[SparkSession, str], _View] = {}
_views_lock = RLock()


def register_view(
    name: str, build_df: Callable[[], DataFrame], table_locations: Collection[str] = ()
) -> DataFrame:
    """Register `build_df()` as a temp view that refreshes when any of the given tables changes."""
    with _views_lock:
        df = build_df()
        df.createOrReplaceTempView(name)
        _views[df.sparkSession, name] = _View(build_df, table_locations)
    return df


def notify_table_changed(location: str) -> None:
    with _views_lock:
        for (_, name), view in _views.items():
            if location in view.tables:
                view.define().createOrReplaceTempView(name)


def refresh_views(spark: SparkSession) -> None:
    """Recreate all of a session's registered views against the latest table versions."""
    with _views_lock:
        for (session, name), view in _views.items():
            if session is spark:
                view.define().createOrReplaceTempView(name)
