"""Web analytics reports: field order in landed rows and typed table specs for the raw layer."""

from dataclasses import dataclass

from pyspark.sql.types import StructField

from gatetally.storage.spec import (
    Partitioning,
    TableSpec,
    count,
    day,
    timestamp,
    number,
    integer,
    text,
)

# Metrics with fractional values; all others are integer counts.
_DECIMAL_METRICS = frozenset(
    {
        "avg_session_duration",
        "bounce_rate",
        "conversions",
        "engagement_rate",
        "purchase_revenue",
        "user_engagement_duration",
    }
)

# Report rows are daily aggregates, and a daily load only appends to its monthly partition.
_MONTHLY_LAYOUT = {
    "partitioning": Partitioning("report_date", monthly=True),
    "cluster_by": ("report_date",),
}


@dataclass(frozen=True)
class Report:
    """A report's dimensions (excluding the leading date) and metrics, both in feed order."""

    name: str
    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]

    @property
    def metric_fields(self) -> tuple[StructField, ...]:
        return tuple(
            (number if m in _DECIMAL_METRICS else count)(m) for m in self.metrics
        )


def _build_report(name: str, dimensions: str, metrics: str) -> Report:
    return Report(name, tuple(dimensions.split()), tuple(metrics.split()))


def _report_table_spec(report: Report, description: str) -> TableSpec:
    fields = (
        count("row_id", "The landed row that this was decoded from.", required=True),
        count("property_id", "The tracked site."),
        day("report_date", required=True),
        *map(text, report.dimensions),
        *report.metric_fields,
        timestamp("pulled_at"),
        text("batch_id"),
    )
    return TableSpec(
        "raw", f"web_{report.name}", description, fields, ("row_id",), **_MONTHLY_LAYOUT
    )


SESSIONS = _build_report(
    "sessions",
    "source medium campaign default_channel_group device_category country city landing_page",
    "sessions engaged_sessions total_users new_users page_views avg_session_duration bounce_rate"
    " conversions event_count",
)
PURCHASES = _build_report(
    "purchases",
    "transaction_id source medium campaign default_channel_group device_category country city",
    "items_purchased purchase_revenue",
)
OVERVIEW = _build_report(
    "overview",
    "",
    "active_users active_1_day_users active_7_day_users active_28_day_users total_users new_users"
    " sessions engaged_sessions avg_session_duration page_views",
)
OVERVIEW_EXTRA = _build_report(
    "overview_extra",
    "",
    "engagement_rate conversions user_engagement_duration event_count total_users new_users",
)
PAGES = _build_report(
    "pages",
    "page_path page_title",
    "page_views active_users new_users engaged_sessions avg_session_duration bounce_rate"
    " conversions event_count",
)
TECHNOLOGY = _build_report(
    "technology",
    "device_category operating_system browser screen_resolution",
    "sessions total_users new_users engaged_sessions avg_session_duration bounce_rate conversions",
)
ACQUISITION = _build_report(
    "acquisition",
    "first_user_source first_user_medium first_user_campaign first_user_channel_group",
    "new_users total_users sessions engaged_sessions conversions user_engagement_duration",
)
REPORTS = (
    SESSIONS,
    PURCHASES,
    OVERVIEW,
    OVERVIEW_EXTRA,
    PAGES,
    TECHNOLOGY,
    ACQUISITION,
)

# The API limits metrics per report, so the overview is fetched in two parts. This combines them.
_FULL_OVERVIEW = _build_report(
    "overview",
    "",
    "active_users active_1_day_users active_7_day_users active_28_day_users total_users new_users"
    " returning_users sessions engaged_sessions engagement_rate avg_session_duration page_views"
    " conversions user_engagement_duration event_count",
)

REPORT_TABLES = {
    SESSIONS: _report_table_spec(
        SESSIONS, "Site traffic per day, origin, device, place and landing page."
    ),
    PURCHASES: _report_table_spec(
        PURCHASES, "Web purchases under each campaign that they are credited to."
    ),
    OVERVIEW: _report_table_spec(
        _FULL_OVERVIEW, "Users, sessions and engagement per day and site."
    ),
    PAGES: _report_table_spec(PAGES, "Views and engagement per day and site page."),
    TECHNOLOGY: _report_table_spec(
        TECHNOLOGY, "Sessions per day, device, system, browser and screen."
    ),
    ACQUISITION: _report_table_spec(
        ACQUISITION, "Users per day and the origin of their first visit."
    ),
}

SEARCH = TableSpec(
    "raw",
    "search_performance",
    "Appearances in search results per day, query, page, device and country.",
    (
        count("page_id", "The landed page that this was decoded from.", required=True),
        integer("item_no", "The row's place on that page.", required=True),
        day("report_date", required=True),
        *map(text, ("query", "page", "device", "country")),
        *map(count, ("clicks", "impressions")),
        *map(number, ("ctr", "avg_position")),
        text("ingestion_batch_id"),
    ),
    key=("page_id", "item_no"),
    bookkeeping=(timestamp("pulled_at", "When the page was fetched."),),
    **_MONTHLY_LAYOUT,
)


def _pull_table_spec(name: str) -> TableSpec:
    fields = (timestamp("pulled_at"), day("range_start"), day("range_end"))
    description = (
        "The days that each applied pull asked for, so that no late one overrides it."
    )
    return TableSpec(
        "raw", name, description, fields, tuple(column.name for column in fields)
    )


REPORT_PULLS = _pull_table_spec("web_pulls")
SEARCH_PULLS = _pull_table_spec("search_pulls")

TABLES = (*REPORT_TABLES.values(), SEARCH)
