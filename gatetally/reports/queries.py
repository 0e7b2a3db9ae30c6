"""Report entry points, each reading from an input directory or a warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gatetally.defaults import AS_OF
from gatetally.operators.days import Days
from gatetally.operators.joins import union_by_name
from gatetally.plans.model import open_model
from gatetally.reports import attendance, digest, finance, sales
from gatetally.sources.landing import LandingReader
from gatetally.sources.sheets import partner_list
from gatetally.tables import landed, reference

YEAR_TO_DATE = Days.year_to_date(AS_OF)
YEAR_TO_NEXT_WEEK = Days(YEAR_TO_DATE.first, YEAR_TO_DATE.last + timedelta(7))


def revenue_by_channel(
    spark: SparkSession, data_dir: str, days: Days = YEAR_TO_DATE
) -> DataFrame:
    """Return revenue after commission per sales channel for a date range."""
    return sales.revenue_by_channel(open_model(spark, data_dir).fact, days)


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by net revenue, with revenue share, commission and net revenue per ticket."""
    return sales.partner_scorecard(open_model(spark, data_dir).fact)


def top_shops(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` private shops by net revenue for each month."""
    return sales.top_shops(open_model(spark, data_dir).wide_fact, count)


def revenue_overview(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return gross and net revenue for the last 30 days, with net split by partner type."""
    return sales.revenue_overview(
        open_model(spark, data_dir).sales, Days.before(as_of, 30)
    )


def channel_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return total and complimentary ticket counts by partner type for the last 90 days."""
    return sales.channel_trend(open_model(spark, data_dir).fact, Days.before(as_of, 90))


def partner_rate_restatement(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Restate historical net revenue using the partner list in the landing directory.

    If `data_dir` is a warehouse, pass the landing directory as `input_dir`.
    """
    model = open_model(spark, data_dir)
    return sales.rate_restatement(
        model.tickets,
        model.read(reference.TICKET_TYPES),
        model.read(reference.PARTNERS),
        partner_list(
            LandingReader(spark, input_dir or data_dir).read(landed.FILE_LINES)
        ),
        model.venue,
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily net revenue with the previous week and assign a traffic-light status."""
    return finance.revenue_trend(open_model(spark, data_dir).sales)


def revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales year over year, across the legacy and current systems."""
    return finance.revenue_history(open_model(spark, data_dir).all_time_fact)


def budget_pacing(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare month-to-date sales, attendance and revenue with budget for each day of the year."""
    model = open_model(spark, data_dir)
    budgets = model.budgets.withColumnRenamed("budget_date", "report_date")
    return finance.budget_pacing(
        union_by_name(model.sold_and_admitted, budgets), Days.year_to_date(as_of)
    )


def daily_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily collected, owed, pending, disputed and refunded amounts, plus refund payouts."""
    return finance.daily_cashflow(open_model(spark, data_dir).fact)


def redemption_vs_sales(
    spark: SparkSession, data_dir: str, days: Days = YEAR_TO_NEXT_WEEK
) -> DataFrame:
    """Compare daily ticket sales with redemptions."""
    return attendance.redemption_vs_sales(
        open_model(spark, data_dir).sold_and_admitted, days
    )


def redemption_by_channel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return redemptions and no-shows per sales channel."""
    return attendance.redemption_by_channel(open_model(spark, data_dir).fact, as_of)


def redemption_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in days between ticket purchase and redemption."""
    return attendance.redemption_lag(open_model(spark, data_dir).fact)


def capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare check-ins with capacity per show and day."""
    model = open_model(spark, data_dir)
    return attendance.capacity_utilisation(model.fact, model.read(reference.SHOWS))


def scanner_issues(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    limit: int = 5,
    days: int = 7,
) -> DataFrame:
    """Return recently admitted tickets whose high scan count suggests a faulty scanner."""
    recent_model = open_model(spark, data_dir).around(
        scanned=[Days(as_of - timedelta(days))]
    )
    return attendance.scanner_issues(recent_model.fact, as_of, limit, days)


def timeslot_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, attendance and arrival offsets per time slot, for staff planning."""
    return attendance.slot_attendance(open_model(spark, data_dir).fact)


def venue_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and attendance per venue and day."""
    return attendance.venue_daily_totals(open_model(spark, data_dir).wide_fact)


def digest_breakdowns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the previous day's sales by show and by channel bucket for the morning digest."""
    previous_day_model = open_model(spark, data_dir).around(
        bought=[Days.before(as_of, 1)]
    )
    return digest.breakdowns(previous_day_model.fact, as_of)
