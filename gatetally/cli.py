"""Run a job or a report. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from gatetally.audience import queries as audience
from gatetally.jobs import queries as jobs
from gatetally.jobs.web import search_days, web_days
from gatetally.operators.days import Days
from gatetally.plans import queries as plans
from gatetally.quality import queries as quality
from gatetally.reports import queries as reports
from gatetally.session import build_session
from gatetally.sources import queries as sources
from gatetally.streaming import queries as streaming
from gatetally.streaming.runner import Pace
from gatetally.venue import DEFAULT_VENUE

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, streaming, sources, plans, reports, quality, audience)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

# Scheduled loads default to recent days, whereas a direct call would load all landed data.
_SCHEDULED_RANGES = {
    jobs.web_analytics_ingest: web_days,
    jobs.search_ingest: search_days,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser(datetime.now(UTC)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gatetally").setLevel(logging.INFO)
    result = options.function(
        build_session(options.master), options.data_dir, **options_to_kwargs(options)
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=40)


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build the argument parser. Run date and timestamp parameters default to `now`."""
    today = now.astimezone(ZoneInfo(DEFAULT_VENUE.time_zone)).date()
    parser = argparse.ArgumentParser(prog="gatetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument(
            "data_dir", help="a folder of input tables, or a built warehouse"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit gives none"
        )
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to show"
        )
        for parameter in _get_command_parameters(function):
            _add_option(subparser, parameter)
        if function in _SCHEDULED_RANGES:
            subparser.add_argument(
                "--days", type=int, help="load this many of the latest days"
            )
        subparser.set_defaults(
            function=function, today=today, as_of=today, at=now, until=now
        )
    return parser


def options_to_kwargs(options: argparse.Namespace) -> dict[str, object]:
    """Convert parsed options to keyword arguments for the command's function."""

    def resolve_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Pace:
            return Pace(options.files_per_batch, options.every)
        if parameter.annotation is not Days:
            return getattr(options, parameter.name)
        if get_date_range := _SCHEDULED_RANGES.get(options.function):
            return get_date_range(
                options.today, options.start, options.end, options.days
            )
        year_to_date = Days.year_to_date(options.today)
        return Days(
            options.start or year_to_date.first, options.end or year_to_date.last
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_command_parameters(options.function)
    }


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    _spark, _data_dir, *parameters = inspect.signature(function).parameters.values()
    return parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type is Days:
        parser.add_argument("--start", type=date.fromisoformat, help="the first day")
        parser.add_argument("--end", type=date.fromisoformat, help="the last day")
    elif param_type is Pace:
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    elif parameter.name == "output_dir":
        parser.add_argument(
            flag, required=True, help="the warehouse that the job changes"
        )
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        converters = {
            date: date.fromisoformat,
            datetime: _instant,
            timedelta: _seconds,
            str | None: str,
        }
        parser.add_argument(
            flag, type=converters.get(param_type, param_type), default=parameter.default
        )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
