import inspect

import pyarrow.parquet as pq
import pytest

from gatetally import cli
from gatetally.streaming.runner import Pace
from tests.builders import utc_timestamp, parse_date

# This is still September 9 in the venue's time zone.
NOW = utc_timestamp("2026-09-10 02:00")


def parse_arguments(command: str, *options: str) -> dict:
    has_output_dir = "output_dir" in inspect.signature(cli.COMMANDS[command]).parameters
    argv = [
        command,
        "in",
        *options,
        *(["--output-dir", "out"] if has_output_dir else []),
    ]
    return cli.options_to_kwargs(cli.build_parser(NOW).parse_args(argv))


def test_commands_require_only_directory_arguments():
    for name, function in cli.COMMANDS.items():
        inspect.signature(function).bind("spark", "in", **parse_arguments(name))
    assert "nightly_run" in cli.build_parser(NOW).format_help()


def test_scheduled_run_defaults_use_venue_local_date():
    assert parse_arguments("nightly_run") == {
        "output_dir": "out",
        "as_of": parse_date("2026-09-09"),
    }
    assert parse_arguments("web_analytics_ingest")["days"] == (
        parse_date("2026-09-08"),
        parse_date("2026-09-08"),
    )
    assert parse_arguments("search_ingest")["days"] == (
        parse_date("2026-09-05"),
        parse_date("2026-09-05"),
    )


def test_save_option_writes_result_to_parquet(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "revenue_overview",
            tiny_dir,
            "--as-of",
            "2026-09-01",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == 30
