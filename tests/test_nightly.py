from pathlib import Path

import pytest

from gatetally.jobs import queries as jobs
from gatetally.plans import queries as plans
from gatetally.quality import queries as quality
from gatetally.quality.monitor import read_warehouse_logs
from gatetally.reports import queries as reports
from gatetally.statements import build_statement
from gatetally.storage.warehouse import Warehouse
from gatetally.tables import analytics
from tests.builders import Stopped, crash_before_commit, to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql

POST_CATCHUP_QUERIES = {
    "raw_tickets": "tickets_after_catchup",
    "raw_transactions": "orders_after_catchup",
    "raw_scans": "scans_after_catchup",
}


@pytest.fixture(scope="module")
def built(spark, tiny_dir, tmp_path_factory) -> Warehouse:
    """Build a warehouse with two nightly runs, the first of which resumes after two crashes."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    for spec in (analytics.FACT, analytics.CAMPAIGNS):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            crash_before_commit(patch, spec)
            jobs.nightly_run(spark, tiny_dir, root)
        assert not Path(root, "outbox").exists()
    expected = run_sql(tiny_dir, build_statement("mart_totals", **POST_CATCHUP_QUERIES))
    for _ in range(2):
        assert_same_rows(jobs.nightly_run(spark, tiny_dir, root), expected)
    return Warehouse(spark, root)


def test_restart_skips_completed_stages_and_logs_every_outcome(built):
    outcomes = read_warehouse_logs(built).groupBy("job", "state").count()
    stages = "campaign capacity catchup digest fact nightly revenue upkeep web_ingest".split()
    failures = {("fact", "FAILED", 1), ("campaign", "FAILED", 1)}
    assert (
        set(to_sorted_tuples(outcomes))
        == {(stage, "SUCCEEDED", 2) for stage in stages} | failures
    )
    assert (
        quality.job_monitor(built.spark, built.path()).select("job").distinct().count()
        == 6
    )


@pytest.mark.parametrize(
    "query", [reports.revenue_overview, plans.daily_web_summary, plans.campaign_summary]
)
def test_warehouse_reports_match_reference_sql(spark, built, tiny_dir, query):
    expected = run_sql(
        tiny_dir, build_statement(query.__name__, **POST_CATCHUP_QUERIES)
    )
    assert_same_rows(query(spark, built.path()), expected)


def test_warehouse_report_reads_only_mart_with_partition_pruning(spark, built, capsys):
    overview = reports.revenue_overview(spark, built.path())
    assert all("/daily_revenue_summary/" in file for file in overview.inputFiles())
    overview.explain("formatted")
    assert "PartitionFilters: [isnotnull(report_date" in capsys.readouterr().out
