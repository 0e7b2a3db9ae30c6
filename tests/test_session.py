from types import SimpleNamespace

import pytest

from gatetally import session


def test_staged_dataframe_is_written_to_checkpoint_dir(spark):
    staged_df = session.staged(spark.range(5))
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert staged_df.count() == 5
    assert all(checkpoint_dir in file for file in staged_df.inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)


def test_tune_session_preserves_explicit_config(spark, settings):
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "9"})
    session.tune_session(spark)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
