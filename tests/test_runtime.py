from types import SimpleNamespace

import pytest

from ebbwatch import runtime
from ebbwatch.sources.database import Database
from ebbwatch.sources.tables import Target
from tests.helpers import SimulatedCrash


def test_checkpoints_and_default_targets_use_shared_folder(spark):
    shared_folder = runtime.get_shared_folder(spark)
    assert Target(spark).folder.startswith(runtime.get_shared_folder(spark))
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_folder_or_database():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        sparkContext=fake_context, conf=SimpleNamespace(get={}.get, getAll={})
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(fake_spark)
    with pytest.raises(ValueError, match="JDBC URL"):
        Database.configured(fake_spark)


def test_parallel_actions_all_finish_before_failure_is_raised(spark):
    def crash():
        raise SimulatedCrash

    counts = []
    with pytest.raises(SimulatedCrash):
        runtime.run_in_parallel(
            spark, crash, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_shuffle_partitions_scale_with_source_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "lines").write_bytes(bytes(5000))
    monkeypatch.setattr(runtime, "SOURCE_BYTES_PER_PARTITION", 10)
    configured_partitions = spark.conf.get(runtime.PARTITIONS_SETTING)

    runtime.tune_shuffle_partitions(spark, str(tmp_path))
    assert spark.conf.get(runtime.PARTITIONS_SETTING) == configured_partitions

    spark.conf.unset(runtime.PARTITIONS_SETTING)
    try:
        runtime.tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(runtime.PARTITIONS_SETTING) == "500"
    finally:
        spark.conf.set(runtime.PARTITIONS_SETTING, configured_partitions)
