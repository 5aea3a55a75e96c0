import pytest

from tablewright import session


def test_overlapping_settings_are_restored_when_last_context_exits(spark):
    first, second = (
        session.session_settings(spark, {"test.setting": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("test.setting") == "on"
    assert spark.conf.get("test.setting", None) is None


def test_scratch_paths_are_unique_and_under_checkpoint_directory(spark):
    shared_dir = session.shared_folder(spark)
    assert shared_dir == spark.conf.get(session.CHECKPOINT_SETTING, shared_dir)
    assert session.new_scratch_path(spark, "x").startswith(shared_dir)
    assert session.new_scratch_path(spark, "x") != session.new_scratch_path(spark, "x")


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        session.shared_folder(spark)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.group", "nightly")
    results = session.map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("test.group")), [1, 2], workers=2
    )
    assert results == [(1, "nightly"), (2, "nightly")]
