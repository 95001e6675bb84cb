"""Intermediate results are staged in the shared directory, and caches are released."""

from types import SimpleNamespace

import pytest

from fitmill import storage, workspace
from fitmill.errors import InputError, SetupError
from fitmill.operators import frames
from fitmill.sources.tables import read_table


def mock_session_without_shared_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=sc)


@pytest.mark.parametrize("stage", [workspace.stage, workspace.stage_and_release])
def test_staged_tables_are_written_to_shared_dir(spark, stage):
    staged_df = stage(spark.range(3).distinct())
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_cleanup_removes_intermediates_but_keeps_result_and_existing_tables(spark):
    existing_df = workspace.stage(spark.range(3))
    files = {}

    def build_inner():
        intermediate_df = workspace.stage(existing_df.union(existing_df))
        files["working"] = intermediate_df.inputFiles()[0]
        return intermediate_df

    def build_outer():
        inner_df = workspace.stage_result_and_cleanup(build_inner)
        files["between"] = inner_df.inputFiles()[0]
        assert not storage.exists(spark, files["working"])
        return inner_df.union(existing_df)

    assert workspace.stage_result_and_cleanup(build_outer).count() == 9
    assert not storage.exists(spark, files["between"])
    assert existing_df.count() == 3


def test_dir_not_created_by_session_is_never_removed(spark, tmp_path):
    storage.remove_session_folder(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_session_without_shared_dir(master))


def test_cache_is_released_on_error_unless_owned_by_caller(spark):
    df = spark.range(5)
    with pytest.raises(ZeroDivisionError), workspace.cached(df):
        with workspace.cached(df):
            assert df.count() == 5
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_repartitions_only_inputs_with_too_few_partitions(
    spark, data_root, awkward_dir
):
    single_file_df = read_table(spark, str(data_root / "sf0.1"), "trips")
    repartitioned_df = frames.repartition_small_input(single_file_df)
    assert (
        repartitioned_df is not single_file_df
        or spark.sparkContext.defaultParallelism < 3
    )
    assert repartitioned_df.count() == single_file_df.count()
    multi_file_df = read_table(spark, awkward_dir, "trips")
    assert frames.repartition_small_input(multi_file_df) is multi_file_df


def test_collect_bounded_rejects_oversized_catalog(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_CATALOG_ROWS", 10)
    assert len(frames.collect_bounded(spark.range(10), "models")) == 10
    with pytest.raises(InputError, match="over 10 models"):
        frames.collect_bounded(spark.range(11), "models")
