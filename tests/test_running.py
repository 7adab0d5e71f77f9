"""Tests for the CLI and the storage location of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import assert_matches_sql
from tickbook import cli
from tickbook.session import temporary_settings
from tickbook.storage import scratch_folder, get_shared_folder, stage


def test_query_result_is_written_as_table(spark, odd_dir, tmp_path):
    cli.main(["--show", "0", "query", "half_scores", odd_dir, str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/half_scores.parquet"), "half_scores", odd_dir
    )


def test_job_accepts_directory_arguments_and_prints_result(
    spark, odd_dir, tmp_path, capsys
):
    cli.main(["recording_sync", odd_dir, odd_dir, str(tmp_path)])
    assert "late.dem" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_scratch_folder_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "kept").touch()
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), scratch_folder(spark, "x") as scratch:
            assert stage(spark.range(3), scratch).count() == 3
            assert Path(scratch).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_shared_folder_warns_about_local_path_on_cluster(spark):
    cluster_session = Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    cluster_session.conf.get.return_value, cluster_session.sparkContext.master = (
        "/mnt/shared",
        "yarn",
    )
    with pytest.warns(UserWarning, match="same volume"):
        assert get_shared_folder(cluster_session) == "/mnt/shared"
