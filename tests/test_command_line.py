"""Tests for the command-line interface and its Spark session helpers."""

from types import SimpleNamespace

import pytest

from cohortlens import session
from cohortlens.__main__ import main
from cohortlens.jobs.catalog import JOBS
from cohortlens.operators.checks import RowCheck
from cohortlens.plans.checks import DECLARED_CHECKS
from cohortlens.sources.warehouse import Warehouse


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.__main__.build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_is_published_to_output_dir(spark, worked_dir, output_dir):
    assert (
        main(["cohort_by_year", "--data-dir", worked_dir, "--output-dir", output_dir])
        == 0
    )
    assert Warehouse(spark, output_dir).read("cohort_by_year").collect() == [(2023, 6)]


def test_report_reads_from_warehouse_dir(spark, worked_dir, output_dir):
    main(["cohort_profile", "--data-dir", worked_dir, "--output-dir", output_dir])
    assert (
        main(
            [
                "cohort_by_year",
                "--warehouse-dir",
                output_dir,
                "--output-dir",
                output_dir,
            ]
        )
        == 0
    )
    assert Warehouse(spark, output_dir).read("cohort_by_year").collect() == [(2023, 6)]


def test_job_parameters_are_exposed_as_cli_options(capsys, worked_dir, output_dir):
    filters = ["--years", "[2023]", "--regions", '["Mayotte"]', "--genders", "null"]
    main(
        [
            "slice_unified_mart",
            "--data-dir",
            worked_dir,
            "--output-dir",
            output_dir,
            *filters,
        ]
    )
    stdout = capsys.readouterr().out
    assert "Mayotte" in stdout and "DROM" not in stdout


def test_failed_check_returns_nonzero_exit_code(
    capsys, monkeypatch, worked_dir, output_dir
):
    monkeypatch.setitem(
        DECLARED_CHECKS,
        "cohort_profile",
        [RowCheck("large_cell", "nb_etudiants", "nb_etudiants < 5")],
    )
    assert (
        main(
            [
                "run_declared_checks",
                "--data-dir",
                worked_dir,
                "--output-dir",
                output_dir,
            ]
        )
        == 1
    )
    assert "large_cell" in capsys.readouterr().err


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        Warehouse(spark).root.startswith(shared_dir)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_session)


def test_default_settings_do_not_override_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.default_settings(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
