"""Tests that the CLI passes paths and parameters to jobs."""

import pytest

from commitloom.cli import JOBS, main
from commitloom.sources.tables import read_table
from tests.building import balance, read, write_tables


@pytest.mark.parametrize("job", JOBS)
def test_help_shows_job_description(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_audit_accepts_balances_table_path(spark, tmp_path, capsys):
    write_tables(tmp_path, balances=[balance("a", 1.25, 1), balance("b", -0.5, 1)])
    main(["audit_balances", "--table", f"balances={tmp_path}/balances.parquet"])
    assert "0.750000" in capsys.readouterr().out


def test_passes_job_parameters_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, requests=[read(1, 0, "old"), read(2, 11, "new")])
    main(
        [
            "abandoned_transactions",
            "--data",
            data_dir,
            "--cleanup-ms",
            "10",
            "--save",
            f"{data_dir}/result",
        ]
    )
    saved_df = read_table(spark, f"{data_dir}/result").select(
        "transaction_id", "expired"
    )
    assert dict(saved_df.collect()) == {"old": True, "new": False}


def test_stream_checkpoints_to_restart_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, requests=[read(1, 0, "t")])
    path_args = ["--output", f"{data_dir}/out", "--restart", f"{data_dir}/state"]
    main(["stream_count_requests", "--data", data_dir, *path_args])
    assert (tmp_path / "state/progress").is_dir()
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["totals"]


def test_rejects_unknown_table(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["audit_balances", "--table", "balance=somewhere"])
    assert "NAME=PATH" in capsys.readouterr().err
