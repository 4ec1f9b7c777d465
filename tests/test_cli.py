"""Tests for the command-line interface."""

import pytest

from starloom.catalog import get_all_jobs
from starloom.cli import main
from starloom.plans.users.habits import user_sessions
from tests.compare import assert_matches_definition


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    main(["user_sessions", "--source", awkward_dir, "--output", f"{tmp_path}/sessions"])
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/sessions"), user_sessions, awkward_dir
    )
