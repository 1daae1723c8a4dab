"""The command line lists jobs and writes a job's result as a new version."""

from __future__ import annotations

import os

from runwright.__main__ import jobs, main
from tests.conftest import data_dir


def test_writes_a_version(spark, tmp_path, capsys):
    assert main(["write", "detect_language", data_dir("sf0.001"), str(tmp_path)]) == 0
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert os.path.isdir(path) and spark.read.parquet(path).count() > 0


def test_unknown_job():
    assert main(["show", "no_such_job", "x"]) == 2
