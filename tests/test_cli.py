"""The command line runs a job by name in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys


def test_cli_runs_a_job_and_shows_rows(data_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-m", "rosterlens", "workplace_list", f"{data_dir}/sf0.001", "kind=F",
         "--show", "20"],
        capture_output=True, text=True, timeout=600, env=env, cwd=repo,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "workplace_code" in done.stdout
    import duckdb

    faculties = duckdb.sql(f"SELECT count(DISTINCT workplace_code) FROM '{data_dir}/sf0.001/workplaces.parquet' "
                           "WHERE workplace_type = 'F'").fetchall()[0][0]
    assert sum(1 for line in done.stdout.splitlines() if line.startswith("|")) == 1 + faculties


def test_cli_rejects_unknown_jobs():
    done = subprocess.run([sys.executable, "-m", "rosterlens", "no_such_job", "/nowhere"],
                          capture_output=True, text=True, timeout=120)
    assert done.returncode != 0
