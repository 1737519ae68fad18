"""The command-line entry lists every job and runs one."""

import os
import tempfile

from marquee import __main__ as cli


def test_lists_jobs_taking_a_session_and_a_folder():
    names = cli.job_names()
    assert "genre_roi" in names and "build_star_schema" in names and "output_folder" not in names


def test_runs_a_job_into_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "roi")
    cli.main(["genre_roi", sf0001, "--out", out])
    assert spark.read.parquet(out).columns == ["genre_id", "name", "movies", "revenue", "budget", "roi"]
