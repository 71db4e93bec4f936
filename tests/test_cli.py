"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import os
import tempfile

import pytest

from marquee.__main__ import jobs, main


def test_every_job_is_reachable_by_qualified_name():
    table = jobs()
    assert "revenue.movie_revenue_summary" in table and "movie_revenue_summary" in table
    assert len([k for k in table if "." in k]) >= 70


def test_runner_writes_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "genres")
    main(["catalog.genre_list", small_dir, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(small_dir, "genres.parquet")).count()


def test_runner_rejects_unknown_job(small_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", small_dir, "/nonexistent/out"])
