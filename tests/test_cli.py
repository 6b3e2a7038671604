"""The command line lists and runs jobs."""

from __future__ import annotations

import os
import tempfile

from reeltally import cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    for name in ("curate_movies", "bar_revenue_by_director", "clean_text", "stream_catalog_latest", "curated_movies"):
        assert name in names


def test_run_writes_the_result(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert cli.main(["run", "bar_revenue_by_director", "--input", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == cli.available_jobs()["bar_revenue_by_director"](spark, small).count()


def test_unknown_job_is_refused():
    assert cli.main(["run", "no_such_job", "--input", "."]) == 2
