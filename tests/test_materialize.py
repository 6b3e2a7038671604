"""Build-once tables are rebuilt when an input changes and reused otherwise."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from reeltally.plans import jobs
from reeltally.plans.materialize import input_fingerprint
from reeltally.schemas import CREDITS_COLUMNS


def test_changed_input_gives_new_rows(spark, small):
    folder = tempfile.mkdtemp(prefix="inputs-")
    for name in ("film_catalog", "film_credits", "cpi_monthly"):
        shutil.copyfile(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    paths = [os.path.join(folder, "film_catalog.parquet")]
    before = input_fingerprint(spark, paths)
    first = jobs.curated_rows(spark, folder).count()
    assert jobs.curated_rows(spark, folder).count() == first
    assert input_fingerprint(spark, paths) == before

    # Drop every released film from the catalog: the curated rows must follow.
    catalog = pd.read_parquet(os.path.join(folder, "film_catalog.parquet"))
    catalog.assign(status="Planned").to_parquet(os.path.join(folder, "film_catalog.parquet"))
    assert input_fingerprint(spark, paths) != before
    assert jobs.curated_rows(spark, folder).count() == 0
    assert first > 0


def test_one_large_row_group_is_cleaned_by_several_tasks(spark, tmp_path):
    text = {c: F.sha2(F.concat(F.lit(c), F.col("id").cast("string")), 256) for c in CREDITS_COLUMNS}
    credits = spark.range(20_000).select(*[value.alias(c) for c, value in text.items()])
    credits.coalesce(1).write.parquet(str(tmp_path / "film_credits.parquet"))
    prepared = jobs.prepared_credits(spark, str(tmp_path))
    assert prepared.count() == 20_000
    assert len(prepared.inputFiles()) > 1
