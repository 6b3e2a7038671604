"""State, tables and outputs across reruns, sessions and changed inputs."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from reeltally.operators import graph
from reeltally.operators.credits import dedupe_credits
from reeltally.plans import jobs, outputs
from reeltally.plans.analytics import fit_budget_revenue_trend
from reeltally.streaming import refresh_stream
from tests.helpers import assert_same_bag

TABLES = ("film_catalog", "film_credits", "cpi_monthly", "catalog_refresh")


def _copy(source: str) -> str:
    folder = tempfile.mkdtemp(prefix="inputs-")
    for name in TABLES:
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_feed_of_part_files_gives_the_rows_of_one_file(spark, odd):
    parts = tempfile.mkdtemp(prefix="feed-")
    spark.read.parquet(f"{odd}/catalog_refresh.parquet").repartition(3).write.parquet(f"{parts}/catalog_refresh.parquet")
    for job in (refresh_stream.stream_catalog_latest_job, refresh_stream.stream_refresh_counts_by_day_job):
        one, many = job(spark, odd).collect(), job(spark, parts).collect()
        assert len(one) > 0
        assert_same_bag(many, one, list(one[0].asDict()))


SESSION = """
import sys
from reeltally.session import build_session
from reeltally.plans import outputs
from reeltally.streaming import refresh_stream as s
from reeltally.sources.workspace import work_dir
shared, folder = sys.argv[1:]
spark = build_session("local[2]", extra={"spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "2"})
rows = s.stream_refresh_counts_by_day_job(spark, folder).count()
batches = len(s.BatchFolders(spark, s.state_dir(spark, "refresh_counts", folder) + "/parts").all_paths())
print("FOUND", rows, batches, outputs.export_curated(spark, folder))
"""


def test_a_new_session_resumes_streams_and_replaces_exports(small):
    shared = tempfile.mkdtemp(prefix="shared-")
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    runs = [
        subprocess.run([sys.executable, "-c", SESSION, shared, small], env=env, capture_output=True, text=True, check=True)
        for _ in range(2)
    ]
    first, second = (r.stdout.split("FOUND", 1)[1].split() for r in runs)
    assert first == second
    assert int(first[0]) > 0 and first[1] == "1"


def test_empty_genre_items_survive_the_export(spark, small):
    row = jobs.curated_rows(spark, small).limit(1).withColumn("genre_new", F.lit(""))
    path = outputs.export_curated(spark, small, row, tempfile.mkdtemp(prefix="export-") + "/movies")
    assert [r.genre_new for r in outputs.read_export(spark, path).collect()] == [""]


def test_views_follow_the_served_table(spark, small, odd):
    outputs.register_views_job(spark, small).collect()
    jobs.serve_movies_job(spark, odd)
    served = jobs.served_rows(spark, odd)
    for name, report in outputs.reports.DASHBOARD_VIEWS.items():
        view = spark.sql(f"SELECT * FROM {name}")
        assert_same_bag(view.collect(), report(served).collect(), view.columns)


def test_replaced_base_dump_starts_the_merge_afresh(spark, odd):
    folder = _copy(odd)
    before = outputs.upsert_catalog_refresh_job(spark, folder).count()
    path = os.path.join(folder, "film_catalog.parquet")
    pd.read_parquet(path).head(5).to_parquet(path)
    ids = spark.read.parquet(path).select("id").union(spark.read.parquet(f"{folder}/catalog_refresh.parquet").select("id"))
    after = outputs.upsert_catalog_refresh_job(spark, folder)
    assert after.count() == ids.distinct().count() < before


def test_csv_and_parquet_inputs_give_the_same_movies(spark, small):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in TABLES[:3]:
        table = spark.read.parquet(f"{small}/{name}.parquet")
        table.write.options(header=True, quote='"', escape='"', emptyValue='""').option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv")
    own = outputs.refresh_movies_end_to_end_job(spark, folder, f"{folder}/out").collect()
    assert os.path.exists(f"{folder}/out/movies.csv")
    expected = jobs.served_rows(spark, small)
    assert_same_bag(own, expected.collect(), expected.columns)


def test_equal_budgets_have_no_trend(spark):
    points = spark.createDataFrame([(3.0, float(k)) for k in range(1, 13)], "budget double, revenue double")
    fit = fit_budget_revenue_trend(points.repartition(5)).first()
    assert (fit.n, fit.slope, fit.intercept, fit.r2) == (12, None, None, None)


def test_rows_that_pass_validation_are_kept_unchanged(spark, odd):
    bad = jobs.validate_catalog_quarantine_job(spark, odd).count()
    passed = spark.table(jobs.CATALOG_PASSED_TABLE)
    assert passed.count() + bad == spark.read.parquet(f"{odd}/film_catalog.parquet").count()
    bad = jobs.validate_credits_quarantine_job(spark, odd).count()
    assert spark.table(jobs.CREDITS_PASSED_TABLE).count() + bad == spark.read.parquet(f"{odd}/film_credits.parquet").count()


def test_credits_are_deduplicated_without_their_descriptions(spark, small):
    plan = dedupe_credits(jobs.prepared_credits(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan.split("ReadSchema")[-1]


def test_the_hub_of_a_component_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hub = spark.range(1, 60_000, 1, 8).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
        joined = graph._large_star(hub)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        assert graph.star_forest(hub).count() == 59_999
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
