"""CSV round trips, the one-file export, tables, views and partitioned output."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reeltally.plans import jobs, outputs, reports
from reeltally.schemas import CREDITS_COLUMNS, MOVIES_COLUMNS, MissingColumnsError
from reeltally.sources.csv import CSV_MISSING_TOKENS, export_single_csv, read_catalog_csv, read_csv_text, write_csv
from reeltally.sources.raw import load_catalog
from reeltally.sources.tables import create_table_if_absent

from tests.helpers import assert_same_bag

# Made-up awkward text for the test: quotes, commas, line breaks, spaces.
AWKWARD = [
    ("a, b", 'say "hi"', "line one\nline two", "  padded  "),
    ("", None, "'apostrophe'", "\r\nwindows"),
    ("NA", "#N/A", "x", "y"),
]


def test_csv_text_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, "a string, b string, c string, d string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df.repartition(2), path)
    back = read_csv_text(spark, path, required=("a", "b"), missing_tokens=("",)).collect()
    expected = [dict(zip("abcd", (None if v == "" else v for v in row))) for row in AWKWARD]
    assert_same_bag(back, expected, list("abcd"))
    tokens = read_csv_text(spark, path).collect()
    nulled = [dict(zip("abcd", (None if v in CSV_MISSING_TOKENS else v for v in row))) for row in AWKWARD]
    assert_same_bag(tokens, nulled, list("abcd"))


def test_csv_reader_binds_by_header_and_requires_columns(spark):
    df = spark.createDataFrame([("1", "2")], "x string, y string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df.select("y", "x"), path)
    row = read_csv_text(spark, path, required=("x",)).collect()[0]
    assert (row["x"], row["y"]) == ("1", "2")
    with pytest.raises(MissingColumnsError):
        read_csv_text(spark, path, required=("x", "z"))


def test_catalog_csv_is_typed_by_name(spark, small):
    raw = load_catalog(spark, small)
    path = tempfile.mkdtemp(prefix="csv-") + "/catalog"
    write_csv(raw.select(*reversed(raw.columns)), path)
    typed = read_catalog_csv(spark, path)
    assert dict(typed.dtypes)["revenue"] == "bigint" and dict(typed.dtypes)["release_date"] == "date"
    assert typed.count() == raw.count()
    expected = jobs.cast_numeric_job(spark, small).collect()
    assert_same_bag(typed.select("id", "vote_average", "vote_count", "revenue", "runtime", "budget").collect(), expected, ["id", "vote_average", "vote_count", "revenue", "runtime", "budget"])


def test_staged_credits_survive_the_round_trip(spark, small):
    staged = outputs.csv_write_staged_job(spark, small).collect()
    raw = spark.read.parquet(f"{small}/film_credits.parquet")
    stripped = raw.withColumns({c: F.translate(c, '"', "") for c in ("description", "stars")})
    expected = stripped.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in CREDITS_COLUMNS]).collect()
    assert_same_bag(staged, expected, list(CREDITS_COLUMNS))
    again = outputs.csv_write_staged_job(spark, small).collect()
    assert len(again) == len(staged)


def _files(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))


def test_single_file_export_round_trip(spark, small):
    exported = outputs.csv_export_single_job(spark, small)
    assert exported.dtypes == jobs.curated_rows(spark, small).dtypes
    assert_same_bag(exported.collect(), jobs.curated_rows(spark, small).collect(), list(MOVIES_COLUMNS))
    folder = os.path.dirname(outputs.export_curated(spark, small).replace("file:", ""))
    assert _files(folder) == ["movies.csv"]


def test_export_replaces_previous_file(spark):
    folder = tempfile.mkdtemp(prefix="export-") + "/x"
    export_single_csv(spark.range(5).toDF("n"), folder, "n.csv")
    export_single_csv(spark.range(3).toDF("n"), folder, "n.csv")
    assert _files(folder) == ["n.csv"]
    assert spark.read.option("header", True).csv(f"{folder}/n.csv").count() == 3


def test_table_from_csv_keeps_an_existing_table(spark, small):
    first = outputs.table_from_csv_job(spark, small)
    n = first.count()
    name = outputs.export_table_name(small)
    create_table_if_absent(spark.range(1).toDF("other"), name)
    assert spark.table(name).count() == n
    assert spark.table(name).columns == list(MOVIES_COLUMNS)
    assert outputs.table_from_csv_job(spark, small).count() == n


def test_views_are_registered_and_queryable(spark, small):
    counts = {r["view_name"]: r["row_count"] for r in outputs.register_views_job(spark, small).collect()}
    assert set(counts) == set(reports.DASHBOARD_VIEWS)
    served = jobs.served_rows(spark, small)
    for name, report in reports.DASHBOARD_VIEWS.items():
        assert spark.sql(f"SELECT * FROM {name}").count() == counts[name] == report(served).count()


def test_report_tables_hold_the_view_rows(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in outputs.write_report_tables_job(spark, small).collect()}
    served = jobs.served_rows(spark, small)
    for name, report in reports.DASHBOARD_VIEWS.items():
        table = spark.table(f"reports.{name}")
        assert counts[name] == table.count()
        assert_same_bag(table.collect(), report(served).collect(), table.columns)


def test_partitioned_write_round_trip(spark, small):
    back = outputs.write_partitioned_movies_job(spark, small)
    curated = jobs.curated_rows(spark, small).withColumn("release_year", F.year("release_date"))
    assert_same_bag(back.collect(), curated.collect(), curated.columns)
    again = outputs.write_partitioned_movies_job(spark, small)
    assert again.count() == curated.count()


def test_end_to_end_outputs(spark, small):
    served = outputs.refresh_movies_end_to_end_job(spark, small)
    expected = jobs.served_rows(spark, small)
    assert_same_bag(served.collect(), expected.collect(), expected.columns)
    assert spark.table(jobs.SERVED_TABLE).count() == expected.count()
    for name in reports.DASHBOARD_VIEWS:
        spark.sql(f"SELECT count(*) FROM {name}").collect()
    rerun = outputs.refresh_movies_end_to_end_job(spark, small)
    assert rerun.count() == expected.count()
