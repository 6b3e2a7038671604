"""Quarantine reasons, the missing-value filters, and base-month edge cases."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltally.operators.inflation import adjust_inflation, lookup_base_index, parse_index, with_factors
from reeltally.plans import jobs

from tests import brute
from tests.helpers import assert_same_bag

# A failed Spark job surfaces as either error type, depending on where it fails.
JOB_FAILED = (PySparkException, Py4JJavaError)


def _catalog_reasons(r):
    codes = []
    if r["release_date"] is not None and brute.parse_date(r["release_date"]) is None:
        codes.append("bad_release_date")
    for name, kind in (("vote_average", None), ("vote_count", "int"), ("revenue", "bigint"), ("runtime", "int"), ("budget", "bigint")):
        value = r[name]
        parsed = brute.parse_double(value) if kind is None else brute.parse_whole(value, kind)
        if value is not None and parsed is None:
            codes.append(f"bad_{name}")
    if brute.clean_text(r["title"]) is None:
        codes.append("missing_title")
    return sorted(codes)


def test_catalog_quarantine_matches_brute_force(spark, odd):
    expected = []
    for r in brute.records(f"{odd}/film_catalog.parquet"):
        reasons = _catalog_reasons(r)
        if reasons:
            expected.append({"id": r["id"], "title": r["title"], "reasons": reasons})
    actual = jobs.validate_catalog_quarantine_job(spark, odd).collect()
    assert_same_bag(actual, expected, ["id", "title", "reasons"])
    assert len(expected) > 0


def test_credits_quarantine_matches_brute_force(spark, odd):
    expected = []
    for r in brute.records(f"{odd}/film_credits.parquet"):
        codes = []
        if r["runtime"] is not None and brute.parse_runtime(r["runtime"]) is None:
            codes.append("bad_runtime")
        if r["rating"] is not None and brute.parse_double(r["rating"]) is None:
            codes.append("bad_rating")
        if brute.clean_text(r["movie"]) is None:
            codes.append("missing_movie")
        if brute.clean_name(r["director"]) is None:
            codes.append("missing_director")
        if codes:
            expected.append({"movie": r["movie"], "director": r["director"], "reasons": sorted(codes)})
    actual = jobs.validate_credits_quarantine_job(spark, odd).collect()
    assert_same_bag(actual, expected, ["movie", "director", "reasons"])


def test_drop_missing_and_filter_title(spark, odd):
    catalog = brute.records(f"{odd}/film_catalog.parquet")
    credits = brute.records(f"{odd}/film_credits.parquet")
    expected = [{"source": "catalog", "id": r["id"], "name": brute.clean_text(r["title"])} for r in catalog if brute.clean_text(r["title"])]
    expected += [{"source": "credits", "id": None, "name": brute.clean_name(r["director"])} for r in credits if brute.clean_name(r["director"])]
    assert_same_bag(jobs.drop_missing_job(spark, odd).collect(), expected, ["source", "id", "name"])
    titles = [{"id": r["id"], "title": brute.clean_text(r["title"])} for r in catalog if brute.clean_text(r["title"])]
    assert_same_bag(jobs.filter_title_job(spark, odd).collect(), titles, ["id", "title"])


def _index(spark, rows):
    """A small price index made up for the test."""
    return parse_index(spark.createDataFrame(rows, "observation_date string, CPIAUCSL double"))


def test_missing_base_month_fails(spark):
    index = _index(spark, [("2011-01-01", 240.0)])
    with pytest.raises(JOB_FAILED):
        lookup_base_index(index).collect()
    with pytest.raises(JOB_FAILED):
        with_factors(index).collect()


def test_repeated_base_month_fails(spark):
    index = _index(spark, [("2025-02-01", 300.0), ("2025-02-01", 301.0)])
    with pytest.raises(JOB_FAILED):
        lookup_base_index(index).collect()
    with pytest.raises(JOB_FAILED):
        with_factors(index).collect()


def test_zero_index_gives_null_money(spark):
    index = with_factors(_index(spark, [("2025-02-01", 300.0), ("2011-01-01", 0.0), ("2010-07-01", 200.0)]))
    films = spark.createDataFrame(
        [("a", 1000, 400, "2011-01-01"), ("b", 1000, None, "2010-07-01")], "title string, revenue bigint, budget bigint, m string"
    ).withColumn("release_month", F.to_date("m"))
    joined = films.join(index, F.col("release_month") == F.col("observation_date"))
    rows = {r["title"]: r for r in adjust_inflation(joined).collect()}
    assert rows["a"]["revenue_adjusted_cpi"] is None and rows["a"]["budget_adjusted_cpi"] is None
    assert rows["b"]["revenue_adjusted_cpi"] == 1500.0 and rows["b"]["budget_adjusted_cpi"] is None
    base = lookup_base_index(_index(spark, [("2025-02-01", 300.0)])).collect()[0]
    assert base["base_index"] == 300.0 and str(base["base_date"]) == "2025-02-01"
