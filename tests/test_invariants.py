"""Invariants: partitioning does not change results; reports agree with each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reeltally.operators.inflation import BASE_MONTH, inflation_factors, parse_index
from reeltally.plans import jobs, reports
from reeltally.plans.curation import curate_movies
from reeltally.schemas import MOVIES_COLUMNS
from reeltally.sources.raw import load_catalog, load_credits, load_index

from tests.helpers import assert_same_bag


def test_curation_does_not_depend_on_partitioning(spark, odd):
    catalog, credits, index = load_catalog(spark, odd), load_credits(spark, odd), load_index(spark, odd)
    one = curate_movies(catalog.coalesce(1), credits.coalesce(1), index).collect()
    many = curate_movies(catalog.repartition(7), credits.repartition(7, "movie"), index.repartition(3)).collect()
    assert_same_bag(one, many, list(MOVIES_COLUMNS))


def test_monthly_line_sums_to_the_summary_total(spark, medium):
    served = jobs.served_rows(spark, medium)
    line_total = reports.line_monthly_revenue(served).agg(F.sum("total_revenue")).collect()[0][0]
    summary = reports.measures_executive_summary(served)
    grand = summary.where(F.col("year").isNull() & F.col("genres").isNull()).collect()
    overall = [r for r in grand if r["movie_count"] == served.count()]
    assert len(overall) == 1
    assert line_total == overall[0]["total_revenue"]


def test_base_month_has_factor_one(spark, medium):
    factors = inflation_factors(parse_index(load_index(spark, medium)))
    row = factors.where(F.col("observation_date") == F.lit(dt.date.fromisoformat(BASE_MONTH))).collect()
    assert len(row) == 1 and row[0]["factor"] == 1.0
