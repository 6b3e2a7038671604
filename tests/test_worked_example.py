"""A small worked example through the curation and all nine reports.

The films and credits are made up for the test; each row is dropped, kept or
fanned out for one stated reason.
"""

from __future__ import annotations

import pytest

from reeltally.plans import reports
from reeltally.plans.curation import curate_movies, serve_movies
from reeltally.schemas import CATALOG_COLUMNS, CREDITS_COLUMNS

from tests.helpers import as_bag

CATALOG = [
    # id, title, status, release_date, revenue, runtime, budget, genres
    (1, "Alpha", "Released", "2010-07-16", "1000", "120", "400", "Action, Drama"),  # kept, two genre items
    (2, "Alpha", "Released", "2011-01-10", "9999", "120", "1", "Drama"),  # loses the dedupe to id 1
    (3, "CafÃ©", "Released", "2011-01-31", "600", "90", "0", "Comedy"),  # repaired title
    (4, "Kid's Day", "Released", "2011-01-05", "300", "100", "500", None),  # NULL genres
    (5, "NaN", "Released", "2011-01-05", "50", "95", "10", "Drama"),  # missing title
    (6, "Soon", "Planned", "2011-01-05", "50", "95", "10", "Drama"),  # not released
    (7, "Blink", "Released", "2011-01-05", "50", "0", "10", "Drama"),  # zero runtime
    (8, "Free", "Released", "2011-01-05", "0", "95", "10", "Drama"),  # no revenue
    (9, "Gap", "Released", "2012-03-05", "50", "95", "10", "Drama"),  # no index month
    (10, "Recut", "Released", "2011-01-05", "50", "96", "10", "Drama"),  # runtime differs
    (11, "Orphan", "Released", "2011-01-05", "50", "95", "10", "Drama"),  # credits without director
    (12, "Plain", "Released", "2011-01-05", "50", "95", "10", "Drama"),  # credits without genre
]

CREDITS = [
    # movie, genre, runtime, certificate, rating, director
    ("ALPHA", "Action, Drama", "120 min", "UA 13+", "8.0", "['Ann Lee']"),
    ("Café", "Comedy", "90 min", "U", "7.1", "['Jean-Luc Roy', 'Bo Kim']"),
    ("Kids Day", "Family", "100 min", "TV-Y", None, "['Ann Lee']"),
    ("Soon", "Drama", "95 min", "R", "5.0", "['Cy Orr']"),
    ("Free", "Drama", "95 min", "R", "5.0", "['Cy Orr']"),
    ("Gap", "Drama", "95 min", "R", "5.0", "['Cy Orr']"),
    ("Recut", "Drama", "95 min", "R", "5.0", "['Cy Orr']"),
    ("Blink", "Drama", "0 min", "R", "5.0", "['Cy Orr']"),
    ("Orphan", "Drama", "95 min", "R", "5.0", "[]"),
    ("Plain", None, "95 min", "R", "5.0", "['Cy Orr']"),
]

INDEX = [("2010-07-01", 200.0), ("2011-01-01", 240.0), ("2025-02-01", 300.0)]
JRBK = "JeanLuc Roy Bo Kim"
AD = "Action, Drama"


@pytest.fixture(scope="module")
def served(spark):
    named = ("id", "title", "status", "release_date", "revenue", "runtime", "budget", "genres")
    catalog_rows = [tuple(dict(zip(named, r)).get(c) for c in CATALOG_COLUMNS) for r in CATALOG]
    schema = ", ".join(["id bigint"] + [f"{c} string" for c in CATALOG_COLUMNS[1:]])
    catalog = spark.createDataFrame(catalog_rows, schema)
    cnamed = ("movie", "genre", "runtime", "certificate", "rating", "director")
    credits_rows = [tuple(dict(zip(cnamed, r)).get(c) for c in CREDITS_COLUMNS) for r in CREDITS]
    credits = spark.createDataFrame(credits_rows, ", ".join(f"{c} string" for c in CREDITS_COLUMNS))
    index = spark.createDataFrame(INDEX, "observation_date string, CPIAUCSL double")
    return serve_movies(curate_movies(catalog, credits, index)).cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_curated_rows(served):
    cols = ["title", "genre_new", "director", "certificate", "revenue_adjusted_cpi", "budget_adjusted_cpi", "profit"]
    expected = [
        ("Alpha", "Action", "Ann Lee", "PG-13", 1500.0, 600.0, 600.0),
        ("Alpha", "Drama", "Ann Lee", "PG-13", 1500.0, 600.0, 600.0),
        ("Café", "Comedy", JRBK, "G", 750.0, 0.0, 600.0),
        ("Kids Day", "Family", "Ann Lee", "TV-Y", 375.0, 625.0, -200.0),
    ]
    assert as_bag(served.select(*cols).collect(), cols) == as_bag([dict(zip(cols, e)) for e in expected], cols)


def _check(df, expected):
    cols = df.columns
    assert as_bag(df.collect(), cols) == as_bag([dict(zip(cols, e)) for e in expected], cols)


def test_executive_summary(served):
    _check(
        reports.measures_executive_summary(served),
        [
            (2010, AD, 2, 2000.0, 1000.0, 800.0, 400.0, 8.0),
            (2011, "Comedy", 1, 600.0, 600.0, 0.0, 0.0, 7.1),
            (2011, None, 1, 300.0, 300.0, 500.0, 500.0, None),
            (2010, None, 2, 2000.0, 1000.0, 800.0, 400.0, 8.0),
            (2011, None, 2, 900.0, 450.0, 500.0, 250.0, 7.1),
            (None, None, 4, 2900.0, 725.0, 1300.0, 325.0, (8.0 + 8.0 + 7.1) / 3),
        ],
    )


def test_executive_summary_of_nothing_is_one_total_row(served):
    rows = reports.measures_executive_summary(served.limit(0)).collect()
    assert [tuple(r) for r in rows] == [(None, None, 0, None, None, None, None, None)]


def test_line_monthly_revenue(served):
    assert _rows(reports.line_monthly_revenue(served)) == [(2010, 7, 2000.0), (2011, 1, 900.0)]


def test_bar_revenue_by_genre(served):
    assert _rows(reports.bar_revenue_by_genre(served)) == [(AD, 2000.0), ("Comedy", 600.0)]


def test_measures_by_director(served):
    _check(
        reports.measures_by_director(served),
        [
            ("Ann Lee", AD, 2010, 2, 2000.0, 1000.0, 8.0, 1200.0),
            ("Ann Lee", None, 2011, 1, 300.0, 300.0, None, -200.0),
            (JRBK, "Comedy", 2011, 1, 600.0, 600.0, 7.1, 600.0),
        ],
    )


def test_bar_revenue_by_director(served):
    assert _rows(reports.bar_revenue_by_director(served)) == [("Ann Lee", 2300.0), (JRBK, 600.0)]


def test_bar_top_movies(served):
    assert _rows(reports.bar_top_movies(served)) == [
        ("Alpha", "Ann Lee", 1000.0, 8.0),
        ("Alpha", "Ann Lee", 1000.0, 8.0),
        ("Café", JRBK, 600.0, 7.1),
        ("Kids Day", "Ann Lee", 300.0, None),
    ]


def test_trend_director_revenue_ratings(served):
    assert _rows(reports.trend_director_revenue_ratings(served)) == [
        ("Ann Lee", 2010, 8.0, 2000.0),
        ("Ann Lee", 2011, None, 300.0),
        (JRBK, 2011, 7.1, 600.0),
    ]


def test_scatters(served):
    _check(reports.scatter_ratings_vs_revenue(served), [(8.0, 1000.0), (8.0, 1000.0), (7.1, 600.0), (None, 300.0)])
    _check(reports.scatter_budget_vs_revenue(served), [(400.0, 1000.0), (400.0, 1000.0), (500.0, 300.0)])


def test_top_k_ties_are_broken_by_name(spark):
    served = spark.createDataFrame(
        [(f"d{i % 30:02d}", 10.0) for i in range(60)], "director string, revenue double"
    )
    top = _rows(reports.bar_revenue_by_director(served))
    assert top == [(f"d{i:02d}", 20.0) for i in range(20)]
