"""The nine dashboard reports over the served movies table.

Each report is a ``DataFrame -> DataFrame`` function of the served rows (see
:func:`reeltally.plans.curation.serve_movies`). Money is nominal unless a
report says otherwise, and every row of the served table counts, so a film
with three genre items counts three times. Aggregations are hash aggregates
with a map-side partial step; top-k reports plan as a single
``TakeOrderedAndProject`` with explicit tie-breakers so the cut is stable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions import month_key, year_key

TOP_K = 20


def _earning(served: DataFrame) -> DataFrame:
    return served.where(F.col("revenue") > 0)


def _summary_measures(revenue: str, budget: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("movie_count"),
        F.sum(revenue).cast("double").alias("total_revenue"),
        F.avg(revenue).alias("avg_movie_revenue"),
        F.sum(budget).cast("double").alias("total_budget"),
        F.avg(budget).alias("avg_budget"),
        F.avg("rating").alias("avg_movie_rating"),
    ]


SUMMARY_COLUMNS = (
    "year",
    "genres",
    "movie_count",
    "total_revenue",
    "avg_movie_revenue",
    "total_budget",
    "avg_budget",
    "avg_movie_rating",
)


def _executive_summary(served: DataFrame, revenue: str, budget: str) -> DataFrame:
    rows = _earning(served).select(
        year_key("release_date").alias("year"), "genres", revenue, budget, "rating"
    )
    # All three levels in one pass: Expand + partial aggregate + one shuffle.
    rolled = rows.rollup("year", "genres").agg(*_summary_measures(revenue, budget))
    # A rollup of empty input has no grand-total row; the summary still owes
    # one (count 0, NULL measures). Emptiness comes from a bare row count,
    # which reads only the revenue column.
    empty = rows.agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") == 0)
    fallback = empty.select(
        F.lit(None).cast("bigint").alias("year"),
        F.lit(None).cast("string").alias("genres"),
        F.lit(0).cast("bigint").alias("movie_count"),
        *[F.lit(None).cast("double").alias(c) for c in SUMMARY_COLUMNS[3:]],
    )
    return rolled.select(*SUMMARY_COLUMNS).unionByName(fallback)


def measures_executive_summary(served: DataFrame) -> DataFrame:
    """KPIs per (release year, genres string), per year, and overall.

    A NULL-genres group and a year subtotal look alike; both rows are kept.
    """
    return _executive_summary(served, "revenue", "budget")


def measures_executive_summary_adjusted(served: DataFrame) -> DataFrame:
    """As :func:`measures_executive_summary` in base-month money."""
    return _executive_summary(served, "revenue_adjusted_cpi", "budget_adjusted_cpi")


def scatter_ratings_vs_revenue(served: DataFrame) -> DataFrame:
    """Rating and revenue points; repeats and NULL ratings kept."""
    return _earning(served).select("rating", "revenue")


def scatter_budget_vs_revenue(served: DataFrame) -> DataFrame:
    """Budget and revenue points where both are positive."""
    return served.where((F.col("budget") > 0) & (F.col("revenue") > 0)).select("budget", "revenue")


def line_monthly_revenue(served: DataFrame) -> DataFrame:
    """Total revenue per release year and month, ascending; empty months absent."""
    return (
        _earning(served)
        .groupBy(year_key("release_date").alias("year"), month_key("release_date").alias("month"))
        .agg(F.sum("revenue").cast("double").alias("total_revenue"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def _top_directors(served: DataFrame, measure: str, name: str, k: int) -> DataFrame:
    return (
        _earning(served)
        .where(F.col("director").isNotNull())
        .groupBy("director")
        .agg(F.sum(measure).cast("double").alias(name))
        .orderBy(F.desc_nulls_last(name), F.asc("director"))
        .limit(k)
    )


def bar_revenue_by_director(served: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` directors with the highest summed revenue, ties by name."""
    return _top_directors(served, "revenue", "total_revenue", k)


def bar_adjusted_revenue_by_director(served: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` directors with the highest summed base-month revenue."""
    return _top_directors(served, "revenue_adjusted_cpi", "total_revenue_adjusted", k)


def bar_revenue_by_genre(served: DataFrame) -> DataFrame:
    """Total revenue per catalog genres string, largest first; no limit."""
    return (
        _earning(served)
        .where(F.col("genres").isNotNull())
        .groupBy("genres")
        .agg(F.sum("revenue").cast("double").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("genres"))
    )


def measures_by_director(served: DataFrame) -> DataFrame:
    """Per (director, genres, release year): count, revenue, rating and profit."""
    return (
        _earning(served)
        .where(F.col("director").isNotNull())
        .groupBy("director", "genres", year_key("release_date").alias("release_year"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum("revenue").cast("double").alias("gross_revenue"),
            F.avg("revenue").alias("avg_revenue"),
            F.avg("rating").alias("avg_movie_rating"),
            F.sum("profit").cast("double").alias("total_profit"),
        )
    )


def trend_director_revenue_ratings(served: DataFrame) -> DataFrame:
    """Mean rating and total revenue per director and year; no revenue test."""
    return (
        served.where(F.col("director").isNotNull())
        .groupBy("director", year_key("release_date").alias("release_year"))
        .agg(
            F.avg("rating").alias("avg_movie_rating"),
            F.sum("revenue").cast("double").alias("total_revenue"),
        )
        .orderBy(F.asc("director"), F.asc_nulls_last("release_year"))
    )


def bar_top_movies(served: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest-revenue rows; a multi-genre film can take several places."""
    return (
        _earning(served)
        .select(
            F.col("title").alias("movie_title"),
            "director",
            F.col("revenue").alias("movie_revenue"),
            F.col("rating").alias("movie_rating"),
        )
        .orderBy(
            F.desc_nulls_last("movie_revenue"),
            F.asc_nulls_last("movie_title"),
            F.asc_nulls_last("director"),
            F.asc_nulls_last("movie_rating"),
        )
        .limit(k)
    )


# The nine dashboard views, by the names SQL and BI clients query them under.
DASHBOARD_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "measures_executive_summary": measures_executive_summary,
    "scatter_ratings_vs_revenue": scatter_ratings_vs_revenue,
    "scatter_budget_vs_revenue": scatter_budget_vs_revenue,
    "line_monthly_revenue": line_monthly_revenue,
    "bar_revenue_by_director": bar_revenue_by_director,
    "bar_revenue_by_genre": bar_revenue_by_genre,
    "measures_by_director": measures_by_director,
    "trend_director_revenue_ratings": trend_director_revenue_ratings,
    "bar_top_movies": bar_top_movies,
}
