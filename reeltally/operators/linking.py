"""Linking catalog films to credits records, and link-quality reports.

A film and a credits record link when their lower-cased titles and their
runtimes are equal. Both sides are already one row per exact key, so the join
is close to one-to-one; the only fan-out is case variants of a title (``Up`` and
``UP`` both survive their dedupe and each links to both) and the genre split.
Both sides grow with the data, so this is a shuffle join; the planner's size
check broadcasts a side only when it is small, and adaptive execution splits
any skewed key at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_condition() -> Column:
    return (F.col("title_lower") == F.col("movie_lower")) & (F.col("runtime") == F.col("runtime_"))


def join_title_runtime(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Inner join on ``title_lower = movie_lower`` and ``runtime = runtime_``."""
    return films.join(credits, link_condition(), "inner")


def credit_keys(credits: DataFrame) -> DataFrame:
    """Distinct link keys of the credits side."""
    return credits.select("movie_lower", "runtime_").distinct()


def unmatched_films(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Films with no credits record to link to (an anti join)."""
    return films.join(credits, link_condition(), "left_anti")


def link_rate_by_year(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Per release year: films, films with at least one link, and their share."""
    keyed = films.select("title_lower", "runtime", F.year("release_date").alias("release_year"))
    flagged = keyed.join(
        credit_keys(credits).withColumn("_linked", F.lit(1)), link_condition(), "left"
    )
    return (
        flagged.groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("films"), F.count("_linked").alias("linked"))
        .withColumn("link_rate", F.col("linked") / F.col("films"))
    )


def ambiguous_links(films: DataFrame, credits_records: DataFrame) -> DataFrame:
    """Link keys shared by more than one film or more than one credits record.

    ``credits_records`` is one row per deduplicated credits record (before the
    genre split) with ``movie_lower`` and ``runtime_``.
    """
    film_counts = films.groupBy("title_lower", "runtime").agg(F.count(F.lit(1)).alias("catalog_rows"))
    credit_counts = credits_records.groupBy("movie_lower", "runtime_").agg(
        F.count(F.lit(1)).alias("credits_rows")
    )
    both = film_counts.join(credit_counts, link_condition(), "inner")
    return both.where((F.col("catalog_rows") > 1) | (F.col("credits_rows") > 1)).select(
        "title_lower", "runtime", "catalog_rows", "credits_rows"
    )
