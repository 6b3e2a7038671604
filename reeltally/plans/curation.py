"""The curated movies table and its served form.

``curate_movies`` is one lazy plan from the three raw inputs to one row per
linked film, credits record and genre item, with money restated in base-month
prices. Catalyst sees the whole plan, so column pruning reaches the scans, the
``runtime > 0`` test moves below the catalog dedupe (it is a grouping key) and
the index join is planned against a tiny, size-checked side.

A film with k genre items appears k times, and a title that links to two
credits records in different case appears for each; every sum and count over
these rows carries that fan-out. ``movies_one_row_per_film`` gives the same
links without the genre split for totals that count each film once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions import lower_key
from reeltally.operators.catalog import clean_catalog_films, films_from_prepared
from reeltally.operators.credits import clean_credits_genres, clean_credits_whole
from reeltally.operators.inflation import (
    BASE_MONTH,
    adjust_inflation,
    join_monthly_index,
    parse_index,
    with_factors,
)
from reeltally.operators.linking import join_title_runtime
from reeltally.schemas import MOVIES_COLUMNS, SERVED_COLUMNS

# Default release window of the film study (both ends inclusive).
WINDOW_START = "2008-01-01"
WINDOW_END = "2023-12-31"


def link_and_adjust(films: DataFrame, credit_rows: DataFrame, index_raw: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Link films to credits rows, attach the month's index, restate money.

    Keeps rows with positive revenue and every column of both sides.
    """
    index = with_factors(parse_index(index_raw), base_month)
    linked = join_monthly_index(join_title_runtime(films, credit_rows), index)
    return adjust_inflation(linked).where(F.col("revenue") > 0).drop("factor")


def linked_movies(
    catalog: DataFrame,
    credits: DataFrame,
    index_raw: DataFrame,
    base_month: str = BASE_MONTH,
    split_genres: bool = True,
    catalog_carry: tuple[str, ...] = (),
    credits_carry: tuple[str, ...] = (),
) -> DataFrame:
    """Linked, index-adjusted rows with positive revenue, all columns kept.

    ``catalog_carry`` and ``credits_carry`` name extra raw columns to bring
    along from the surviving catalog and credits records (for example
    ``production_companies`` or ``stars``).
    """
    films = clean_catalog_films(catalog, carry=catalog_carry)
    if split_genres:
        credit_rows = clean_credits_genres(credits, carry=credits_carry)
    else:
        credit_rows = clean_credits_whole(credits, carry=credits_carry)
    return link_and_adjust(films, credit_rows, index_raw, base_month)


def curate_movies(
    catalog: DataFrame, credits: DataFrame, index_raw: DataFrame, base_month: str = BASE_MONTH
) -> DataFrame:
    """Curated movies: one row per linked film, credits record and genre item."""
    return linked_movies(catalog, credits, index_raw, base_month).select(*MOVIES_COLUMNS)


def movies_one_row_per_film(
    catalog: DataFrame, credits: DataFrame, index_raw: DataFrame, base_month: str = BASE_MONTH
) -> DataFrame:
    """Curated movies without the genre fan-out: one row per linked pair.

    ``genre`` holds the credits record's whole cleaned genre text, and a NULL
    genre does not remove the row.
    """
    rows = linked_movies(catalog, credits, index_raw, base_month, split_genres=False)
    return rows.select(*[c for c in MOVIES_COLUMNS if c != "genre_new"], "genre")


def widen_measures(curated: DataFrame) -> DataFrame:
    """``revenue``, ``budget`` and ``rating`` as double; values unchanged."""
    return curated.withColumns({c: F.col(c).cast("double") for c in ("revenue", "budget", "rating")})


def derive_profit(df: DataFrame) -> DataFrame:
    """Add nominal ``profit = revenue - budget``; NULL when either is NULL."""
    return df.withColumn("profit", F.col("revenue").cast("double") - F.col("budget").cast("double"))


def serve_movies(curated: DataFrame) -> DataFrame:
    """The served rows: curated movies widened to double with profit added."""
    return derive_profit(widen_measures(curated)).select(*SERVED_COLUMNS)


def release_window(curated: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Curated rows released between ``start`` and ``end``, both inclusive."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return curated.where(F.col("release_date").between(F.lit(lo), F.lit(hi)))


def _affected_keys(prepared_rows: DataFrame) -> DataFrame:
    """Link keys ``(title_lower, runtime)`` of prepared catalog records."""
    return (
        prepared_rows.where(F.col("title").isNotNull())
        .select(lower_key("title").alias("title_lower"), "runtime")
        .distinct()
    )


def refresh_curated(
    prepared: DataFrame,
    curated: DataFrame,
    changed: DataFrame,
    new_prepared_rows: DataFrame,
    credit_rows: DataFrame,
    index_raw: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """New ``(prepared, curated)`` after the records of ids in ``changed`` were replaced.

    Curated rows depend on a link key ``(lower(title), runtime)`` only
    through the films and credits that share it, so only the keys of the old
    and new versions of changed ids are recomputed; every other curated row is
    carried over. Only the changed records are cleaned.
    """
    old_rows = prepared.join(changed, "id", "left_semi")
    next_prepared = prepared.join(changed, "id", "left_anti").unionByName(new_prepared_rows)
    keys = _affected_keys(old_rows).unionByName(_affected_keys(new_prepared_rows)).distinct()
    on_key = (lower_key("title") == F.col("k_title")) & (F.col("runtime") == F.col("k_runtime"))
    key_cols = keys.select(F.col("title_lower").alias("k_title"), F.col("runtime").alias("k_runtime"))
    films = films_from_prepared(next_prepared.join(key_cols, on_key, "left_semi"))
    credit_on_key = (F.col("movie_lower") == F.col("k_title")) & (F.col("runtime_") == F.col("k_runtime"))
    credits_for_keys = credit_rows.join(key_cols, credit_on_key, "left_semi")
    recomputed = link_and_adjust(films, credits_for_keys, index_raw).select(*MOVIES_COLUMNS)
    kept = curated.join(keys, ["title_lower", "runtime"], "left_anti").select(*MOVIES_COLUMNS)
    return next_prepared, kept.unionByName(recomputed)
