"""Declared schemas of the raw inputs and of the curated outputs.

Raw dumps arrive as text. Each input has a set of required columns (the job
fails if one is missing) and declared types for the columns the job parses.
Columns the job does not name pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a catalog record (the film catalog dump and the refresh feed).
CATALOG_TEXT_COLUMNS = (
    "title",
    "vote_average",
    "vote_count",
    "status",
    "release_date",
    "revenue",
    "runtime",
    "backdrop_path",
    "budget",
    "homepage",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "tagline",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "keywords",
)
CATALOG_COLUMNS = ("id",) + CATALOG_TEXT_COLUMNS
CATALOG_REQUIRED = (
    "id",
    "title",
    "vote_average",
    "vote_count",
    "status",
    "release_date",
    "revenue",
    "runtime",
    "budget",
    "genres",
)

CREDITS_COLUMNS = (
    "movie",
    "genre",
    "runtime",
    "certificate",
    "rating",
    "director",
    "stars",
    "description",
    "votes",
)
CREDITS_REQUIRED = ("movie", "genre", "runtime", "certificate", "rating", "director")

INDEX_COLUMNS = ("observation_date", "CPIAUCSL")
INDEX_REQUIRED = INDEX_COLUMNS

REFRESH_EXTRA_COLUMNS = ("snapshot_ts", "ingested_at")
REFRESH_REQUIRED = CATALOG_REQUIRED + REFRESH_EXTRA_COLUMNS

# Columns the curation drops from the linked rows before export; names that
# are absent are ignored.
UNUSED_COLUMNS = (
    "id",
    "vote_count",
    "backdrop_path",
    "homepage",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "tagline",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "stars",
    "keywords",
    "description",
    "votes",
    "vote_average",
)

# Curated movies: one row per linked film, credits record and genre item.
MOVIES_SCHEMA = (
    "title string, status string, release_date date, revenue bigint, runtime int, "
    "budget bigint, genres string, release_month date, title_lower string, "
    "movie string, runtime_ int, certificate string, rating double, "
    "director string, genre_new string, movie_lower string, "
    "observation_date date, CPIAUCSL double, budget_adjusted_cpi double, "
    "revenue_adjusted_cpi double"
)
MOVIES_COLUMNS = tuple(field.split()[0] for field in MOVIES_SCHEMA.split(", "))

# The same rows as served to SQL and BI clients: money and rating widened to
# double and nominal profit added.
SERVED_COLUMNS = MOVIES_COLUMNS + ("profit",)


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> DataFrame:
    """Fail fast when ``df`` lacks a required column; otherwise return it."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
