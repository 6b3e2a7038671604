"""Runnable jobs: each takes a Spark session and the folder of raw inputs.

A job reads ``film_catalog``, ``film_credits``, ``cpi_monthly`` (and, for the
refresh jobs, ``catalog_refresh``) from ``folder`` and returns a DataFrame.
Jobs whose purpose is an output (a table, an export) write it and return what
was written, read back. Everything else stays lazy until the caller acts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions import clean_name, clean_text, parse_runtime, trimmed_items
from reeltally.operators import catalog as cat
from reeltally.operators import credits as cred
from reeltally.operators.graph import connected_components
from reeltally.operators.inflation import (
    BASE_MONTH,
    adjust_inflation,
    inflation_factors,
    join_monthly_index,
    lookup_base_index,
    parse_index,
    with_factors,
)
from reeltally.operators.linking import ambiguous_links, join_title_runtime, link_rate_by_year, unmatched_films
from reeltally.operators.proposals import misspelled_title_links, nearest_runtime_links
from reeltally.operators.quality import quarantine_catalog, quarantine_credits
from reeltally.plans import analytics, reports
from reeltally.plans.audit import curation_drop_audit
from reeltally.plans.curation import (
    derive_profit,
    link_and_adjust,
    release_window,
    serve_movies,
    widen_measures,
)
from reeltally.plans.materialize import materialized
from reeltally.plans.profile import profile_columns
from reeltally.schemas import MOVIES_COLUMNS, UNUSED_COLUMNS
from reeltally.sources.raw import (
    CATALOG_TABLE,
    CREDITS_TABLE,
    INDEX_TABLE,
    REFRESH_TABLE,
    load_catalog,
    load_credits,
    load_index,
    load_refresh,
    spread,
    table_path,
)
from reeltally.sources.tables import save_table

CURATED_TABLE = "curated_movies"
SERVED_TABLE = "movies"
CATALOG_QUARANTINE_TABLE = "quarantine.film_catalog"
CREDITS_QUARANTINE_TABLE = "quarantine.film_credits"
CATALOG_PASSED_TABLE = "validated.film_catalog"
CREDITS_PASSED_TABLE = "validated.film_credits"


# Extra raw columns kept on the shared curated rows for the analyses.
CATALOG_EXTRAS = ("production_companies",)
CREDITS_EXTRAS = ("stars",)


def prepared_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog record of ``folder``, parsed, title cleaned; built once per input.

    The cleaning (the one Python step) runs once here; the curation, the
    audit and the catalog stage jobs all start from these rows.
    """
    return materialized(
        spark,
        "prepared_catalog",
        [table_path(folder, CATALOG_TABLE)],
        lambda: cat.prepare_catalog(spread(load_catalog(spark, folder)), carry=CATALOG_EXTRAS),
    )


def prepared_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Every credits record of ``folder``, cleaned and typed; built once per input."""
    return materialized(
        spark, "prepared_credits", [table_path(folder, CREDITS_TABLE)], lambda: cred.prepare_credits(spread(load_credits(spark, folder)))
    )


def curated_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Curated movies of ``folder`` plus the extra columns, built once and reused.

    The reports and analyses all start from these rows; they are written
    once per input fingerprint (see :mod:`reeltally.plans.materialize`).
    """
    inputs = [table_path(folder, name) for name in (CATALOG_TABLE, CREDITS_TABLE, INDEX_TABLE)]

    def build() -> DataFrame:
        films = cat.films_from_prepared(prepared_catalog(spark, folder), carry=CATALOG_EXTRAS)
        credit_rows = cred.genre_rows_from_prepared(prepared_credits(spark, folder), carry=CREDITS_EXTRAS)
        rows = link_and_adjust(films, credit_rows, load_index(spark, folder))
        return rows.select(*MOVIES_COLUMNS, *CATALOG_EXTRAS, *CREDITS_EXTRAS)

    return materialized(spark, "curated_movies", inputs, build)


def curated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The curated movies of ``folder``."""
    return curated_wide(spark, folder).select(*MOVIES_COLUMNS)


def served_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The served movies of ``folder`` (money and rating as double, profit added)."""
    return serve_movies(curated_rows(spark, folder))


# Curation and serving ------------------------------------------------------


def curate_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the curated movies and write them as table ``curated_movies``."""
    return save_table(curated_rows(spark, folder), CURATED_TABLE)


def serve_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the served movies (double money, profit) as table ``movies``."""
    return save_table(served_rows(spark, folder), SERVED_TABLE)


def movies_one_row_per_film_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated links without the genre split, one row per linked pair."""
    films = cat.films_from_prepared(prepared_catalog(spark, folder))
    credit_rows = cred.whole_rows_from_prepared(prepared_credits(spark, folder))
    rows = link_and_adjust(films, credit_rows, load_index(spark, folder))
    return rows.select(*[c for c in MOVIES_COLUMNS if c != "genre_new"], "genre")


def release_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated movies released 2008 through 2023."""
    return release_window(curated_rows(spark, folder))


def widen_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated money and rating retyped as double."""
    return widen_measures(curated_rows(spark, folder)).select("title", "movie", "genre_new", "revenue", "budget", "rating")


def derive_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal profit of every curated row."""
    widened = widen_measures(curated_rows(spark, folder))
    return derive_profit(widened).select("title", "movie", "genre_new", "revenue", "budget", "profit")


# The nine dashboard reports and their base-month variants -------------------


def measures_executive_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard KPIs per release year and genres string, per year, and overall."""
    return reports.measures_executive_summary(served_rows(spark, folder))


def measures_executive_summary_adjusted_job(spark: SparkSession, folder: str) -> DataFrame:
    """The executive KPIs with money restated in base-month prices."""
    return reports.measures_executive_summary_adjusted(served_rows(spark, folder))


def scatter_ratings_vs_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and revenue points of every earning curated row."""
    return reports.scatter_ratings_vs_revenue(served_rows(spark, folder))


def scatter_budget_vs_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Budget and revenue points where both are positive."""
    return reports.scatter_budget_vs_revenue(served_rows(spark, folder))


def line_monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per release year and month, in calendar order."""
    return reports.line_monthly_revenue(served_rows(spark, folder))


def bar_revenue_by_director_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty directors with the highest summed revenue."""
    return reports.bar_revenue_by_director(served_rows(spark, folder))


def bar_adjusted_revenue_by_director_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty directors with the highest summed base-month revenue."""
    return reports.bar_adjusted_revenue_by_director(served_rows(spark, folder))


def bar_revenue_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per catalog genres string, largest first."""
    return reports.bar_revenue_by_genre(served_rows(spark, folder))


def measures_by_director_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per director, genres string and year: count, revenue, rating and profit."""
    return reports.measures_by_director(served_rows(spark, folder))


def trend_director_revenue_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and total revenue per director and release year."""
    return reports.trend_director_revenue_ratings(served_rows(spark, folder))


def bar_top_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest-revenue curated rows with director and rating."""
    return reports.bar_top_movies(served_rows(spark, folder))


# Analyses that count each film once ----------------------------------------


def revenue_by_genre_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Base-month revenue per genre item and release year, each film once."""
    return analytics.revenue_by_genre_period(curated_rows(spark, folder))


def company_genre_allocation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each production company's base-month budget share across genre items."""
    return analytics.company_genre_allocation(curated_wide(spark, folder))


def adjusted_roi_by_director_job(spark: SparkSession, folder: str) -> DataFrame:
    """Base-month return on investment per director, films with a budget."""
    return analytics.adjusted_roi_by_director(curated_rows(spark, folder))


def adjusted_roi_by_lead_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Base-month return on investment per lead actor, films with a budget."""
    return analytics.adjusted_roi_by_lead_star(curated_wide(spark, folder))


def budget_efficiency_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal revenue per dollar of budget by release year, each film once."""
    return analytics.budget_efficiency_by_year(curated_rows(spark, folder))


def approx_revenue_quantiles_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and revenue quartiles per genre item, for box plots."""
    return analytics.approx_revenue_quantiles_by_genre(curated_rows(spark, folder))


def approx_distinct_directors_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct directors per release year."""
    return analytics.approx_distinct_directors_by_year(curated_rows(spark, folder))


def fit_budget_revenue_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of log revenue on log budget over the scatter points."""
    return analytics.fit_budget_revenue_trend(reports.scatter_budget_vs_revenue(served_rows(spark, folder)))


def top_films_adjusted_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty films with the highest base-month revenue, each film once."""
    return analytics.top_films_adjusted(curated_rows(spark, folder))


def certificate_mix_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Films per release year and certificate class, with the year's share."""
    return analytics.certificate_mix_by_year(curated_rows(spark, folder))


def curated_movies_by_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Base-month revenue and films per release decade and certificate class."""
    return analytics.curated_movies_by_decade(curated_rows(spark, folder))


def director_trailing_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each director's base-month revenue over the last 12 months, month by month."""
    return analytics.director_trailing_revenue(curated_rows(spark, folder))


def release_competition_job(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Films of a shared genre that opened around each film's release, and what they earned."""
    return analytics.release_competition(curated_rows(spark, folder), days)


def collaborator_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directors and stars grouped into connected collaboration networks."""
    kept = cred.dedupe_credits(prepared_credits(spark, folder))
    rows = kept.select("director", F.explode_outer(trimmed_items("stars")).alias("star"))
    nodes = rows.select(F.col("director").alias("node")).unionAll(
        rows.where(F.col("star").isNotNull()).select(F.col("star").alias("node"))
    )
    edges = rows.where(F.col("star").isNotNull()).select(F.col("director").alias("src"), F.col("star").alias("dst"))
    found = connected_components(nodes, edges)
    return found.select(F.col("node").alias("person"), "component", "component_size")


# Link quality and audit ---------------------------------------------------


def _films(spark: SparkSession, folder: str) -> DataFrame:
    return cat.films_from_prepared(prepared_catalog(spark, folder))


def _films_and_credit_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _films(spark, folder), cred.genre_rows_from_prepared(prepared_credits(spark, folder))


def link_rate_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of released catalog films that link to credits, per release year."""
    return link_rate_by_year(*_films_and_credit_rows(spark, folder))


def unmatched_released_films_job(spark: SparkSession, folder: str) -> DataFrame:
    """Released catalog films without any credits record to link to."""
    films, credit_rows = _films_and_credit_rows(spark, folder)
    return unmatched_films(films, credit_rows).select("title", "runtime", "release_date", "revenue")


def _unlinked_films_and_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    films, credit_rows = _films_and_credit_rows(spark, folder)
    return unmatched_films(films, credit_rows), cred.link_ready(cred.dedupe_credits(prepared_credits(spark, folder)))


def nearest_runtime_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credits records with the title of an unlinked film and the nearest runtime."""
    return nearest_runtime_links(*_unlinked_films_and_records(spark, folder))


def misspelled_title_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credits records with the runtime of an unlinked film and a title that differs by a typing error or two."""
    return misspelled_title_links(*_unlinked_films_and_records(spark, folder))


def profile_raw_inputs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, distinct and usual values of every column of the four raw inputs."""
    inputs = {CATALOG_TABLE: load_catalog, CREDITS_TABLE: load_credits, INDEX_TABLE: load_index, REFRESH_TABLE: load_refresh}
    profiles = [profile_columns(load(spark, folder), name) for name, load in inputs.items()]
    return reduce(DataFrame.unionByName, profiles)


def ambiguous_title_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Link keys shared by several films or several credits records."""
    records = cred.link_ready(cred.dedupe_credits(prepared_credits(spark, folder)))
    return ambiguous_links(_films(spark, folder), records)


def curation_drop_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each curation stage, so silent drops become visible."""
    return curation_drop_audit(prepared_catalog(spark, folder), prepared_credits(spark, folder), load_index(spark, folder))


def validate_catalog_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine catalog rows with unparseable or missing essentials; the others become a table, unchanged."""
    passed, quarantined = quarantine_catalog(load_catalog(spark, folder))
    save_table(passed, CATALOG_PASSED_TABLE)
    return save_table(quarantined.select("id", "title", "reasons"), CATALOG_QUARANTINE_TABLE)


def validate_credits_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine credits rows with unparseable values or no title or director; the others become a table, unchanged."""
    passed, quarantined = quarantine_credits(load_credits(spark, folder))
    save_table(passed, CREDITS_PASSED_TABLE)
    return save_table(quarantined.select("movie", "director", "reasons"), CREDITS_QUARANTINE_TABLE)


# Curation stages on their own ------------------------------------------------


def cast_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's numeric text columns as numbers; bad values NULL."""
    return cat.cast_numeric(load_catalog(spark, folder))


def rename_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credits with runtime read as minutes and renamed ``runtime_``."""
    credits = load_credits(spark, folder)
    return credits.withColumn("runtime", parse_runtime("runtime")).withColumnRenamed("runtime", "runtime_")


def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog without the columns the curation never uses."""
    return load_catalog(spark, folder).drop(*UNUSED_COLUMNS)


def drop_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with a usable title and credits rows with a usable director."""
    catalog = load_catalog(spark, folder).select(
        F.lit("catalog").alias("source"), "id", clean_text("title").alias("name")
    )
    credits = load_credits(spark, folder).select(
        F.lit("credits").alias("source"), F.lit(None).cast("bigint").alias("id"), clean_name("director").alias("name")
    )
    return catalog.where(F.col("name").isNotNull()).unionAll(credits.where(F.col("name").isNotNull()))


def filter_runtime_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records with a positive runtime."""
    parsed = cat.cast_numeric(load_catalog(spark, folder))
    return parsed.where(F.col("runtime") > 0).select("id", "runtime")


def filter_title_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records whose cleaned title is usable."""
    titled = load_catalog(spark, folder).select("id", clean_text("title").alias("title"))
    return titled.where(F.col("title").isNotNull() & (F.length("title") > 0))


def filter_released_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records whose status is exactly ``Released``."""
    return load_catalog(spark, folder).where(F.col("status") == "Released").select("id", "status")


def filter_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records with positive revenue."""
    parsed = cat.cast_numeric(load_catalog(spark, folder))
    return parsed.where(F.col("revenue") > 0).select("id", "revenue")


def dedupe_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog record per exact title and runtime, the lowest id."""
    titled = prepared_catalog(spark, folder).select("id", *cat.FILM_COLUMNS).where(F.col("title").isNotNull())
    deduped = cat.dedupe_catalog(titled)
    return deduped.select("title", "runtime", "id", "status", "release_date", "revenue", "budget", "genres")


def dedupe_credits_job(spark: SparkSession, folder: str) -> DataFrame:
    """One credits record per exact title and runtime, by a fixed order."""
    kept = cred.dedupe_credits(prepared_credits(spark, folder))
    return kept.select("movie", "runtime", "director", "genre", "rating", "certificate")


def strip_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credits description and stars with double quotes removed."""
    return cred.strip_quote_columns(load_credits(spark, folder)).select("description", "stars")


def explode_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre item of every deduplicated credits record."""
    kept = cred.dedupe_credits(prepared_credits(spark, folder))
    return cred.explode_genres(kept).select("movie", F.col("runtime").alias("runtime_"), "genre_new")


def clean_catalog_films_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog branch of the curation: released, deduplicated films."""
    return _films(spark, folder)


def clean_credits_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    """The credits branch of the curation: one row per genre item."""
    return cred.genre_rows_from_prepared(prepared_credits(spark, folder))


def join_title_runtime_job(spark: SparkSession, folder: str) -> DataFrame:
    """Film and credits pairs linked on lower-cased title and runtime."""
    films, credit_rows = _films_and_credit_rows(spark, folder)
    return join_title_runtime(films, credit_rows).select("title", "runtime", "movie", "runtime_", "director", "genre_new")


def join_monthly_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Films with the price index of their release month."""
    films = _films(spark, folder)
    joined = join_monthly_index(films, parse_index(load_index(spark, folder)))
    return joined.select("title", "runtime", "release_month", "CPIAUCSL")


def lookup_base_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The base month's index value; fails unless exactly one exists."""
    return lookup_base_index(parse_index(load_index(spark, folder)), BASE_MONTH)


def inflation_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the multiplier into base-month money."""
    return inflation_factors(parse_index(load_index(spark, folder)), BASE_MONTH)


def adjust_inflation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Released films' budget and revenue restated in base-month money."""
    films = _films(spark, folder)
    index = with_factors(parse_index(load_index(spark, folder)), BASE_MONTH)
    adjusted = adjust_inflation(join_monthly_index(films, index))
    return adjusted.select(
        "title", "runtime", "release_month", "budget", "revenue", "budget_adjusted_cpi", "revenue_adjusted_cpi"
    )



# Equivalent SQL ---------------------------------------------------------------
# DuckDB statements of the stages plain SQL can express exactly, over the raw
# tables registered under their own names. The tests compare each job with
# its statement.

CAST_NUMERIC_SQL = r"""
SELECT id,
  CASE WHEN regexp_full_match(trim(vote_average, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN CAST(trim(vote_average, ' ') AS DOUBLE) END AS vote_average,
  CASE WHEN regexp_full_match(trim(vote_count, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(vote_count, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS vote_count,
  CASE WHEN regexp_full_match(trim(revenue, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(revenue, ' '), '^[+-]?[0-9]+') AS BIGINT) END AS revenue,
  CASE WHEN regexp_full_match(trim(runtime, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(runtime, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS runtime,
  CASE WHEN regexp_full_match(trim(budget, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(budget, ' '), '^[+-]?[0-9]+') AS BIGINT) END AS budget
FROM film_catalog
"""

FILTER_RUNTIME_SQL = r"""
SELECT id, runtime FROM (
  SELECT id,
    CASE WHEN regexp_full_match(trim(runtime, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(runtime, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS runtime
  FROM film_catalog)
WHERE runtime > 0
"""

FILTER_REVENUE_SQL = r"""
SELECT id, revenue FROM (
  SELECT id,
    CASE WHEN regexp_full_match(trim(revenue, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(revenue, ' '), '^[+-]?[0-9]+') AS BIGINT) END AS revenue
  FROM film_catalog)
WHERE revenue > 0
"""

FILTER_RELEASED_SQL = """
SELECT id, status FROM film_catalog WHERE status = 'Released'
"""

DROP_COLUMNS_SQL = """
SELECT title, status, release_date, revenue, runtime, budget, genres FROM film_catalog
"""

STRIP_QUOTES_SQL = """
SELECT replace(description, '"', '') AS description, replace(stars, '"', '') AS stars FROM film_credits
"""

RENAME_COLUMNS_SQL = """
SELECT movie, genre,
  TRY_CAST(NULLIF(regexp_replace(runtime, '[^0-9]', '', 'g'), '') AS INTEGER) AS runtime_,
  certificate, rating, director, stars, description, votes
FROM film_credits
"""

LOOKUP_BASE_INDEX_SQL = """
SELECT DATE '2025-02-01' AS base_date, CPIAUCSL AS base_index
FROM cpi_monthly
WHERE regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(observation_date AS DATE) = DATE '2025-02-01'
"""

INFLATION_FACTORS_SQL = """
WITH idx AS (
  SELECT CASE WHEN regexp_full_match(observation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(observation_date AS DATE) END AS observation_date,
         CPIAUCSL
  FROM cpi_monthly)
SELECT observation_date, CPIAUCSL,
       (SELECT CPIAUCSL FROM idx WHERE observation_date = DATE '2025-02-01') / NULLIF(CPIAUCSL, 0) AS factor
FROM idx
WHERE observation_date IS NOT NULL
"""
