"""Jobs that show a column rule on every distinct value it meets in the inputs.

Each job reads the raw inputs in ``folder``, gathers the distinct values of
the columns a rule is applied to, and returns ``value`` beside the rule's
result. They are the audit trail of the cleaning: a data team reviews them
when a new dump arrives, and they double as regression tables for the rules.
The distinct step is a shuffle aggregate, so the jobs scale with the number of
distinct values, not with a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions import (
    blank_to_null,
    clean_name,
    clean_text,
    keep_name_chars,
    lower_key,
    map_certificate,
    month_key,
    month_start,
    null_tokens,
    parse_date,
    parse_runtime,
    repair_encoding,
    split_items,
    strip_list_syntax,
    year_key,
)
from reeltally.sources.raw import load_catalog, load_credits, load_index


def _values(frames: list[tuple[DataFrame, str]], keep_null: bool = False) -> DataFrame:
    """Distinct values of the given ``(frame, column)`` pairs as one ``value`` column."""
    parts = [df.select(F.col(c).alias("value")) for df, c in frames]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionAll(part)
    if not keep_null:
        union = union.where(F.col("value").isNotNull())
    return union.distinct()


def _titles_and_credits(spark: SparkSession, folder: str, credit_columns: tuple[str, ...]) -> DataFrame:
    catalog = load_catalog(spark, folder)
    credits = load_credits(spark, folder)
    return _values([(catalog, "title")] + [(credits, c) for c in credit_columns])


def null_tokens_values(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value tokens and blank text to NULL, over titles and credits text."""
    values = _titles_and_credits(spark, folder, ("movie", "director", "stars", "genre"))
    return values.select("value", null_tokens("value").alias("result"))


def repair_encoding_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mojibake repair over titles, credits titles and directors."""
    values = _titles_and_credits(spark, folder, ("movie", "director"))
    return values.select("value", repair_encoding("value").alias("result"))


def strip_list_syntax_values(spark: SparkSession, folder: str) -> DataFrame:
    """List-literal removal over directors and stars."""
    credits = load_credits(spark, folder)
    values = _values([(credits, "director"), (credits, "stars")])
    return values.select("value", strip_list_syntax("value").alias("result"))


def keep_name_chars_values(spark: SparkSession, folder: str) -> DataFrame:
    """Name-character filter over directors."""
    values = _values([(load_credits(spark, folder), "director")])
    return values.select("value", keep_name_chars("value").alias("result"))


def clean_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Standard text cleaning over titles, credits titles, stars and genres."""
    values = _titles_and_credits(spark, folder, ("movie", "stars", "genre"))
    return values.select("value", clean_text("value").alias("result"))


def clean_name_values(spark: SparkSession, folder: str) -> DataFrame:
    """Person-name cleaning over directors."""
    values = _values([(load_credits(spark, folder), "director")])
    return values.select("value", clean_name("value").alias("result"))


def blank_to_null_values(spark: SparkSession, folder: str) -> DataFrame:
    """Space-only directors to NULL."""
    values = _values([(load_credits(spark, folder), "director")])
    return values.select("value", blank_to_null("value").alias("result"))


def lower_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Join keys of catalog and credits titles."""
    values = _titles_and_credits(spark, folder, ("movie",))
    return values.select("value", lower_key("value").alias("result"))


def map_certificate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Certificate class of every scraped label, NULL included."""
    values = _values([(load_credits(spark, folder), "certificate")], keep_null=True)
    return values.select("value", map_certificate("value").alias("class"))


def parse_runtime_values(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes read from every credits runtime text, NULL included."""
    values = _values([(load_credits(spark, folder), "runtime")], keep_null=True)
    return values.select("value", parse_runtime("value").alias("minutes"))


def parse_date_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed release and index dates, NULL included."""
    values = _values(
        [(load_catalog(spark, folder), "release_date"), (load_index(spark, folder), "observation_date")],
        keep_null=True,
    )
    return values.select("value", parse_date("value").alias("parsed"))


def _release_dates(spark: SparkSession, folder: str) -> DataFrame:
    catalog = load_catalog(spark, folder)
    return (
        catalog.select(parse_date("release_date").alias("release_date"))
        .where(F.col("release_date").isNotNull())
        .distinct()
    )


def month_start_values(spark: SparkSession, folder: str) -> DataFrame:
    """First day of the month of every parsed release date."""
    return _release_dates(spark, folder).select("release_date", month_start("release_date").alias("release_month"))


def date_parts_values(spark: SparkSession, folder: str) -> DataFrame:
    """Year and month grouping keys of every parsed release date."""
    return _release_dates(spark, folder).select(
        "release_date", year_key("release_date").alias("year"), month_key("release_date").alias("month")
    )


def split_genres_values(spark: SparkSession, folder: str) -> DataFrame:
    """Genre items of every cleaned genre text."""
    credits = load_credits(spark, folder)
    values = credits.select(clean_text("genre").alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.select("value", split_items("value").alias("items"))


# Equivalent SQL ---------------------------------------------------------------
# DuckDB statements of the rules plain SQL can express exactly, over the raw
# tables registered under their own names. White space is the Unicode
# White_Space set plus U+001C..U+001F, spelled out for RE2.

NULL_TOKENS_SQL = r"""
SELECT value,
  CASE WHEN regexp_full_match(value, '[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
         OR value IN ('[]', 'nan', 'NaN', 'null', 'NULL') THEN NULL ELSE value END AS result
FROM (SELECT title AS value FROM film_catalog
      UNION SELECT movie FROM film_credits UNION SELECT director FROM film_credits
      UNION SELECT stars FROM film_credits UNION SELECT genre FROM film_credits)
WHERE value IS NOT NULL
"""

STRIP_LIST_SYNTAX_SQL = r"""
SELECT value,
  NULLIF(regexp_replace(regexp_replace(value, '[\[\]'']', '', 'g'),
    '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g'), '') AS result
FROM (SELECT director AS value FROM film_credits UNION SELECT stars FROM film_credits)
WHERE value IS NOT NULL
"""

KEEP_NAME_CHARS_SQL = """
SELECT value, regexp_replace(value, '[^A-Za-zÀ-ÖØ-öø-ÿ''. ]', '', 'g') AS result
FROM (SELECT DISTINCT director AS value FROM film_credits WHERE director IS NOT NULL)
"""

BLANK_TO_NULL_SQL = """
SELECT value, CASE WHEN trim(value, ' ') = '' THEN NULL ELSE value END AS result
FROM (SELECT DISTINCT director AS value FROM film_credits WHERE director IS NOT NULL)
"""

MAP_CERTIFICATE_SQL = """
SELECT value,
  CASE
    WHEN value IN ('G', 'U') THEN 'G'
    WHEN value IN ('PG', 'M/PG', 'TV-PG') THEN 'PG'
    WHEN value IN ('PG-13', 'UA 13+', '13+', 'UA 7+', 'U/A 7+', 'TV-14') THEN 'PG-13'
    WHEN value IN ('R', 'M') THEN 'R'
    WHEN value IN ('NC-17', 'X') THEN 'NC-17'
    WHEN value IN ('18+', '18', '16+', '16') THEN '18+'
    WHEN value IN ('15+', '15') THEN '15+'
    WHEN value IN ('12+', '12', '13') THEN '12+'
    WHEN value IN ('Not Rated', 'Unrated', 'Passed', 'Approved', 'All') THEN 'Not Rated'
    WHEN value = '(Banned)' THEN 'Banned'
    ELSE value END AS class
FROM (SELECT DISTINCT certificate AS value FROM film_credits)
"""

PARSE_RUNTIME_SQL = """
SELECT value, TRY_CAST(NULLIF(regexp_replace(value, '[^0-9]', '', 'g'), '') AS INTEGER) AS minutes
FROM (SELECT DISTINCT runtime AS value FROM film_credits)
"""

PARSE_DATE_SQL = """
SELECT value,
  CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(value AS DATE) END AS parsed
FROM (SELECT release_date AS value FROM film_catalog UNION SELECT observation_date FROM cpi_monthly)
"""

MONTH_START_SQL = """
SELECT DISTINCT d AS release_date, CAST(date_trunc('month', d) AS DATE) AS release_month
FROM (SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(release_date AS DATE) END AS d FROM film_catalog)
WHERE d IS NOT NULL
"""

DATE_PARTS_SQL = """
SELECT DISTINCT d AS release_date, year(d) AS year, month(d) AS month
FROM (SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(release_date AS DATE) END AS d FROM film_catalog)
WHERE d IS NOT NULL
"""
