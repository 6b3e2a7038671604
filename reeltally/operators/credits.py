"""Credits branch of the curation: clean, deduplicate, split genres.

Text columns are cleaned, directors reduced to Latin name characters, runtime
read from its digits and certificates mapped to classes. Records without a
director go, one record per exact ``(movie, runtime)`` survives (a fixed order
picks it), and the genre list is split into one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions import (
    blank_to_null,
    clean_columns,
    lower_key,
    map_certificate,
    parse_double,
    parse_runtime,
    split_items,
    strip_quotes,
)
from reeltally.operators.catalog import keep_first

# Free-text columns whose double quotes are removed before staging.
QUOTED_COLUMNS = ("description", "stars")

# Surviving record per (movie, runtime): first by these, ascending, NULLs last.
DEDUPE_ORDER = ("director", "genre", "rating", "certificate")

# Columns of the credits branch carried into the curated movies.
CREDIT_COLUMNS = ("movie", "runtime_", "certificate", "rating", "director", "genre_new", "movie_lower")


def strip_quote_columns(raw: DataFrame, columns: tuple[str, ...] = QUOTED_COLUMNS) -> DataFrame:
    """Delete double quotes from the named columns that exist."""
    present = {c: strip_quotes(c) for c in columns if c in raw.columns}
    return raw.withColumns(present) if present else raw


def prepare_credits(raw: DataFrame) -> DataFrame:
    """Cleaned and typed credits records, repeats and missing directors kept."""
    df = strip_quote_columns(raw).withColumns(
        {
            "rating": parse_double("rating"),
            "runtime": parse_runtime("runtime"),
            "certificate": map_certificate("certificate"),
        }
    )
    text = [c for c in ("movie", "stars", "genre") if c in df.columns]
    cleaned = clean_columns(df, text=text, names=["director"])
    return cleaned.withColumn("director", blank_to_null("director"))


def dedupe_credits(prepared: DataFrame, keys: tuple[str, ...] = ("movie", "runtime")) -> DataFrame:
    """Drop records without a director, then keep one per exact ``keys``.

    The survivor is the first by director, genre, rating and certificate,
    ascending with NULLs last and text by code point; stars break any
    remaining tie, so the result never depends on input order.
    """
    with_director = prepared.where(F.col("director").isNotNull())
    tie_breakers = tuple(c for c in ("stars",) if c in prepared.columns)
    order = []
    for c in DEDUPE_ORDER + tie_breakers:
        order += [F.col(c).isNull(), F.col(c)]
    payload = DEDUPE_ORDER + tie_breakers
    return keep_first(with_director, keys, tuple(order), payload)


def explode_genres(deduped: DataFrame) -> DataFrame:
    """One row per genre item as ``genre_new``; a NULL genre removes the row."""
    return deduped.withColumn("genre_new", F.explode(split_items("genre")))


def link_ready(df: DataFrame) -> DataFrame:
    """Rename ``runtime`` to ``runtime_`` and add the ``movie_lower`` join key."""
    return df.withColumnRenamed("runtime", "runtime_").withColumn("movie_lower", lower_key("movie"))


def genre_rows_from_prepared(prepared: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated credits, one row per genre item, from prepared records."""
    exploded = link_ready(explode_genres(dedupe_credits(prepared)))
    return exploded.select(*CREDIT_COLUMNS, *carry)


def whole_rows_from_prepared(prepared: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated credits with ``genre`` kept whole, from prepared records."""
    whole = link_ready(dedupe_credits(prepared))
    columns = [c for c in CREDIT_COLUMNS if c != "genre_new"]
    return whole.select(*columns, "genre", *carry)


def clean_credits_genres(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned, deduplicated credits, one row per genre item, ready to link."""
    return genre_rows_from_prepared(prepare_credits(raw), carry)


def clean_credits_whole(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`clean_credits_genres` without the genre split: ``genre`` kept whole."""
    return whole_rows_from_prepared(prepare_credits(raw), carry)
