"""Catalog branch of the curation: parse, clean titles, deduplicate, filter.

Order matters and is kept: titles are cleaned and missing ones dropped, then
one record per exact ``(title, runtime)`` survives (the lowest ``id``), and only
then are runtime and release status tested. An unreleased record can therefore
win the dedupe and take its released twin out with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions import (
    clean_columns,
    lower_key,
    month_start,
    parse_date,
    parse_double,
    parse_whole,
)

# Catalog columns carried into the curated movies.
FILM_COLUMNS = ("title", "status", "release_date", "revenue", "runtime", "budget", "genres")

NUMERIC_TYPES = {
    "vote_average": "double",
    "vote_count": "int",
    "revenue": "bigint",
    "runtime": "int",
    "budget": "bigint",
}


def numeric_columns(raw: DataFrame) -> dict[str, Column]:
    """Typed versions of the catalog's numeric text columns."""
    return {
        name: parse_double(name) if data_type == "double" else parse_whole(name, data_type)
        for name, data_type in NUMERIC_TYPES.items()
        if name in raw.columns
    }


def parse_catalog(raw: DataFrame) -> DataFrame:
    """Numbers and the release date parsed; bad values become NULL."""
    return raw.withColumns({**numeric_columns(raw), "release_date": parse_date("release_date")})


def cast_numeric(raw: DataFrame) -> DataFrame:
    """``id`` and the catalog's numeric columns, typed."""
    return raw.select("id", *[expr.alias(name) for name, expr in numeric_columns(raw).items()])


def keep_first(
    df: DataFrame,
    keys: tuple[str, ...],
    order: tuple[Column, ...],
    payload: tuple[str, ...],
    descending: bool = False,
) -> DataFrame:
    """One row per distinct ``keys``: the first by ``order``, carrying ``payload``.

    Written as ``min(struct(order..., payload...))`` per key (``max`` when
    ``descending``): a sort-based, spill-safe aggregate with a map-side
    partial step, so a key that holds a large share of all rows is reduced to
    one row per task before the shuffle instead of landing whole in one task.
    """
    ordered = [o.alias(f"_order{i}") for i, o in enumerate(order)]
    pick = F.max if descending else F.min
    best = pick(F.struct(*ordered, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def dedupe_catalog(titled: DataFrame, keys: tuple[str, ...] = ("title", "runtime")) -> DataFrame:
    """Keep the lowest-``id`` record per exact ``keys`` (NULL runtime is a group)."""
    payload = tuple(c for c in titled.columns if c not in keys)
    return keep_first(titled, keys, (F.col("id"),), payload)


def released_films(deduped: DataFrame) -> DataFrame:
    """Positive runtime, non-empty title, status exactly ``Released``."""
    return deduped.where(
        (F.col("runtime") > 0) & (F.length("title") > 0) & (F.col("status") == "Released")
    )


def prepare_catalog(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every catalog record, parsed, with its title cleaned (NULL when unusable).

    ``carry`` names further raw columns to keep.
    """
    parsed = parse_catalog(raw.select("id", *FILM_COLUMNS, *carry))
    return clean_columns(parsed, text=["title"])


def films_from_prepared(prepared: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Released, deduplicated films from prepared records (see :func:`prepare_catalog`)."""
    titled = prepared.select("id", *FILM_COLUMNS, *carry).where(F.col("title").isNotNull())
    films = released_films(dedupe_catalog(titled)).drop("id")
    return films.select(
        *FILM_COLUMNS,
        month_start("release_date").alias("release_month"),
        lower_key("title").alias("title_lower"),
        *carry,
    )


def clean_catalog_films(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Released, deduplicated catalog films with ``release_month`` and ``title_lower``.

    One row per ``(title, runtime)``. ``carry`` names further raw columns to
    keep, taken from the surviving record.
    """
    return films_from_prepared(prepare_catalog(raw, carry), carry)
