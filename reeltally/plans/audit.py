"""Audit of the rows each curation stage removes.

The curation drops rows silently at a dozen places. This report counts, per
stage, the rows removed there (a row counts at the first stage that removes
it; repeated rows count each time), next to the rows read.

Each count comes from a distributed aggregate over the same lazy branches the
curation uses. The aggregates return one row each; their per-stage
contributions (some negative, e.g. "rows kept minus groups") are unioned and
summed per stage, so no keyless join is needed to combine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions import lower_key, month_start
from reeltally.operators.catalog import FILM_COLUMNS, dedupe_catalog, released_films
from reeltally.operators.credits import dedupe_credits, explode_genres, link_ready
from reeltally.operators.inflation import join_monthly_index, parse_index
from reeltally.operators.linking import join_title_runtime, unmatched_films

# Stages in curation order.
AUDIT_STAGES = (
    "catalog_input",
    "catalog_null_title",
    "catalog_duplicate",
    "catalog_runtime",
    "catalog_status",
    "credits_input",
    "credits_null_director",
    "credits_duplicate",
    "credits_null_genre",
    "catalog_unlinked",
    "link_no_index",
    "zero_revenue",
)


def _count() -> Column:
    return F.count(F.lit(1))


def _contributions(agg: DataFrame, parts: list[tuple[str, Column]]) -> DataFrame:
    """(stage, rows) rows from a one-row aggregate, one per ``(stage, expression)``."""
    rows = F.array(*[F.struct(F.lit(stage).alias("stage"), expr.cast("bigint").alias("rows")) for stage, expr in parts])
    return agg.select(F.inline(rows))


def curation_drop_audit(catalog: DataFrame, credits: DataFrame, index_raw: DataFrame) -> DataFrame:
    """One row per stage: ``stage`` and ``rows`` removed (or read, for inputs).

    ``catalog`` and ``credits`` are prepared records (see
    :func:`reeltally.operators.catalog.prepare_catalog` and
    :func:`reeltally.operators.credits.prepare_credits`): every input row,
    typed and cleaned, none dropped yet.
    """
    titled = catalog.select("id", *FILM_COLUMNS)
    catalog_read = titled.agg(_count().alias("n"), F.count_if(F.col("title").isNull()).alias("null_title"))

    deduped = dedupe_catalog(titled.where(F.col("title").isNotNull()))
    positive_runtime = F.coalesce(F.col("runtime") > 0, F.lit(False))
    released = F.coalesce((F.length("title") > 0) & (F.col("status") == "Released"), F.lit(False))
    catalog_kept = deduped.agg(
        _count().alias("groups"),
        F.count_if(~positive_runtime).alias("bad_runtime"),
        F.count_if(positive_runtime & ~released).alias("bad_status"),
    )

    prepared = credits
    credits_read = prepared.agg(_count().alias("n"), F.count_if(F.col("director").isNull()).alias("null_director"))
    kept = dedupe_credits(prepared)
    credits_kept = kept.agg(_count().alias("groups"), F.count_if(F.col("genre").isNull()).alias("null_genre"))

    films = released_films(deduped).select(
        "title",
        "runtime",
        "revenue",
        lower_key("title").alias("title_lower"),
        month_start("release_date").alias("release_month"),
    )
    credit_rows = link_ready(explode_genres(kept)).select("movie_lower", "runtime_")
    unlinked = unmatched_films(films, credit_rows).agg(_count().alias("n"))
    pairs = join_title_runtime(films, credit_rows)
    pair_count = pairs.agg(_count().alias("n"))
    indexed = join_monthly_index(pairs, parse_index(index_raw)).agg(
        _count().alias("n"),
        F.count_if(~F.coalesce(F.col("revenue") > 0, F.lit(False))).alias("zero_revenue"),
    )

    c = F.col
    parts = [
        _contributions(
            catalog_read,
            [
                ("catalog_input", c("n")),
                ("catalog_null_title", c("null_title")),
                ("catalog_duplicate", c("n") - c("null_title")),
            ],
        ),
        _contributions(
            catalog_kept,
            [
                ("catalog_duplicate", -c("groups")),
                ("catalog_runtime", c("bad_runtime")),
                ("catalog_status", c("bad_status")),
            ],
        ),
        _contributions(
            credits_read,
            [
                ("credits_input", c("n")),
                ("credits_null_director", c("null_director")),
                ("credits_duplicate", c("n") - c("null_director")),
            ],
        ),
        _contributions(
            credits_kept,
            [("credits_duplicate", -c("groups")), ("credits_null_genre", c("null_genre"))],
        ),
        _contributions(unlinked, [("catalog_unlinked", c("n"))]),
        _contributions(pair_count, [("link_no_index", c("n"))]),
        _contributions(indexed, [("link_no_index", -c("n")), ("zero_revenue", c("zero_revenue"))]),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionAll(part)
    order = F.array_position(F.array(*[F.lit(s) for s in AUDIT_STAGES]), F.col("stage"))
    return (
        combined.groupBy("stage")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
        .orderBy(order)
    )
