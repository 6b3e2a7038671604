"""What changes between two states of the curated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ("release_date", "revenue", "budget", "genres")


def film_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Films that were added, removed or changed, with their values on both sides.

    A film is one exact ``(title, runtime)``; its rows agree in the compared
    columns. Values are compared exactly, and NULL equals NULL.
    """

    def films(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("title", "runtime").agg(F.first(F.struct(*COMPARED)).alias(side))

    both = films(before, "before").join(films(after, "after"), ["title", "runtime"], "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    values = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in COMPARED for side in ("before", "after")]
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select("title", "runtime", change.alias("change"), *values)
