"""Profiles of the raw inputs, so that a changed or broken source is noticed before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its rows, NULLs, distinct values and, for text, the usual value and lengths.

    Text is compared as it stands, and empty text is a value. ``most_common``
    is the value of the most rows, the smallest by code point among equals;
    it, its count and the lengths are NULL for other types and where there is
    no value. Equal values are counted before they are compared, so a value
    that fills a column costs no more than a rare one.
    """
    columns = [(f.name, isinstance(f.dataType, StringType)) for f in table.schema]
    cells = table.select(*[F.col(f"`{c}`").cast("string").alias(c) for c, _ in columns]).unpivot(
        [], [f"`{c}`" for c, _ in columns], "column_name", "value"
    )
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    common = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("order"), "value")))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct"),
        common.alias("common"),
        F.min(F.length("value")).alias("shortest"),
        F.max(F.length("value")).alias("longest"),
    )
    names = table.sparkSession.createDataFrame(columns, "column_name string, is_text boolean")
    of_text = lambda value: F.when(F.col("is_text"), value)
    return names.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.coalesce("nulls", F.lit(0)).alias("null_count"),
        F.coalesce("distinct", F.lit(0)).alias("distinct_count"),
        of_text(F.col("common.value")).alias("most_common"),
        of_text(-F.col("common.order")).alias("most_common_count"),
        of_text(F.col("shortest")).alias("min_length"),
        of_text(F.col("longest")).alias("max_length"),
    )
