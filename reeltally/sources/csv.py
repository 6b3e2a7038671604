"""Headered CSV in and out, with RFC 4180 quoting.

Readers bind columns by header name, never by position, and read every field
as text first; typing is a separate, explicit cast, so a malformed value
becomes NULL instead of shifting columns. ``multiLine`` parsing is needed for
quoted line breaks and makes each file one task, so large inputs should come
as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions import parse_date
from reeltally.operators.catalog import numeric_columns
from reeltally.schemas import CATALOG_COLUMNS, CATALOG_REQUIRED, require_columns

# Field values read as missing: the empty field and the usual spreadsheet and
# dataframe missing-value spellings, matched exactly.
CSV_MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "None",
    "null",
    "NULL",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# RFC 4180: fields quoted with '"', a quote inside a quoted field doubled.
READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}

# An export tells empty text (a quoted empty field) from NULL (nothing between the commas).
EXPORT_WRITE_OPTIONS = {**WRITE_OPTIONS, "emptyValue": '""'}
EXPORT_READ_OPTIONS = {**READ_OPTIONS, "nullValue": "\0"}


def read_csv_text(
    spark: SparkSession,
    path: str,
    required: tuple[str, ...] = (),
    missing_tokens: tuple[str, ...] | None = CSV_MISSING_TOKENS,
) -> DataFrame:
    """Every column as text, bound by header name; missing tokens to NULL.

    Fails when a ``required`` column is not in the header.
    """
    df = require_columns(spark.read.options(**READ_OPTIONS).csv(path), required, path)
    if not missing_tokens:
        return df
    return df.select(*[F.when(~F.col(c).isin(*missing_tokens), F.col(c)).alias(c) for c in df.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header plus types guessed from the contents (an extra pass over the data)."""
    return spark.read.options(**READ_OPTIONS, inferSchema="true").csv(path)


def cast_by_name(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``try_cast`` the named columns; others are left as they are."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def read_export_text(spark: SparkSession, path: str, required: tuple[str, ...] = ()) -> DataFrame:
    """An export's columns as text, with empty text and NULL as they were written."""
    return require_columns(spark.read.options(**EXPORT_READ_OPTIONS).csv(path), required, path)


def write_csv(df: DataFrame, path: str, options: dict[str, str] = WRITE_OPTIONS) -> None:
    """Write headered RFC 4180 CSV to ``path``, replacing what is there.

    Leading and trailing spaces are kept, NULL is written as an empty field,
    and with the default options an empty string is written the same way, so
    it reads back as NULL.
    """
    df.write.mode("overwrite").options(**options).csv(path)


def export_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as exactly one headered CSV file ``<folder>/<file_name>``.

    The rows are shuffled into one partition (upstream stages stay parallel)
    and written by one task; the folder is replaced as a whole, so an earlier
    export never lingers. The part file Spark names is then renamed to the
    fixed name. A rerun after a stop simply writes the folder again.
    """
    write_csv(df.repartition(1), folder, EXPORT_WRITE_OPTIONS)
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    folder_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = folder_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(folder_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(folder_path, file_name)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not rename {parts[0]} to {target}")
    return target.toString()


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A catalog CSV export read by header name and cast to the declared types.

    Numbers follow the catalog's numeric rules, the release date must be
    ``yyyy-MM-dd``, ``id`` is a 64-bit integer, and every other column
    (including any extra column) stays text. Empty fields are NULL.
    """
    text = read_csv_text(spark, path, required=CATALOG_REQUIRED, missing_tokens=("",))
    typed = text.withColumns(
        {**numeric_columns(text), "release_date": parse_date("release_date"), "id": F.col("id").try_cast("bigint")}
    )
    known = [c for c in CATALOG_COLUMNS if c in typed.columns]
    return typed.select(*known, *[c for c in typed.columns if c not in known])


def describe_inferred(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read each CSV with inferred types; per table and column: type and non-NULL count."""
    parts = []
    for table, path in paths.items():
        df = read_csv_inferred(spark, path)
        counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.col(f"c{i}").alias("non_null"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
