"""The refresh from CSV exports into a folder, and its views in a later session."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest

from reeltally.plans.csv_refresh import refresh_from_csv
from reeltally.plans.outputs import read_export
from reeltally.schemas import MissingColumnsError
from reeltally.sources.csv import CSV_MISSING_TOKENS, describe_inferred, write_csv
from tests import brute

NAMES = ("film_catalog", "film_credits", "cpi_monthly")

LATER_SESSION = """
import sys
from reeltally.plans.csv_refresh import open_views
from reeltally.session import build_session
spark = build_session("local[2]", extra={"spark.sql.shuffle.partitions": "2"})
for row in open_views(spark, sys.argv[1]).collect():
    print("VIEW", row.view_name, row.row_count, spark.table(row.view_name).count())
"""


def _exports(spark, source, files):
    """The tables as CSV, with their columns turned round."""
    folder = tempfile.mkdtemp(prefix="exports-")
    for name in NAMES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        write_csv(table.select(*reversed(table.columns)).repartition(files), f"{folder}/{name}")
    return [f"{folder}/{name}" for name in NAMES]


def _expected(source):
    catalog, credits, index = (brute.records(f"{source}/{name}.parquet") for name in NAMES)
    without = lambda rows, tokens: [{c: None if v in tokens else v for c, v in r.items()} for r in rows]
    return brute.curate_records(without(catalog, ("",)), without(credits, CSV_MISSING_TOKENS), index)


def test_a_missing_column_fails_before_anything_is_replaced(spark, small):
    catalog, credits, index = _exports(spark, small, 1)
    output = tempfile.mkdtemp(prefix="output-")
    with pytest.raises(MissingColumnsError):
        refresh_from_csv(spark, catalog, index, credits, output)
    assert os.listdir(output) == []


def test_inferred_types_and_counts(spark):
    folder = tempfile.mkdtemp(prefix="inferred-")
    table = spark.createDataFrame([(1, 2.5, "a"), (2, None, "b, c"), (None, 3.0, None)], "n int, x double, t string")
    write_csv(table, folder)
    found = [tuple(r) for r in describe_inferred(spark, {"made_up": folder}).collect()]
    assert found == [("made_up", "n", "int", 2), ("made_up", "x", "double", 2), ("made_up", "t", "string", 2)]
