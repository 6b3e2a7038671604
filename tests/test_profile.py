"""The column profiles against counts over the same files in plain Python."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from reeltally.plans.jobs import profile_raw_inputs_job
from reeltally.plans.profile import profile_columns
from tests.helpers import assert_same_bag

INPUTS = ("film_catalog", "film_credits", "cpi_monthly", "catalog_refresh")


def test_profile_of_every_column(spark, odd):
    expected = []
    for name in INPUTS:
        table = pq.read_table(f"{odd}/{name}.parquet")
        for column in table.column_names:
            values = table.column(column).to_pylist()
            counts = Counter(v for v in values if v is not None)
            row = {"table_name": name, "column_name": column, "row_count": len(values), "null_count": values.count(None), "distinct_count": len(counts)}
            row |= dict.fromkeys(("most_common", "most_common_count", "min_length", "max_length"))
            if any(isinstance(v, str) for v in counts):
                value, n = min(counts.items(), key=lambda item: (-item[1], item[0]))
                row |= {"most_common": value, "most_common_count": n, "min_length": min(map(len, counts)), "max_length": max(map(len, counts))}
            expected.append(row)
    assert_same_bag(profile_raw_inputs_job(spark, odd).collect(), expected, list(expected[0]))


def test_columns_without_values_have_a_row(spark):
    table = spark.createDataFrame([(None, "")], "a string, `b.c` string")
    assert sorted(tuple(r)[1:] for r in profile_columns(table, "t").collect()) == [
        ("a", 1, 1, 0, None, None, None, None), ("b.c", 1, 0, 1, "", 1, 0, 0),
    ]
    assert [tuple(r)[2:5] for r in profile_columns(table.limit(0), "t").collect()] == [(0, 0, 0)] * 2
