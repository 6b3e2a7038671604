"""Jobs that plain SQL can state exactly, against their equivalent DuckDB statements."""

from __future__ import annotations

import os

import duckdb
import pytest

from reeltally.plans import column_jobs, jobs

from tests.helpers import assert_same_bag

CASES = [
    (jobs.cast_numeric_job, jobs.CAST_NUMERIC_SQL),
    (jobs.filter_runtime_job, jobs.FILTER_RUNTIME_SQL),
    (jobs.filter_revenue_job, jobs.FILTER_REVENUE_SQL),
    (jobs.filter_released_job, jobs.FILTER_RELEASED_SQL),
    (jobs.drop_columns_job, jobs.DROP_COLUMNS_SQL),
    (jobs.strip_quotes_job, jobs.STRIP_QUOTES_SQL),
    (jobs.rename_columns_job, jobs.RENAME_COLUMNS_SQL),
    (jobs.lookup_base_index_job, jobs.LOOKUP_BASE_INDEX_SQL),
    (jobs.inflation_factors_job, jobs.INFLATION_FACTORS_SQL),
    (column_jobs.null_tokens_values, column_jobs.NULL_TOKENS_SQL),
    (column_jobs.strip_list_syntax_values, column_jobs.STRIP_LIST_SYNTAX_SQL),
    (column_jobs.keep_name_chars_values, column_jobs.KEEP_NAME_CHARS_SQL),
    (column_jobs.blank_to_null_values, column_jobs.BLANK_TO_NULL_SQL),
    (column_jobs.map_certificate_values, column_jobs.MAP_CERTIFICATE_SQL),
    (column_jobs.parse_runtime_values, column_jobs.PARSE_RUNTIME_SQL),
    (column_jobs.parse_date_values, column_jobs.PARSE_DATE_SQL),
    (column_jobs.month_start_values, column_jobs.MONTH_START_SQL),
    (column_jobs.date_parts_values, column_jobs.DATE_PARTS_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("film_catalog", "film_credits", "cpi_monthly"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()], columns


@pytest.mark.parametrize("which", ["odd", "medium"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_equivalent_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    expected, columns = _duck(folder, sql)
    actual = job(spark, folder)
    assert actual.columns == columns
    assert_same_bag(actual.collect(), expected, columns)
