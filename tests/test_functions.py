"""Column rules: worked cases, and every distinct value of the inputs against a brute-force statement."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reeltally.functions import (
    blank_to_null,
    clean_columns,
    clean_name,
    clean_text,
    keep_name_chars,
    lower_key,
    map_certificate,
    null_tokens,
    parse_date,
    parse_double,
    parse_runtime,
    parse_whole,
    repair_encoding,
    split_items,
    strip_list_syntax,
    strip_quotes,
    trimmed_items,
)

from tests import brute


def _apply(spark, values, fn, data_type="string"):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select("value", fn(F.col("value")).alias("result")).collect()
    return {r["value"]: r["result"] for r in rows}


# Worked cases, made up for the test, including deliberately garbled text.
CLEAN_TEXT_CASES = {
    'a "big" day': 'a "big" day',
    "CafÃ©": "Café",
    "Café": "Café",
    "東京": "東京",
    "OrbitÂ²": "Orbit2",
    "Orbit²": "Orbit²",
    "['Al', 'Bo']": "Al, Bo",
    "[]": None,
    "NaN": None,
    "['']": None,
    "\t": None,
    " nan": "nan",
    "Nan": "Nan",
    "\n Drama  ": "Drama",
    "": None,
    "null": None,
}


def test_clean_text_cases(spark):
    out = _apply(spark, list(CLEAN_TEXT_CASES), clean_text)
    assert out == CLEAN_TEXT_CASES


def test_clean_name_cases(spark):
    # Made-up names for the test, some deliberately garbled.
    cases = {
        "['Jean-Luc Roy', 'Bo Kim']": "JeanLuc Roy Bo Kim",
        "J. O'Neil": "J. ONeil",
        "['山田']": None,
        "RenÃ© Kim": "René Kim",
        "   ": None,
        "[]": None,
    }
    assert _apply(spark, list(cases), clean_name) == cases


def test_null_token_cases(spark):
    cases = {"": None, " \n": None, "\u3000": None, "\x1c": None, "[]": None, "nan": None, "NaN": None, "null": None, "NULL": None}
    cases |= {same: same for same in (" nan", "Nan", "[ ]", "N/A", " x ", "nullnull")}
    assert _apply(spark, list(cases), null_tokens) == cases


def test_repair_encoding_cases(spark):
    # Text deliberately garbled for the test: UTF-8 bytes read as Latin-1.
    cases = {"CafÃ©": "Café", "OrbitÂ²": "Orbit2", "Ã¯Â¬Â\x81": "Ã¯Â¬Â\x81", "ï¬\x81lm": "film", "Ã": "Ã", "Ã©é": "Ã©é"}
    cases |= {same: same for same in ("Café", "Orbit²", "東京", "ﬁlm", "plain", "")}
    cases["Ã¯Â¬Â\x81"] = "ï¬\x81"  # garbled twice, repaired once
    assert _apply(spark, list(cases), repair_encoding) == cases


def test_strip_list_syntax_cases(spark):
    cases = {"['Al', 'Bo']": "Al, Bo", "[]": None, "J. O'Neil": "J. ONeil", " [ x ] ": "x", "\u3000a b\x1c": "a b", "']['": None, "a,b": "a,b"}
    assert _apply(spark, list(cases), strip_list_syntax) == cases


def test_strip_quotes_keeps_other_marks(spark):
    cases = {'a "big" day': "a big day", '"""': "", "it's\nfine ": "it's\nfine "}
    assert _apply(spark, list(cases), strip_quotes) == cases
    assert _apply(spark, [None], strip_quotes) == {None: None}


def test_parse_runtime_cases(spark):
    cases = {"142 min": 142, "1h 30m": 130, "1,095 min": 1095, "unknown": None, "99999999999 min": None, "0 min": 0}
    assert _apply(spark, list(cases), parse_runtime) == cases


def test_parse_numbers(spark):
    doubles = {"7.1": 7.1, " 7.057 ": 7.057, "1e5": None, "tbd": None, "": None, "-2.5": -2.5, ".5": None, "5.": None}
    assert _apply(spark, list(doubles), parse_double) == doubles
    bigints = {"3000000000": 3000000000, "12.7": 12, "1500.0": 1500, "-12.7": -12, "x": None, "99999999999999999999": None}
    assert _apply(spark, list(bigints), lambda c: parse_whole(c, "bigint")) == bigints
    ints = {"3000000000": None, "90": 90, "1h 30m": None, "123\n": None, "+5": 5}
    assert _apply(spark, list(ints), lambda c: parse_whole(c, "int")) == ints


def test_parse_date_cases(spark):
    cases = {
        "2020-02-29": dt.date(2020, 2, 29),
        "2020-02-30": None,
        "2019-02-30": None,
        "15/03/2012": None,
        "unknown": None,
        "2020-1-05": None,
        "2020-01-05 ": None,
    }
    assert _apply(spark, list(cases), parse_date) == cases


def test_map_certificate_first_class_wins(spark):
    cases = {"UA 13+": "PG-13", "13": "12+", "16": "18+", "pg": "pg", "Not Rated ": "Not Rated ", "U": "G", "(Banned)": "Banned", "TV-MA": "TV-MA"}
    assert _apply(spark, list(cases), map_certificate) == cases
    assert _apply(spark, [None], map_certificate) == {None: None}


def test_blank_to_null_only_spaces(spark):
    cases = {"   ": None, "": None, " Ann ": " Ann ", "\t": "\t"}
    assert _apply(spark, list(cases), blank_to_null) == cases


def test_split_items_exact_separator(spark):
    df = spark.createDataFrame([("Action, Drama",), ("Action,Drama",), ("A, , B",)], "g string")
    rows = df.select(split_items("g").alias("s"), trimmed_items("g").alias("t")).collect()
    assert [r["s"] for r in rows] == [["Action", "Drama"], ["Action,Drama"], ["A", "", "B"]]
    assert [r["t"] for r in rows] == [["Action", "Drama"], ["Action,Drama"], ["A", "B"]]


def _distinct_text(folders):
    values = set()
    for folder in folders:
        catalog = pd.read_parquet(f"{folder}/film_catalog.parquet", columns=["title", "release_date", "revenue", "runtime", "vote_average"])
        credits = pd.read_parquet(f"{folder}/film_credits.parquet")
        for frame, cols in ((catalog, catalog.columns), (credits, ["movie", "director", "stars", "genre", "runtime", "rating", "certificate"])):
            for c in cols:
                values.update(v for v in frame[c].dropna().unique())
    # Made-up edge values for the test: control characters, separators, odd spacing.
    values.update(["\x1c", "　x　", "Ã", "Ã©Ã©", " ", "x ", "ﬁlm", "Ã¯Â¬Â\x81", "İstanbul", "ΟΔΟΣ ΣΑΣ", "ẞ", "Σ"])
    return sorted(values)


@pytest.fixture(scope="module")
def all_values(odd, medium):
    return _distinct_text([odd, medium])


@pytest.mark.parametrize(
    "spark_fn, brute_fn",
    [
        (keep_name_chars, lambda v: brute.NOT_NAME.sub("", v)),
        (parse_double, brute.parse_double),
        (parse_runtime, brute.parse_runtime),
        (parse_date, brute.parse_date),
        (map_certificate, brute.map_certificate),
        (lower_key, str.lower),
    ],
)
def test_rules_match_brute_force_on_every_input_value(spark, all_values, spark_fn, brute_fn):
    out = _apply(spark, all_values, spark_fn)
    mismatches = [(v, out[v], brute_fn(v)) for v in all_values if out[v] != brute_fn(v)]
    assert not mismatches, mismatches[:10]


def test_clean_columns_equals_column_functions(spark, all_values):
    df = spark.createDataFrame([(v, v) for v in all_values], "a string, b string")
    together = clean_columns(df, text=["a"], names=["b"]).collect()
    texts, names = (_apply(spark, all_values, f) for f in (clean_text, clean_name))
    assert [(r["a"], r["b"]) for r in together] == [(texts[v], names[v]) for v in all_values]
