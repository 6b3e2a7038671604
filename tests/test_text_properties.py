"""Properties that cleaned text must have, on random text."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reeltally.functions import clean_columns, clean_name, clean_text, repair_encoding

# Made-up text for the test: plain and accented letters, list syntax, white
# space of several kinds, compatibility characters, and mojibake made by
# reading UTF-8 bytes as Latin-1.
PIECES = st.sampled_from(
    ["\x00", "a", "Z", "é", "ß", "東", "²", "ﬁ", "Ⅻ", "[", "]", "'", '"', ",", " ", "\t", "\n", "　", "\x1c", "\x85", "nan", "NaN", "-", "."]
)
PLAIN = st.lists(PIECES, max_size=8).map("".join)
MOJIBAKE = PLAIN.map(lambda s: s.encode("utf-8").decode("latin-1"))
TEXT = st.one_of(PLAIN, MOJIBAKE, st.text(max_size=6))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(PLAIN, min_size=1, max_size=40))
def test_misread_text_is_repaired(spark, values):
    misread = [(v, v.encode("utf-8").decode("latin-1")) for v in values]
    df = spark.createDataFrame(misread, "v string, misread string")
    for v, repaired in df.select("v", repair_encoding("misread")).collect():
        assert repaired == unicodedata.normalize("NFKC", v), v


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=40))
def test_cleaned_text_has_no_list_syntax_or_outer_space(spark, values):
    df = spark.createDataFrame([(v, v) for v in values], "v string, w string")
    rows = df.select(clean_text("v").alias("v"), clean_name("v").alias("w")).collect()
    for text in (t for r in rows for t in r if t is not None):
        assert text and text == text.strip() and not set(text) & set("[]'"), text
    assert clean_columns(df, text=["v"], names=["w"]).collect() == rows
