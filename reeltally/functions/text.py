"""Text cleaning as Spark column expressions.

Every function here maps a ``Column`` (or column name) to a ``Column`` and stays
inside the JVM, except Unicode NFKC normalization, which Spark lacks: that one
step runs in an Arrow-batched pandas UDF and only ever sees values that were
actually re-decoded and still carry non-ASCII characters (all other rows pass
NULL, so the Python worker does almost no work for them).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Characters treated as white space when trimming or testing for blank text:
# the Unicode White_Space property plus the four information separators
# U+001C..U+001F, which Python's str.strip() also removes.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1C-\x1F]"

# Exact, case-sensitive, untrimmed values that mean "missing" in the scraped
# text columns.
MISSING_TOKENS = ("[]", "nan", "NaN", "null", "NULL")

# Characters kept in person names: ASCII letters, the Latin-1 letters
# U+00C0-U+00D6, U+00D8-U+00F6 and U+00F8-U+00FF, apostrophe, period, space.
NAME_CHAR_CLASS = "A-Za-zÀ-ÖØ-öø-ÿ'. "

# Characters deleted from list literals such as "['Al', 'Bo']".
LIST_SYNTAX_CHARS = "[]'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL for empty or white-space-only text and for the missing-value tokens.

    Tokens are compared untrimmed and case-sensitively, so ``' nan'`` stays.
    """
    c = _col(c)
    blank = c.rlike(f"^{WHITE_SPACE_CLASS}*$")
    return F.when(~(blank | c.isin(*tokens)), c)


# The two UDFs below import what they need inside their bodies and use no
# module globals, so they are shipped to Python workers by value and run even
# where this package is not installed. Both are marked nondeterministic only
# so that Catalyst never copies a call into a pushed-down filter, which would
# run the Python step twice per row.


@F.pandas_udf(StringType())
def _nfkc(values: pd.Series) -> pd.Series:
    import unicodedata

    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


_nfkc = _nfkc.asNondeterministic()

_FRAME_WIDTH = 8


@F.pandas_udf(StructType([StructField(f"c{i}", StringType()) for i in range(_FRAME_WIDTH)]))
def _nfkc_frame(frame: pd.DataFrame) -> pd.DataFrame:
    import unicodedata

    return frame.apply(lambda col: col.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None))


_nfkc_frame = _nfkc_frame.asNondeterministic()


def _recode_parts(c: Column) -> tuple[Column, Column, Column]:
    """``(recoded, valid, needs_normalizing)`` for the Latin-1 re-decoding of ``c``."""
    latin1_only = ~c.rlike(r"[^\x00-\xFF]")
    # encode() raises on characters outside Latin-1, so it is guarded.
    recoded = F.when(latin1_only, F.encode(c, "ISO-8859-1").cast("string"))
    valid = F.coalesce(F.is_valid_utf8(recoded), F.lit(False))
    return recoded, valid, valid & recoded.rlike(r"[^\x00-\x7F]")


def repair_encoding(c: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1, then NFKC-normalize it.

    A value is re-decoded only when every character is at most U+00FF and the
    resulting bytes are valid UTF-8; otherwise it is returned unchanged and
    not normalized. ``'CafÃ©'`` becomes ``'Café'``, ``'OrbitÂ²'`` becomes
    ``'Orbit2'``, while ``'Café'`` and ``'東京'`` stay as they are.
    """
    c = _col(c)
    recoded, valid, needs_normalizing = _recode_parts(c)
    normalized = _nfkc(F.when(needs_normalizing, recoded))
    return F.when(needs_normalizing, normalized).when(valid, recoded).otherwise(c)


def repair_encoding_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`repair_encoding` applied to several columns with one Python step.

    The re-decoding and its checks run in the JVM as separate projections (so
    each regex runs once per value); only the values that need NFKC travel,
    all columns together, through a single Arrow-batched UDF call.
    """
    out = df
    for start in range(0, len(columns), _FRAME_WIDTH):
        out = _repair_group(out, columns[start : start + _FRAME_WIDTH])
    return out


def _repair_group(df: DataFrame, columns: list[str]) -> DataFrame:
    parts = {c: _recode_parts(F.col(c)) for c in columns}
    staged = df.withColumns(
        {
            **{f"__rec_{i}": parts[c][0] for i, c in enumerate(columns)},
            **{f"__ok_{i}": parts[c][1] for i, c in enumerate(columns)},
        }
    )
    staged = staged.withColumns(
        {f"__need_{i}": F.col(f"__ok_{i}") & F.col(f"__rec_{i}").rlike(r"[^\x00-\x7F]") for i in range(len(columns))}
    )
    inputs = [F.when(F.col(f"__need_{i}"), F.col(f"__rec_{i}")) for i in range(len(columns))]
    inputs += [F.lit(None).cast("string")] * (_FRAME_WIDTH - len(columns))
    staged = staged.withColumn("__nfkc", _nfkc_frame(F.struct(*[x.alias(f"c{i}") for i, x in enumerate(inputs)])))
    repaired = {
        c: F.when(F.col(f"__need_{i}"), F.col(f"__nfkc.c{i}")).when(F.col(f"__ok_{i}"), F.col(f"__rec_{i}")).otherwise(F.col(c))
        for i, c in enumerate(columns)
    }
    helpers = [f"__{k}_{i}" for k in ("rec", "ok", "need") for i in range(len(columns))] + ["__nfkc"]
    return staged.withColumns(repaired).drop(*helpers)


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE_CLASS``)."""
    return F.regexp_replace(
        _col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", ""
    )


def strip_list_syntax(c: Column | str) -> Column:
    """Delete ``[``, ``]`` and ``'`` anywhere, trim white space, empty to NULL."""
    stripped = F.translate(_col(c), LIST_SYNTAX_CHARS, "")
    return F.nullif(trim_white_space(stripped), F.lit(""))


def keep_name_chars(c: Column | str, allowed: str = NAME_CHAR_CLASS) -> Column:
    """Delete every character outside ``allowed`` (a regex character-class body)."""
    return F.regexp_replace(_col(c), f"[^{allowed}]", "")


def clean_text(c: Column | str) -> Column:
    """Standard cleaning for titles, stars and genres.

    Missing tokens become NULL, mojibake is repaired, list syntax is removed.
    """
    return strip_list_syntax(repair_encoding(null_tokens(c)))


def clean_name(c: Column | str, allowed: str = NAME_CHAR_CLASS) -> Column:
    """Cleaning for person names (directors).

    As :func:`clean_text`, but after repair only Latin letters, apostrophe,
    period and space are kept, so co-directors fuse into one name and a
    wholly non-Latin name becomes NULL.
    """
    return strip_list_syntax(keep_name_chars(repair_encoding(null_tokens(c)), allowed))


def clean_columns(df: DataFrame, text: list[str], names: list[str] = ()) -> DataFrame:
    """Clean ``text`` columns per :func:`clean_text` and ``names`` per :func:`clean_name`.

    All of them share one Python step for normalization.
    """
    columns = list(text) + list(names)
    tokens = df.withColumns({c: null_tokens(c) for c in columns})
    repaired = repair_encoding_columns(tokens, columns)
    final = {c: strip_list_syntax(c) for c in text}
    final.update({c: strip_list_syntax(keep_name_chars(c)) for c in names})
    return repaired.withColumns(final)


def strip_quotes(c: Column | str) -> Column:
    """Delete every double quote; NULL stays NULL."""
    return F.translate(_col(c), '"', "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for a value that is empty or made only of spaces; others untouched."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def lower_key(c: Column | str) -> Column:
    """Case-insensitive join key: the locale-independent Unicode lower case."""
    return F.lower(_col(c))


def split_items(c: Column | str, separator: str = ", ") -> Column:
    """Split text on an exact separator; items are neither trimmed nor deduplicated."""
    # split() takes a regex; quote the separator so it is matched literally.
    return F.split(_col(c), _regex_quote(separator))


def trimmed_items(c: Column | str, separator: str = ", ") -> Column:
    """Split, trim each item and drop empty items."""
    items = F.transform(split_items(c, separator), trim_white_space)
    return F.filter(items, lambda x: x != "")


def _regex_quote(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
