"""Row validation with reasons.

Validation tags each raw row with the problems it has, as a sorted array of
codes, in one projection: no join, no shuffle. Rows with problems go to a
quarantine; the others pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions import clean_name, clean_text, parse_date, parse_double, parse_runtime, parse_whole
from reeltally.operators.catalog import NUMERIC_TYPES


def _reasons(checks: dict[str, Column]) -> Column:
    flagged = F.array(*[F.when(test, F.lit(code)) for code, test in sorted(checks.items())])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def _unparsed(raw: str, parsed: Column) -> Column:
    return F.col(raw).isNotNull() & parsed.isNull()


def catalog_problems(raw: DataFrame) -> Column:
    """Sorted problem codes of a raw catalog row (empty when it is fine)."""
    checks = {"bad_release_date": _unparsed("release_date", parse_date("release_date"))}
    for name, data_type in NUMERIC_TYPES.items():
        parsed = parse_double(name) if data_type == "double" else parse_whole(name, data_type)
        checks[f"bad_{name}"] = _unparsed(name, parsed)
    checks["missing_title"] = clean_text("title").isNull()
    return _reasons(checks)


def credits_problems(raw: DataFrame) -> Column:
    """Sorted problem codes of a raw credits row (empty when it is fine)."""
    return _reasons(
        {
            "bad_runtime": _unparsed("runtime", parse_runtime("runtime")),
            "bad_rating": _unparsed("rating", parse_double("rating")),
            "missing_movie": clean_text("movie").isNull(),
            "missing_director": clean_name("director").isNull(),
        }
    )


def split_valid(raw: DataFrame, problems: Column) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: rows without problems unchanged, and rows with ``reasons``."""
    tagged = raw.withColumn("reasons", problems)
    has_problem = F.size("reasons") > 0
    return tagged.where(~has_problem).drop("reasons"), tagged.where(has_problem)


def quarantine_catalog(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw catalog rows into passed rows and a quarantine with reasons."""
    return split_valid(raw, catalog_problems(raw))


def quarantine_credits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw credits rows into passed rows and a quarantine with reasons."""
    return split_valid(raw, credits_problems(raw))
