"""Age-certificate normalization."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scraped age labels and the class each maps to, class by class. Matching is
# exact, case-sensitive and untrimmed. 'UA 13+' belongs to PG-13.
CERTIFICATE_CLASSES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("G", ("G", "U")),
    ("PG", ("PG", "M/PG", "TV-PG")),
    ("PG-13", ("PG-13", "UA 13+", "13+", "UA 7+", "U/A 7+", "TV-14")),
    ("R", ("R", "M")),
    ("NC-17", ("NC-17", "X")),
    ("18+", ("18+", "18", "16+", "16")),
    ("15+", ("15+", "15")),
    ("12+", ("12+", "12", "13")),
    ("Not Rated", ("Not Rated", "Unrated", "Passed", "Approved", "All")),
    ("Banned", ("(Banned)",)),
)


def certificate_lookup(
    classes: tuple[tuple[str, tuple[str, ...]], ...] = CERTIFICATE_CLASSES,
) -> dict[str, str]:
    """Label -> class; when a label is listed twice, the first class wins."""
    lookup: dict[str, str] = {}
    for cls, labels in classes:
        for label in labels:
            lookup.setdefault(label, cls)
    return lookup


def map_certificate(
    c: Column | str,
    classes: tuple[tuple[str, tuple[str, ...]], ...] = CERTIFICATE_CLASSES,
) -> Column:
    """Map a label to its class; unknown labels pass through, NULL stays NULL.

    The table is a literal map evaluated inside generated code: no join,
    no shuffle and no Python.
    """
    c = F.col(c) if isinstance(c, str) else c
    lookup = certificate_lookup(classes)
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in lookup.items()))
    return F.coalesce(F.try_element_at(table, c), c)
