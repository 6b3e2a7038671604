"""The curated movies equal an independent brute-force reading of the rules."""

from __future__ import annotations

import pytest

from reeltally.plans import jobs
from reeltally.plans.curation import movies_one_row_per_film
from reeltally.schemas import MOVIES_COLUMNS
from reeltally.sources.raw import load_catalog, load_credits, load_index

from tests import brute
from tests.helpers import assert_same_bag


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_curated_movies_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    actual = jobs.curated_rows(spark, folder).collect()
    expected = brute.curate(folder)
    assert len(actual) > 0
    assert_same_bag(actual, expected, MOVIES_COLUMNS)


def test_one_row_per_film_matches_brute_force(spark, odd):
    inputs = (load_catalog(spark, odd), load_credits(spark, odd), load_index(spark, odd))
    actual = movies_one_row_per_film(*inputs).collect()
    columns = [c for c in MOVIES_COLUMNS if c != "genre_new"] + ["genre"]
    assert_same_bag(actual, brute.curate(odd, split=False), columns)
