"""Analyses, link reports and the drop audit against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from reeltally.plans import jobs

from tests import brute
from tests.helpers import assert_same_bag


@pytest.fixture(scope="module")
def rows(medium):
    return brute.curate(medium, carry_stars=True, carry_companies=True)


def _year(d):
    return d.year if d else None


def _film_groups(rows, group_of, measures, where=lambda r: True):
    films = defaultdict(dict)
    for r in rows:
        if not where(r):
            continue
        for g in group_of(r):
            films[g][(r["title"], r["runtime"])] = tuple(r[m] for m in measures)
    return films


def _sum(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_revenue_by_genre_period(spark, medium, rows):
    groups = _film_groups(rows, lambda r: [(r["genre_new"], _year(r["release_date"]))], ["revenue_adjusted_cpi"])
    expected = []
    for (genre, year), films in groups.items():
        total = _sum(v[0] for v in films.values())
        expected.append({"genre_new": genre, "release_year": year, "films": len(films), "revenue_adjusted": total, "avg_revenue_adjusted": None if total is None else total / len(films)})
    actual = jobs.revenue_by_genre_period_job(spark, medium).collect()
    assert_same_bag(actual, expected, list(expected[0]))


def _roi_expected(groups, key):
    out = []
    for g, films in groups.items():
        rev, bud = _sum(v[0] for v in films.values()), _sum(v[1] for v in films.values())
        roi = None if rev is None or bud in (None, 0) else (rev - bud) / bud
        out.append({key: g, "films": len(films), "revenue_adjusted": rev, "budget_adjusted": bud, "roi": roi})
    return out


def test_adjusted_roi_by_director(spark, medium, rows):
    groups = _film_groups(
        rows, lambda r: [r["director"]], ["revenue_adjusted_cpi", "budget_adjusted_cpi"], lambda r: (r["budget"] or 0) > 0
    )
    expected = _roi_expected(groups, "director")
    assert_same_bag(jobs.adjusted_roi_by_director_job(spark, medium).collect(), expected, list(expected[0]))


def test_adjusted_roi_by_lead_star(spark, medium, rows):
    def lead(r):
        items = [s.strip() for s in (r["stars"] or "").split(", ") if r["stars"] is not None]
        items = [s for s in items if s]
        return items[:1]

    groups = _film_groups(rows, lead, ["revenue_adjusted_cpi", "budget_adjusted_cpi"], lambda r: (r["budget"] or 0) > 0)
    expected = _roi_expected(groups, "lead_star")
    assert_same_bag(jobs.adjusted_roi_by_lead_star_job(spark, medium).collect(), expected, list(expected[0]))


def test_budget_efficiency_by_year(spark, medium, rows):
    groups = _film_groups(rows, lambda r: [_year(r["release_date"])], ["revenue", "budget"], lambda r: (r["budget"] or 0) > 0)
    expected = []
    for year, films in groups.items():
        rev, bud = _sum(v[0] for v in films.values()), _sum(v[1] for v in films.values())
        expected.append({"release_year": year, "films": len(films), "revenue": rev, "budget": bud, "efficiency": rev / bud})
    assert_same_bag(jobs.budget_efficiency_by_year_job(spark, medium).collect(), expected, list(expected[0]))


def test_company_genre_allocation(spark, medium, rows):
    def companies(r):
        if r["production_companies"] is None:
            return []
        return sorted({c.strip() for c in r["production_companies"].split(", ") if c.strip()})

    def keep(r):
        return (r["budget"] or 0) > 0

    pairs = _film_groups(rows, lambda r: [(c, r["genre_new"]) for c in companies(r)], ["budget_adjusted_cpi"], keep)
    totals = _film_groups(rows, companies, ["budget_adjusted_cpi"], keep)
    expected = []
    for (company, genre), films in pairs.items():
        total = _sum(v[0] for v in totals[company].values())
        amount = _sum(v[0] for v in films.values())
        expected.append({"company": company, "genre_new": genre, "films": len(films), "budget_adjusted": amount, "budget_share": amount / total})
    assert_same_bag(jobs.company_genre_allocation_job(spark, medium).collect(), expected, list(expected[0]))


def test_approx_quantiles_within_tolerance(spark, medium, rows):
    by_genre = defaultdict(list)
    for r in rows:
        by_genre[r["genre_new"]].append(r["revenue"])
    actual = {r["genre_new"]: r for r in jobs.approx_revenue_quantiles_by_genre_job(spark, medium).collect()}
    assert set(actual) == set(by_genre)
    for genre, values in by_genre.items():
        values.sort()
        n = len(values)
        assert actual[genre]["rows"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            got = actual[genre][col]
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n) + 1


def test_distinct_directors_by_year(spark, medium, rows):
    exact = defaultdict(set)
    for r in rows:
        exact[_year(r["release_date"])].add(r["director"])
    actual = {r["release_year"]: r["directors"] for r in jobs.approx_distinct_directors_by_year_job(spark, medium).collect()}
    assert actual == {y: len(d) for y, d in exact.items()}


def test_fit_budget_revenue_trend(spark, medium, rows):
    pts = [(math.log10(r["budget"]), math.log10(r["revenue"])) for r in rows if (r["budget"] or 0) > 0 and r["revenue"] > 0]
    x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    got = jobs.fit_budget_revenue_trend_job(spark, medium).collect()[0]
    assert got["n"] == len(pts)
    assert got["slope"] == pytest.approx(slope, rel=1e-9)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert got["r2"] == pytest.approx(r2, rel=1e-9)


def test_fit_with_one_point_is_null(spark):
    from reeltally.plans.analytics import fit_budget_revenue_trend

    one = spark.createDataFrame([(10.0, 100.0)], "budget double, revenue double")
    row = fit_budget_revenue_trend(one).collect()[0]
    assert (row["n"], row["slope"], row["intercept"], row["r2"]) == (1, None, None, None)


@pytest.fixture(scope="module")
def branches(medium):
    films = brute.catalog_films(brute.records(f"{medium}/film_catalog.parquet"))
    recs = brute.credits_records(brute.records(f"{medium}/film_credits.parquet"))
    keys = Counter()
    genre_keys = set()
    for c in recs:
        if c["movie"] is not None and c["runtime"] is not None:
            keys[(c["movie"].lower(), c["runtime"])] += 1
            if c["genre"] is not None:
                genre_keys.add((c["movie"].lower(), c["runtime"]))
    return films, keys, genre_keys


def test_link_rate_unmatched_and_ambiguous(spark, medium, branches):
    films, keys, genre_keys = branches
    rate = defaultdict(lambda: [0, 0])
    unmatched, film_keys = [], Counter()
    for f in films:
        linked = (f["title_lower"], f["runtime"]) in genre_keys
        year = _year(f["release_date"])
        rate[year][0] += 1
        rate[year][1] += int(linked)
        film_keys[(f["title_lower"], f["runtime"])] += 1
        if not linked:
            unmatched.append({"title": f["title"], "runtime": f["runtime"], "release_date": f["release_date"], "revenue": f["revenue"]})
    expected_rate = [{"release_year": y, "films": a, "linked": b, "link_rate": b / a} for y, (a, b) in rate.items()]
    assert_same_bag(jobs.link_rate_by_year_job(spark, medium).collect(), expected_rate, list(expected_rate[0]))
    assert_same_bag(jobs.unmatched_released_films_job(spark, medium).collect(), unmatched, list(unmatched[0]))
    ambiguous = [
        {"title_lower": k[0], "runtime": k[1], "catalog_rows": n, "credits_rows": keys[k]}
        for k, n in film_keys.items()
        if keys.get(k, 0) >= 1 and (n > 1 or keys[k] > 1)
    ]
    actual = jobs.ambiguous_title_links_job(spark, medium).collect()
    assert_same_bag(actual, ambiguous, ["title_lower", "runtime", "catalog_rows", "credits_rows"])


def test_drop_audit_accounts_for_every_row(spark, odd):
    audit = {r["stage"]: r["rows"] for r in jobs.curation_drop_audit_job(spark, odd).collect()}
    catalog = brute.records(f"{odd}/film_catalog.parquet")
    credits = brute.records(f"{odd}/film_credits.parquet")
    titled = [r for r in catalog if brute.clean_text(r["title"]) is not None]
    films = brute.catalog_films(catalog)
    recs = brute.credits_records(credits)
    with_director = [r for r in credits if (brute.clean_name(r["director"]) or "").strip(" ")]
    assert audit["catalog_input"] == len(catalog)
    assert audit["catalog_null_title"] == len(catalog) - len(titled)
    assert audit["credits_input"] == len(credits)
    assert audit["credits_null_director"] == len(credits) - len(with_director)
    assert audit["credits_duplicate"] == len(with_director) - len(recs)
    assert audit["credits_null_genre"] == sum(1 for r in recs if r["genre"] is None)
    items = Counter()
    for c in recs:
        if c["movie"] is not None and c["runtime"] is not None and c["genre"] is not None:
            items[(c["movie"].lower(), c["runtime"])] += len(c["genre"].split(", "))
    index = brute.index_rows(brute.records(f"{odd}/cpi_monthly.parquet"))
    pairs = [f for f in films for _ in range(items.get((f["title_lower"], f["runtime"]), 0))]
    indexed = [f for f in pairs if f["release_month"] in index]
    assert audit["catalog_unlinked"] == sum(1 for f in films if (f["title_lower"], f["runtime"]) not in items)
    assert audit["link_no_index"] == len(pairs) - len(indexed)
    assert audit["zero_revenue"] == sum(1 for f in indexed if not (f["revenue"] or 0) > 0)
    curated = brute.curate(odd)
    assert len(curated) == len(indexed) - audit["zero_revenue"]
    kept_catalog = len(titled) - audit["catalog_duplicate"] - audit["catalog_runtime"] - audit["catalog_status"]
    assert kept_catalog == len(films)
    assert list(audit) == [
        "catalog_input", "catalog_null_title", "catalog_duplicate", "catalog_runtime", "catalog_status",
        "credits_input", "credits_null_director", "credits_duplicate", "credits_null_genre",
        "catalog_unlinked", "link_no_index", "zero_revenue",
    ]
    assert len(curated) > 0


def test_top_films_adjusted(spark, medium, rows):
    films = {}
    for r in rows:
        films[(r["title"], r["runtime"])] = (r["release_date"], r["revenue_adjusted_cpi"], r["budget_adjusted_cpi"])
    ranked = sorted(films.items(), key=lambda kv: (-(kv[1][1] if kv[1][1] is not None else float("-inf")), kv[0][0], kv[0][1]))[:20]
    expected = [(t, rt, d, rev, bud) for (t, rt), (d, rev, bud) in ranked]
    actual = [tuple(r) for r in jobs.top_films_adjusted_job(spark, medium).collect()]
    assert actual == expected


def test_certificate_mix_by_year(spark, medium, rows):
    per_class, per_year = defaultdict(set), defaultdict(set)
    for r in rows:
        film = (r["title"], r["runtime"])
        per_class[(_year(r["release_date"]), r["certificate"])].add(film)
        per_year[_year(r["release_date"])].add(film)
    expected = [
        {"release_year": y, "certificate": c, "films": len(f), "share": len(f) / len(per_year[y])}
        for (y, c), f in per_class.items()
    ]
    actual = jobs.certificate_mix_by_year_job(spark, medium).collect()
    assert_same_bag(actual, expected, ["release_year", "certificate", "films", "share"])


def test_adjusted_revenue_by_director(spark, medium, rows):
    totals = defaultdict(float)
    for r in rows:
        totals[r["director"]] += r["revenue_adjusted_cpi"]
    expected = sorted(totals.items(), key=lambda t: (-t[1], t[0]))[:20]
    found = jobs.bar_adjusted_revenue_by_director_job(spark, medium).collect()
    assert [r.director for r in found] == [director for director, _ in expected]
    assert np.allclose([r.total_revenue_adjusted for r in found], [total for _, total in expected])


def test_release_window(spark, medium, rows):
    inside = [r for r in rows if 2008 <= r["release_date"].year <= 2023]
    assert 0 < len(inside) < len(rows)
    found = jobs.release_window_job(spark, medium)
    assert_same_bag(found.collect(), inside, found.columns)
