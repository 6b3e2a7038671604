"""Competition, trailing revenue, proposed links, history and change report, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from reeltally.operators import history
from reeltally.plans import analytics, jobs, outputs
from reeltally.schemas import CATALOG_COLUMNS
from tests import brute
from tests.helpers import assert_same_bag


def _films(count: int, seed: int) -> list[dict]:
    """Made-up curated rows: films with several genres and directors, crowded into two months, and repeats."""
    chance = random.Random(seed)
    rows = []
    for i in range(count):
        date = dt.date(2019, 12, 1) + dt.timedelta(days=chance.randrange(60))
        film = {"title": f"Film {i // 2}", "runtime": 90 + i % 2, "release_date": date, "release_month": date.replace(day=1)}
        film["revenue_adjusted_cpi"] = None if chance.random() < 0.05 else chance.randrange(10**9) / 7
        for genre in chance.sample(["Drama", "drama", "War", "Music", "Crime"], chance.randrange(1, 4)) + ["Drama"] * (i % 3 == 0):
            person = chance.choice(["Ann Ro", "Bo Li", "Cy Do", None])
            rows.append(film | {"genre_new": genre, "director": person, "certificate": chance.choice(["PG", "R", None])})
    return rows


SCHEMA = (
    "title string, runtime int, release_date date, release_month date, revenue_adjusted_cpi double, "
    "genre_new string, director string, certificate string"
)


def test_release_competition(spark):
    rows = _films(300, 1)
    films, genres = {}, defaultdict(set)
    for r in rows:
        films[r["title"], r["runtime"]] = r
        genres[r["title"], r["runtime"]].add(r["genre_new"])
    expected = []
    for key, film in films.items():
        rivals = [
            other["revenue_adjusted_cpi"] or 0
            for k, other in films.items()
            if k != key and abs((other["release_date"] - film["release_date"]).days) <= 3 and genres[k] & genres[key]
        ]
        row = {"title": key[0], "runtime": key[1], "release_date": film["release_date"], "revenue_adjusted": film["revenue_adjusted_cpi"]}
        expected.append(row | {"rivals": len(rivals), "rivals_revenue_adjusted": float(sum(rivals))})
    found = analytics.release_competition(spark.createDataFrame(rows, SCHEMA), days=3)
    assert_same_bag(found.collect(), expected, list(expected[0]))
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
    assert analytics.release_competition(spark.createDataFrame([], SCHEMA)).count() == 0


def test_director_trailing_revenue_and_decades(spark):
    rows = _films(200, 2)
    windows, decades = defaultdict(dict), defaultdict(dict)
    for r in rows:
        film = (r["title"], r["runtime"])
        decades[r["release_date"].year // 10 * 10, r["certificate"]][film] = r["revenue_adjusted_cpi"]
        if r["director"]:
            for later in range(12):
                months = r["release_month"].year * 12 + r["release_month"].month - 1 + later
                windows[r["director"], dt.date(months // 12, months % 12 + 1, 1)][film] = r["revenue_adjusted_cpi"]
    curated = spark.createDataFrame(rows, SCHEMA)
    for found, groups, names in (
        (analytics.director_trailing_revenue(curated), windows, ("director", "month")),
        (analytics.curated_movies_by_decade(curated), decades, ("decade", "certificate")),
    ):
        expected = []
        for key, films in groups.items():
            known = [v for v in films.values() if v is not None]
            expected.append(dict(zip(names, key)) | {"films": len(films), "revenue_adjusted": sum(known) if known else None})
        assert_same_bag(found.collect(), expected, list(expected[0]))


def _titles_and_records(spark, titles):
    chance = random.Random(3)
    films = {(chance.choice(titles), chance.randrange(80, 100)) for _ in range(150)}
    records = {(chance.choice(titles).upper(), chance.choice([None, *range(80, 100, 3)])) for _ in range(150)}
    records = [(movie, runtime, movie.lower(), f"By {i}") for i, (movie, runtime) in enumerate(sorted(records, key=str))]
    return (
        films,
        records,
        spark.createDataFrame(sorted(films), "title string, runtime int"),
        spark.createDataFrame(records, "movie string, runtime_ int, movie_lower string, director string"),
    )


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _versions(folder):
    """Each film's versions in order, without those that change nothing."""
    newest = defaultdict(dict)
    for r in brute.records(f"{folder}/film_catalog.parquet"):
        newest[r["id"]][dt.datetime.min] = tuple(r[c] for c in CATALOG_COLUMNS)
    for r in brute.records(f"{folder}/catalog_refresh.parquet"):
        newest[r["id"]][r["snapshot_ts"].to_pydatetime()] = tuple(r[c] for c in CATALOG_COLUMNS)
    for film, versions in newest.items():
        ordered = sorted(versions.items())
        yield film, [v for i, v in enumerate(ordered) if not i or v[1] != ordered[i - 1][1]]


def test_version_history(spark, odd):
    expected = []
    for _, versions in _versions(odd):
        starts = [None if start == dt.datetime.min else start for start, _ in versions]
        expected += [dict(zip(CATALOG_COLUMNS, v)) | {"valid_from": a, "valid_to": b} for (_, v), a, b in zip(versions, starts, [*starts[1:], None])]
    found = outputs.catalog_version_history_job(spark, odd)
    assert_same_bag(found.collect(), expected, [*CATALOG_COLUMNS, "valid_from", "valid_to"])
    merged = outputs.upsert_catalog_refresh_job(spark, odd).drop("snapshot_ts")
    assert_same_bag(found.where("valid_to IS NULL").collect(), merged.collect(), CATALOG_COLUMNS)
    before = history.catalog_as_of(found, dt.datetime(2025, 1, 1))
    assert before.count() == before.select("id").distinct().count() == jobs.load_catalog(spark, odd).select("id").distinct().count()


def test_a_film_that_returns_to_earlier_values_gets_a_new_version(spark):
    # A made-up film whose status goes back and forth.
    def rows(statuses, extra):
        return [tuple({"id": 1, "status": s}.get(c) for c in CATALOG_COLUMNS) + e for s, e in zip(statuses, extra)]

    columns = ", ".join(f"{c} {'bigint' if c == 'id' else 'string'}" for c in CATALOG_COLUMNS)
    days = [(dt.datetime(2025, 3, d),) for d in (3, 1, 2, 4)]
    feed = spark.createDataFrame(rows(["Planned", "Planned", "Released", "Planned"], days), columns + ", snapshot_ts timestamp_ntz")
    table = history.version_history(spark.createDataFrame(rows(["Planned"], [()]), columns), feed)
    assert [(r.status, r.valid_from and r.valid_from.day) for r in table.orderBy("valid_from").collect()] == [("Planned", None), ("Released", 2), ("Planned", 3)]


def test_change_report(spark, odd):
    merged = brute.merge_feed(brute.records(f"{odd}/film_catalog.parquet"), brute.records(f"{odd}/catalog_refresh.parquet"))
    after = brute.curate_records(merged, brute.records(f"{odd}/film_credits.parquet"), brute.records(f"{odd}/cpi_monthly.parquet"))
    compared = ("release_date", "revenue", "budget", "genres")
    sides = [{(r["title"], r["runtime"]): {c: r[c] for c in compared} for r in rows} for rows in (brute.curate(odd), after)]
    expected = []
    for key in set(sides[0]) | set(sides[1]):
        old, new = (side.get(key) for side in sides)
        if old != new:
            change = "added" if old is None else "removed" if new is None else "changed"
            values = {f"{c}_{name}": (side or {}).get(c) for name, side in (("before", old), ("after", new)) for c in compared}
            expected.append({"title": key[0], "runtime": key[1], "change": change} | values)
    found = outputs.refresh_change_report_job(spark, odd)
    assert_same_bag(found.collect(), expected, list(expected[0]))
    curated = jobs.curated_rows(spark, odd)
    assert outputs.film_changes(curated, curated.union(curated)).count() == 0
