"""A brute-force statement of the curation rules, for tests only.

Written straight from the rules in plain Python over lists of dicts, with no
attempt at efficiency, so the Spark plans can be checked against an
independent reading of the same rules. Text cleaning is the exception: the
library's own functions do it here, and tests check those by cases worked out
by hand.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import SparkSession

from reeltally import functions

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
NOT_NAME = re.compile(r"[^A-Za-zÀ-ÖØ-öø-ÿ'. ]")
CERTS = [
    ("G", ["G", "U"]),
    ("PG", ["PG", "M/PG", "TV-PG"]),
    ("PG-13", ["PG-13", "UA 13+", "13+", "UA 7+", "U/A 7+", "TV-14"]),
    ("R", ["R", "M"]),
    ("NC-17", ["NC-17", "X"]),
    ("18+", ["18+", "18", "16+", "16"]),
    ("15+", ["15+", "15"]),
    ("12+", ["12+", "12", "13"]),
    ("Not Rated", ["Not Rated", "Unrated", "Passed", "Approved", "All"]),
    ("Banned", ["(Banned)"]),
]
INT_RANGE = {"int": 2**31, "bigint": 2**63}


def is_null(v):
    return v is None or (isinstance(v, float) and v != v) or v is pd.NA


CLEANED: dict[str, tuple] = {}
CLEANED_COLUMNS = ("title", "movie", "stars", "genre", "director")


def clean(values) -> None:
    """Clean texts and names with the library, all at once, and remember the results."""
    new = [(v,) for v in sorted({v for v in values if isinstance(v, str)} - set(CLEANED))]
    if new:
        texts = SparkSession.builder.getOrCreate().createDataFrame(new, "value string")
        CLEANED.update({r[0]: (r[1], r[2]) for r in texts.select("value", functions.clean_text("value"), functions.clean_name("value")).collect()})


def clean_text(v):
    clean([v])
    return CLEANED[v][0] if isinstance(v, str) else None


def clean_name(v):
    clean([v])
    return CLEANED[v][1] if isinstance(v, str) else None


def parse_double(v):
    if is_null(v):
        return None
    t = v.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def parse_whole(v, kind):
    if is_null(v):
        return None
    t = v.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    n = int(t.split(".")[0])
    limit = INT_RANGE[kind]
    return n if -limit <= n < limit else None


def parse_date(v):
    if is_null(v) or not DATE.fullmatch(v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


def parse_runtime(v):
    if is_null(v):
        return None
    digits = "".join(ch for ch in v if "0" <= ch <= "9")
    if not digits or int(digits) > 2**31 - 1:
        return None
    return int(digits)


def map_certificate(v):
    if is_null(v):
        return None
    for cls, labels in CERTS:
        if v in labels:
            return cls
    return v


def records(path: str) -> list[dict]:
    df = pd.read_parquet(path)
    for column in set(CLEANED_COLUMNS) & set(df.columns):
        clean([*df[column], *df[column].dropna().str.replace('"', "")])
    return [{k: (None if is_null(x) else x) for k, x in row.items()} for row in df.to_dict("records")]


def catalog_films(catalog: list[dict], carry=()) -> list[dict]:
    rows = []
    for r in catalog:
        title = clean_text(r["title"])
        if title is None:
            continue
        rows.append(
            {
                "id": r["id"],
                "title": title,
                "status": r["status"],
                "release_date": parse_date(r["release_date"]),
                "revenue": parse_whole(r["revenue"], "bigint"),
                "runtime": parse_whole(r["runtime"], "int"),
                "budget": parse_whole(r["budget"], "bigint"),
                "genres": r["genres"],
                **{c: r.get(c) for c in carry},
            }
        )
    best = {}
    for r in rows:
        key = (r["title"], r["runtime"])
        if key not in best or r["id"] < best[key]["id"]:
            best[key] = r
    films = []
    for r in best.values():
        if r["runtime"] is not None and r["runtime"] > 0 and r["title"] != "" and r["status"] == "Released":
            d = r["release_date"]
            films.append({**r, "release_month": d.replace(day=1) if d else None, "title_lower": r["title"].lower()})
    return films


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def credits_records(credits: list[dict]) -> list[dict]:
    rows = []
    for r in credits:
        director = clean_name(r["director"])
        if director is not None and director.strip(" ") == "":
            director = None
        if director is None:
            continue
        rows.append(
            {
                "movie": clean_text(r["movie"]),
                "runtime": parse_runtime(r["runtime"]),
                "director": director,
                "genre": clean_text(r["genre"]),
                "rating": parse_double(r["rating"]),
                "certificate": map_certificate(r["certificate"]),
                "stars": clean_text(None if r.get("stars") is None else r["stars"].replace('"', "")),
                "description": None if r.get("description") is None else r["description"].replace('"', ""),
                "votes": r.get("votes"),
            }
        )
    groups = defaultdict(list)
    for r in rows:
        groups[(r["movie"], r["runtime"])].append(r)
    order = ("director", "genre", "rating", "certificate", "stars")
    return [min(g, key=lambda r: tuple(_nulls_last(r[c]) for c in order)) for g in groups.values()]


def index_rows(cpi: list[dict]) -> dict:
    out = defaultdict(list)
    for r in cpi:
        d = parse_date(r["observation_date"])
        if d is not None:
            out[d].append(r["CPIAUCSL"])
    return out


def curate(folder: str, split=True, carry_stars=False, carry_companies=False) -> list[dict]:
    catalog = records(f"{folder}/film_catalog.parquet")
    credits = records(f"{folder}/film_credits.parquet")
    cpi = records(f"{folder}/cpi_monthly.parquet")
    films = catalog_films(catalog, carry=("production_companies",) if carry_companies else ())
    recs = credits_records(credits)
    index = index_rows(cpi)
    base = index[dt.date(2025, 2, 1)][0]
    by_key = defaultdict(list)
    for c in recs:
        if c["movie"] is None or c["runtime"] is None:
            continue
        items = c["genre"].split(", ") if c["genre"] is not None else []
        if split:
            for item in items:
                by_key[(c["movie"].lower(), c["runtime"])].append({**c, "genre_new": item})
        else:
            by_key[(c["movie"].lower(), c["runtime"])].append(c)
    out = []
    for f in films:
        for c in by_key.get((f["title_lower"], f["runtime"]), []):
            for value in index.get(f["release_month"], []):
                factor = None if value == 0 else base / value
                row = {
                    "title": f["title"],
                    "status": f["status"],
                    "release_date": f["release_date"],
                    "revenue": f["revenue"],
                    "runtime": f["runtime"],
                    "budget": f["budget"],
                    "genres": f["genres"],
                    "release_month": f["release_month"],
                    "title_lower": f["title_lower"],
                    "movie": c["movie"],
                    "runtime_": c["runtime"],
                    "certificate": c["certificate"],
                    "rating": c["rating"],
                    "director": c["director"],
                    "movie_lower": c["movie"].lower(),
                    "observation_date": f["release_month"],
                    "CPIAUCSL": value,
                    "budget_adjusted_cpi": None if f["budget"] is None or factor is None else f["budget"] * factor,
                    "revenue_adjusted_cpi": None if f["revenue"] is None or factor is None else f["revenue"] * factor,
                }
                if split:
                    row["genre_new"] = c["genre_new"]
                else:
                    row["genre"] = c["genre"]
                if carry_stars:
                    row["stars"] = c["stars"]
                if carry_companies:
                    row["production_companies"] = f["production_companies"]
                if row["revenue"] is not None and row["revenue"] > 0:
                    out.append(row)
    return out


def merge_feed(catalog: list[dict], feed: list[dict]) -> list[dict]:
    """Per id: the feed version with the greatest snapshot_ts, else the catalog row."""
    out = {r["id"]: {**r, "snapshot_ts": None} for r in catalog}
    newest = {}
    for r in feed:
        if r["id"] not in newest or r["snapshot_ts"] > newest[r["id"]]["snapshot_ts"]:
            newest[r["id"]] = r
    for i, r in newest.items():
        out[i] = {k: v for k, v in r.items() if k != "ingested_at"}
    return list(out.values())


def curate_records(catalog: list[dict], credits: list[dict], cpi: list[dict]) -> list[dict]:
    """As :func:`curate`, from records instead of a folder."""
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="brute-")
    for name, rows in (("film_catalog", catalog), ("film_credits", credits), ("cpi_monthly", cpi)):
        pd.DataFrame(rows).to_parquet(os.path.join(folder, f"{name}.parquet"))
    return curate(folder)
