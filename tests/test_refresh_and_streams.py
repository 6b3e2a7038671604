"""The refresh merge, the incremental recomputation and the streaming jobs.

Streams read a feed folder split into several files by arrival time, so
they run in several micro-batches; a second run after more files arrive
checks restart from saved progress.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import pytest

from reeltally.operators.quality import quarantine_catalog
from reeltally.plans import outputs
from reeltally.schemas import CATALOG_COLUMNS, MOVIES_COLUMNS
from reeltally.sources.raw import load_refresh
from reeltally.streaming import refresh_stream

from tests import brute
from tests.helpers import assert_same_bag

MERGED_COLUMNS = list(CATALOG_COLUMNS) + ["snapshot_ts"]


def _feed_records(folder):
    return brute.records(f"{folder}/catalog_refresh.parquet")


def _py_ts(rows):
    for r in rows:
        if r.get("snapshot_ts") is not None and hasattr(r["snapshot_ts"], "to_pydatetime"):
            r["snapshot_ts"] = r["snapshot_ts"].to_pydatetime()
    return rows


def test_upsert_matches_brute_force_and_is_idempotent(spark, odd):
    expected = _py_ts(brute.merge_feed(brute.records(f"{odd}/film_catalog.parquet"), _feed_records(odd)))
    first = outputs.upsert_catalog_refresh_job(spark, odd).collect()
    assert_same_bag(first, expected, MERGED_COLUMNS)
    again = outputs.upsert_catalog_refresh_job(spark, odd).collect()
    assert_same_bag(again, expected, MERGED_COLUMNS)


def test_incremental_refresh_equals_full_recomputation(spark, odd):
    merged = brute.merge_feed(brute.records(f"{odd}/film_catalog.parquet"), _feed_records(odd))
    merged = [{k: v for k, v in r.items() if k != "snapshot_ts"} for r in merged]
    expected = brute.curate_records(merged, brute.records(f"{odd}/film_credits.parquet"), brute.records(f"{odd}/cpi_monthly.parquet"))
    actual = outputs.refresh_movies_incremental_job(spark, odd).collect()
    assert_same_bag(actual, expected, list(MOVIES_COLUMNS))


@pytest.fixture()
def feed_folder(odd):
    """A copy of the odd inputs whose feed arrives as four files, in ingestion order."""
    folder = tempfile.mkdtemp(prefix="feed-")
    for name in ("film_catalog", "film_credits", "cpi_monthly"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), folder)
    feed = pd.read_parquet(os.path.join(odd, "catalog_refresh.parquet")).sort_values("ingested_at", kind="stable")
    n = len(feed)
    chunks = [feed.iloc[j * n // 4 : (j + 1) * n // 4] for j in range(4)]
    return folder, chunks


def _land(folder, chunks, which):
    for i in which:
        chunks[i].to_parquet(os.path.join(folder, f"catalog_refresh-{i:03d}.parquet"))


def test_stream_latest_with_restart(spark, feed_folder, odd):
    folder, chunks = feed_folder
    _land(folder, chunks, [0, 1])
    refresh_stream.stream_catalog_latest_job(spark, folder, max_files_per_trigger=1).collect()
    _land(folder, chunks, [2, 3])
    actual = refresh_stream.stream_catalog_latest_job(spark, folder, max_files_per_trigger=1).collect()
    expected = _py_ts(brute.merge_feed([], _feed_records(odd)))
    assert_same_bag(actual, expected, MERGED_COLUMNS)
    # Running again with nothing new changes nothing.
    again = refresh_stream.stream_catalog_latest_job(spark, folder, max_files_per_trigger=1).collect()
    assert_same_bag(again, expected, MERGED_COLUMNS)


def test_stream_tables_are_current_after_every_batch(spark, feed_folder, monkeypatch):
    folder, chunks = feed_folder
    _land(folder, chunks, range(4))
    seen = []
    point = refresh_stream.point_table

    def watched(session, name, location, *rest):
        table = point(session, name, location, *rest)
        seen.append((name, table.select("id").distinct().count() if name == refresh_stream.LATEST_TABLE else 0))
        return table

    monkeypatch.setattr(refresh_stream, "point_table", watched)
    refresh_stream.stream_catalog_latest_job(spark, folder, max_files_per_trigger=1)
    ids = [pd.concat(chunks[: k + 1]).id.nunique() for k in range(4)]
    assert [count for _, count in seen] == [*ids, ids[-1]]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]])
def test_stream_status_changes_in_any_order_with_restart(spark, feed_folder, odd, order):
    folder, chunks = feed_folder
    chunks = [chunks[i] for i in order]
    _land(folder, chunks, [0, 1])
    refresh_stream.stream_refresh_counts_by_status_change_job(spark, folder, max_files_per_trigger=1)
    _land(folder, [*chunks[:2], pd.concat([chunks[2], chunks[0]]), chunks[3]], [2, 3])  # with repeated rows
    actual = refresh_stream.stream_refresh_counts_by_status_change_job(spark, folder, max_files_per_trigger=1)
    base = {r["id"]: [(pd.Timestamp.min, r["status"])] for r in brute.records(f"{odd}/film_catalog.parquet")}
    versions = defaultdict(set)
    for r in _feed_records(odd):
        versions[r["id"]].add((r["snapshot_ts"], r["status"]))
    expected = []
    for film, found in versions.items():
        statuses = [status for _, status in base.get(film, []) + sorted(found, key=lambda v: v[0])]
        expected.append({"id": film, "status_changes": sum(a != b for a, b in zip(statuses, statuses[1:]))})
    assert_same_bag(actual.collect(), expected, ["id", "status_changes"])
    assert spark.table(refresh_stream.STATUS_TABLE).count() == len(expected)


def test_stream_counts_by_day_with_restart(spark, feed_folder, odd):
    folder, chunks = feed_folder
    _land(folder, chunks, [0, 1, 2])
    refresh_stream.stream_refresh_counts_by_day_job(spark, folder, max_files_per_trigger=2).collect()
    _land(folder, chunks, [3])
    actual = refresh_stream.stream_refresh_counts_by_day_job(spark, folder, max_files_per_trigger=2).collect()
    records, ids, late = Counter(), defaultdict(set), Counter()
    for r in _feed_records(odd):
        key = (r["snapshot_ts"].date(), r["status"])
        records[key] += 1
        ids[key].add(r["id"])
        late[key] += int((r["ingested_at"] - r["snapshot_ts"]).total_seconds() > 24 * 3600)
    expected = [
        {"snapshot_day": k[0], "status": k[1], "records": n, "distinct_ids": len(ids[k]), "late_records": late[k]}
        for k, n in records.items()
    ]
    assert_same_bag(actual, expected, list(expected[0]))
    assert sum(late.values()) > 0


def test_stream_quarantine_matches_batch_validation(spark, feed_folder, odd):
    folder, chunks = feed_folder
    _land(folder, chunks, range(4))
    actual = refresh_stream.stream_refresh_quarantine_job(spark, folder, max_files_per_trigger=1).collect()
    _, expected = quarantine_catalog(load_refresh(spark, odd))
    cols = ["id", "snapshot_ts", "title", "reasons"]
    assert_same_bag(actual, expected.select(*cols).collect(), cols)
    assert len(actual) > 0


def test_stream_quarantine_passes_the_rest_to_the_merge(spark, feed_folder, odd):
    folder, chunks = feed_folder
    _land(folder, chunks, range(4))
    refresh_stream.stream_refresh_quarantine_job(spark, folder, max_files_per_trigger=2).collect()
    passed, quarantined = quarantine_catalog(load_refresh(spark, odd))
    assert quarantined.count() > 0
    passed_rows = [r.asDict() for r in passed.collect()]
    expected = _py_ts(brute.merge_feed(brute.records(f"{odd}/film_catalog.parquet"), passed_rows))
    actual = refresh_stream.merged_after_quarantine(spark, folder).collect()
    assert_same_bag(actual, expected, MERGED_COLUMNS)


def test_refreshed_curated_rows_keep_the_column_order(spark, odd):
    assert outputs.refresh_movies_incremental_job(spark, odd).columns == list(MOVIES_COLUMNS)


def test_replayed_batch_rewrites_its_own_folder(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    folders = refresh_stream.BatchFolders(spark, root)
    folders.write(spark.range(3).toDF("id"), 0)
    folders.write(spark.range(5).toDF("id"), 1)
    folders.write(spark.range(5).toDF("id"), 1)  # the same batch, replayed after a stop
    assert folders.all_paths() == [folders.path(0), folders.path(1)]
    assert folders.latest(before=1) == folders.path(0)
    assert spark.read.parquet(folders.latest()).count() == 5
