"""Structured Streaming over the catalog refresh feed.

The feed is a folder that record files land in; a stream reads it with a
declared schema, in micro-batches. Each job writes per batch through
``foreachBatch`` to folders named after the batch id, and what a batch
writes depends only on its own rows and on the folders of earlier batches.
A batch that is replayed after a stop (Spark replays the last uncommitted
batch on restart) therefore rewrites exactly the same files, and the query
checkpoint records which files have been read: no row is lost or applied
twice.

State lives under the shared work folder, keyed by the feed folder, so a rerun
against the same feed resumes from its saved progress and a different feed
starts clean. Late rows (``ingested_at`` long after ``snapshot_ts``) are never
dropped: no watermark discards them, and the merges order versions by
``snapshot_ts``, not by arrival.

The newest-version table and the curated table keep one full state folder per
batch, and the named table is pointed at it as soon as it is written, so readers
see every batch. A batch of the curated table recomputes only the link keys it
touches and cleans only the records it changed. A table format with row-level
MERGE would let those batches rewrite only the files they touch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reeltally.operators import catalog as cat
from reeltally.operators import credits as cred
from reeltally.operators.quality import catalog_problems
from reeltally.operators.refresh import as_versions, latest_versions, upsert_versions
from reeltally.plans.curation import refresh_curated
from reeltally.plans.materialize import files_fingerprint
from reeltally.schemas import CATALOG_COLUMNS, CATALOG_TEXT_COLUMNS, MOVIES_COLUMNS
from reeltally.sources.raw import (
    CATALOG_TABLE,
    CREDITS_TABLE,
    INDEX_TABLE,
    REFRESH_TABLE,
    load_catalog,
    load_index,
    table_path,
)
from reeltally.sources.tables import point_table, replace_table_version, save_table
from reeltally.sources.workspace import work_dir

# Declared schema of feed records: the catalog columns as text, the film id,
# and two zone-less timestamps (wall-clock UTC).
FEED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CATALOG_TEXT_COLUMNS]
    + [T.StructField("snapshot_ts", T.TimestampNTZType()), T.StructField("ingested_at", T.TimestampNTZType())]
)

# Tables that hold the streams' results after each run.
LATEST_TABLE = "catalog_latest"
STATUS_TABLE = "status_changes"
QUARANTINE_TABLE = "quarantine.catalog_refresh"

LATE_AFTER = "INTERVAL 24 HOURS"


def read_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The refresh feed in ``folder`` as a stream with the declared schema.

    The feed is every file or folder of part files whose name starts with
    the table's name.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{REFRESH_TABLE}*")


def state_dir(spark: SparkSession, job: str, feed_folder: str, other_inputs: str = "") -> str:
    """The stable state folder of ``job`` for the feed in ``feed_folder``.

    ``other_inputs`` is a fingerprint of what else the job reads: when that is
    replaced, the job starts afresh.
    """
    key = hashlib.sha1(f"{feed_folder}{other_inputs}".encode()).hexdigest()[:16]
    return work_dir(spark, "streams", job, key)


class BatchFolders:
    """Folders ``<root>/batch-<id>`` written once per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id:012d}"

    def _ids(self) -> list[int]:
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len("batch-"):]))
        return sorted(ids)

    def latest(self, before: int | None = None) -> str | None:
        """Path of the newest complete batch folder (below ``before``, if given)."""
        ids = [i for i in self._ids() if before is None or i < before]
        return self.path(ids[-1]) if ids else None

    def all_paths(self, to: int | None = None) -> list[str]:
        """Paths of all complete batch folders (up to batch ``to``, if given)."""
        return [self.path(i) for i in self._ids() if to is None or i <= to]

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler`` on every available micro-batch, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def newest_versions(spark: SparkSession, seed: DataFrame, log: BatchFolders) -> DataFrame:
    """The table: newest version per id over ``seed`` and every batch log, merged on read."""
    paths = log.all_paths()
    if not paths:
        return latest_versions(seed)
    return upsert_versions(seed, spark.read.parquet(*paths))


def stream_catalog_latest_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a table of the newest record version per film id.

    Each batch is merged into the state of the batch before, and the table
    shows the result from then on.
    """
    root = state_dir(spark, "catalog_latest", folder)
    state = BatchFolders(spark, f"{root}/versions")
    columns = [*CATALOG_COLUMNS, "snapshot_ts"]
    nothing = spark.createDataFrame([], FEED_SCHEMA).select(*columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = state.latest(before=batch_id)
        current = spark.read.parquet(previous) if previous else nothing
        state.write(upsert_versions(current, batch), batch_id)
        point_table(spark, LATEST_TABLE, state.path(batch_id))

    _run(read_feed(spark, folder, max_files_per_trigger=max_files_per_trigger), handle, f"{root}/checkpoint")
    newest = state.latest()
    latest = point_table(spark, LATEST_TABLE, newest) if newest else replace_table_version(nothing, LATEST_TABLE)
    return latest.select(*CATALOG_COLUMNS, F.col("snapshot_ts").cast("timestamp").alias("snapshot_ts"))


def status_changes(versions: DataFrame) -> DataFrame:
    """Per film id, how many versions have another status than the version before.

    ``versions`` has ``id``, ``snapshot_ts`` (NULL for the base dump) and
    ``status``, in any order and with repeats. A NULL status equals NULL only.
    """
    one_each = versions.groupBy("id", "snapshot_ts").agg(F.max(F.struct("status")).alias("record"))
    before = F.lag("record").over(Window.partitionBy("id").orderBy(F.col("snapshot_ts").asc_nulls_first()))
    changed = before.isNotNull() & ~F.col("record").eqNullSafe(before)
    return one_each.select("id", changed.alias("changed")).groupBy("id").agg(F.count_if("changed").alias("status_changes"))


def stream_refresh_counts_by_status_change_job(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming monitor: how often each film's status changes from one snapshot to the next.

    The state is every film's statuses by snapshot, so a late version takes
    its place between earlier ones. A batch stores those it brings, counts the
    films it touches again, and the table shows the new counts.
    """
    catalog = load_catalog(spark, folder)
    root = state_dir(spark, "status_changes", folder, files_fingerprint(spark, [table_path(folder, CATALOG_TABLE)]))
    seen = BatchFolders(spark, f"{root}/statuses")
    counts = BatchFolders(spark, f"{root}/counts")
    base = catalog.select("id", F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"), "status")
    nothing = spark.createDataFrame([], "id bigint, status_changes bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen.write(batch.select("id", "snapshot_ts", "status").distinct(), batch_id)
        touched = spark.read.parquet(seen.path(batch_id)).select("id").distinct()
        known = base.unionByName(spark.read.parquet(*seen.all_paths(to=batch_id)))
        previous = counts.latest(before=batch_id)
        untouched = (spark.read.parquet(previous) if previous else nothing).join(touched, "id", "left_anti")
        counts.write(untouched.unionByName(status_changes(known.join(touched, "id", "left_semi"))), batch_id)
        point_table(spark, STATUS_TABLE, counts.path(batch_id))

    _run(read_feed(spark, folder, max_files_per_trigger=max_files_per_trigger), handle, f"{root}/checkpoint")
    newest = counts.latest()
    return point_table(spark, STATUS_TABLE, newest) if newest else replace_table_version(nothing, STATUS_TABLE)


def refresh_counts(parts: DataFrame) -> DataFrame:
    """Final monitor rows from per-batch partial counts."""
    per_id = parts.groupBy("snapshot_day", "status", "id").agg(
        F.sum("records").alias("records"), F.sum("late_records").alias("late_records")
    )
    return per_id.groupBy("snapshot_day", "status").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("late_records").cast("bigint").alias("late_records"),
    )


def partial_counts(batch: DataFrame) -> DataFrame:
    """Per (snapshot day, raw status, id): rows and late rows of one batch."""
    late = F.col("ingested_at") > F.col("snapshot_ts") + F.expr(LATE_AFTER)
    return batch.groupBy(F.to_date("snapshot_ts").alias("snapshot_day"), "status", "id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")
    )


def stream_refresh_counts_by_day_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming monitor: records, distinct films and late rows per snapshot day and status.

    Each batch stores its partial counts per (day, status, id); the monitor
    sums them, so distinct films stay exact across batches.
    """
    root = state_dir(spark, "refresh_counts", folder)
    parts = BatchFolders(spark, f"{root}/parts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts.write(partial_counts(batch), batch_id)

    _run(read_feed(spark, folder, max_files_per_trigger=max_files_per_trigger), handle, f"{root}/checkpoint")
    paths = parts.all_paths()
    if not paths:
        empty = partial_counts(spark.createDataFrame([], FEED_SCHEMA))
        return refresh_counts(empty)
    return refresh_counts(spark.read.parquet(*paths))


def stream_refresh_quarantine_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate streamed feed rows: problems to a quarantine, the rest merged.

    Rows with problems are written to the quarantine with their reason
    codes; rows without problems go to the batch log that the merge reads
    (see :func:`merged_after_quarantine`). Returns the quarantine.
    """
    root = state_dir(spark, "refresh_quarantine", folder)
    quarantine = BatchFolders(spark, f"{root}/quarantine")
    passed = BatchFolders(spark, f"{root}/passed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reasons", catalog_problems(batch)).persist()
        try:
            quarantine.write(tagged.where(F.size("reasons") > 0).select("id", "snapshot_ts", "title", "reasons"), batch_id)
            clean = tagged.where(F.size("reasons") == 0).select(*CATALOG_COLUMNS, "snapshot_ts")
            passed.write(latest_versions(clean), batch_id)
        finally:
            tagged.unpersist()

    _run(read_feed(spark, folder, max_files_per_trigger=max_files_per_trigger), handle, f"{root}/checkpoint")
    paths = quarantine.all_paths()
    schema = "id bigint, snapshot_ts timestamp_ntz, title string, reasons array<string>"
    rows = spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)
    rows = replace_table_version(rows, QUARANTINE_TABLE)
    return rows.withColumn("snapshot_ts", F.col("snapshot_ts").cast("timestamp"))


def merged_after_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog merged with the feed rows that passed validation, newest version per id."""
    root = state_dir(spark, "refresh_quarantine", folder)
    return newest_versions(spark, latest_versions(as_versions(load_catalog(spark, folder))), BatchFolders(spark, f"{root}/passed"))


def stream_curated_movies_job(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the curated movies current while the refresh feed streams in.

    State per batch: the merged catalog versions, the prepared (cleaned)
    catalog records and the curated rows, each in a folder named after the
    batch id. A batch merges its rows into the versions, cleans only the
    records it changed, and recomputes the curated rows of the link keys
    those records had or now have (see
    :func:`reeltally.plans.curation.refresh_curated`); a film whose
    new version no longer qualifies therefore disappears. Returns the curated
    rows after the last batch.
    """
    from reeltally.plans import jobs

    inputs = [table_path(folder, name) for name in (CATALOG_TABLE, CREDITS_TABLE, INDEX_TABLE)]
    root = state_dir(spark, "curated_movies", folder, files_fingerprint(spark, inputs))
    versions = BatchFolders(spark, f"{root}/catalog")
    prepared = BatchFolders(spark, f"{root}/prepared")
    curated = BatchFolders(spark, f"{root}/curated")
    base = latest_versions(as_versions(load_catalog(spark, folder)))
    index = load_index(spark, folder)
    credit_rows = cred.genre_rows_from_prepared(jobs.prepared_credits(spark, folder))

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = curated.latest(before=batch_id)
        if previous is None:
            current_versions = base
            current_prepared = jobs.prepared_catalog(spark, folder).select("id", *cat.FILM_COLUMNS)
            current_curated = jobs.curated_rows(spark, folder)
        else:
            previous_id = int(previous.rsplit("-", 1)[1])
            current_versions = spark.read.parquet(versions.path(previous_id))
            current_prepared = spark.read.parquet(prepared.path(previous_id))
            current_curated = spark.read.parquet(curated.path(previous_id))
        versions.write(upsert_versions(current_versions, batch), batch_id)
        changed = batch.select("id").distinct()
        new_versions = spark.read.parquet(versions.path(batch_id)).join(changed, "id", "left_semi")
        new_prepared_rows = cat.prepare_catalog(new_versions.drop("snapshot_ts")).select("id", *cat.FILM_COLUMNS)
        next_prepared, next_curated = refresh_curated(
            current_prepared, current_curated, changed, new_prepared_rows, credit_rows, index
        )
        prepared.write(next_prepared, batch_id)
        curated.write(next_curated.select(*MOVIES_COLUMNS), batch_id)
        point_table(spark, jobs.CURATED_TABLE, curated.path(batch_id))

    _run(read_feed(spark, folder, max_files_per_trigger=max_files_per_trigger), handle, f"{root}/checkpoint")
    latest = curated.latest()
    if latest is None:
        return save_table(jobs.curated_rows(spark, folder), jobs.CURATED_TABLE)
    return point_table(spark, jobs.CURATED_TABLE, latest)
