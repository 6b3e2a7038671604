"""Positional inverted index over a corpus, and exact phrase and proximity search in it.

The index stores postings: for a term and a document, the places where the
term stands. An index for known queries holds only places that can matter to
them: runs of consecutive query terms as long as the shortest phrase. In
ordinary text such runs are rare, so the index is small beside the corpus,
and no phrase is lost.

A phrase is found from its rarest term. Its postings, moved back by the
term's place in the phrase, are the possible starts, and the postings of the
other terms, moved likewise, are intersected with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.storage import key_columns, written
from reeltally.llm.words import LOWER_ASCII, slices, split_words, word_hashes

WINDOW = 13
MAX_TERMS_MB = 64

# Lower case; ASCII characters other than letters and digits separate words.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)

POSTING = "array<struct<term:long,place:int>>"


def item_terms(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The words of each item by place: ``item_id``, ``n_terms``, ``place`` and ``term`` (a hash).

    Items without words do not appear. Items are told apart by id; rows that repeat an id count as
    further items of that id.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, words, bounds = split_words(part.column("text"), WORDS)
            counts = np.diff(bounds)
            rows = np.repeat(np.arange(len(part)), counts)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("item").take(pa.array(rows)),
                    part.column("item_id").take(pa.array(rows)),
                    pa.array(counts[rows]),
                    pa.array((np.arange(len(codes)) - bounds[:-1][rows]).astype(np.int32)),
                    pa.array(word_hashes(words)[codes].astype(np.int64)),
                ],
                names=["item", "item_id", "n_terms", "place", "term"],
            )

    rows = items.select(
        F.monotonically_increasing_id().alias("item"), items[id_column].alias("item_id"), items[text_column].alias("text")
    )
    kind = items.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(split, f"item long, item_id {kind}, n_terms long, place int, term long")


def build_index(docs: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Index whole texts for the phrases of ``terms`` (from ``item_terms``).

    Returns ``doc_id``, ``n_words``, ``row`` (a number for each input row),
    hashes of the id and the text, and ``postings``, an array of terms and places. The distinct query terms
    go to every task, so their size is checked first.
    """
    distinct = terms.select("term").distinct()
    if distinct.count() * 8 > MAX_TERMS_MB << 20:
        raise ValueError("too many different query terms for one index: search the items in several parts")
    known_terms = np.array([r.term for r in distinct.collect()], np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(known_terms)
    shortest = terms.agg(F.min(F.least("n_terms", F.lit(window)))).first()[0] or window

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, words, bounds = split_words(part.column("text"), WORDS)
            hashes = word_hashes(words).astype(np.int64)
            known = np.isin(hashes, sent.value)[codes].astype(bool)
            # Number the runs of known terms; a run ends at its document's end.
            opens = known & ~np.concatenate([[False], known[:-1]])
            heads = bounds[:-1][np.diff(bounds) > 0]
            opens[heads] = known[heads]
            run = np.cumsum(opens)
            places = np.flatnonzero(known & (np.bincount(run[known], minlength=len(run) + 1)[run] >= shortest))
            rows = np.searchsorted(bounds, places, side="right") - 1
            postings = pa.StructArray.from_arrays(
                [pa.array(hashes[codes[places]]), pa.array((places - bounds[rows]).astype(np.int32))], names=["term", "place"]
            )
            offsets = pa.array(np.searchsorted(places, bounds).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in ("doc_id", "row", "id_hash", "text_hash")),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(offsets, postings),
                ],
                names=["doc_id", "row", "id_hash", "text_hash", "n_words", "postings"],
            )

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text", *key_columns())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return written(rows.mapInArrow(post, f"doc_id {kind}, row long, id_hash long, text_hash long, n_words long, postings {POSTING}"), "index")


def _postings(index: DataFrame) -> DataFrame:
    return index.select("row", F.explode("postings").alias("p")).select("row", "p.term", F.col("p.place").alias("at"))


def find_phrases(index: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows of the items occur: ``row``, ``item``, ``item_id``, ``start`` and ``stop`` of each stretch.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter item. Overlapping windows on one alignment of an item and a
    document form one stretch of document words, from ``start`` to before ``stop``.
    """
    postings = _postings(index)
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = terms.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rarest = ranked.withColumn("rarest", F.min(F.struct("n", "term", "place")).over(ahead)).where(
        F.col("place") <= F.greatest(F.col("n_terms") - window, F.lit(0))
    )
    anchors = written(rarest.where("rarest.n > 0").select("item", "rarest.term", "rarest.place").distinct(), "anchors")
    shifted = postings.join(anchors, "term").select("row", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()

    # Intersect: all words of the item that the document has at the same shift.
    expected = shifted.join(terms, "item").withColumn("at", F.col("shift") + F.col("place"))
    matched = expected.join(postings, ["row", "at", "term"])
    along = Window.partitionBy("row", "item", "shift").orderBy("place")
    runs = matched.withColumn("run", F.col("place") - F.row_number().over(along))
    return (
        runs.groupBy("row", "item", "item_id", "shift", "run")
        .agg(F.min("at").alias("start"), (F.max("at") + 1).alias("stop"), F.first("n_terms").alias("n_terms"))
        .where(F.col("stop") - F.col("start") >= F.least("n_terms", F.lit(window)))
        .select("row", "item", "item_id", "start", "stop")
    )


def find_near(index: DataFrame, terms: DataFrame, distance: int) -> DataFrame:
    """Documents where all words of an item stand within ``distance`` words, in any order: ``row`` and ``item_id``.

    Each occurrence of an item's rarest word is a possible place; every other
    word needs an occurrence within the distance of it. Build the index with
    ``window=1``, so that it holds all places of the terms.
    """
    postings = _postings(index)
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    words = terms.select("item", "item_id", "term").distinct().join(frequency, "term", "left")
    order = F.struct(F.coalesce("n", F.lit(0)), "term")
    chosen = words.groupBy("item", "item_id").agg(F.min(order).alias("rarest"), F.count(F.lit(1)).alias("n_distinct"))
    places = chosen.select("item", "item_id", "n_distinct", F.col("rarest.term").alias("term")).join(postings, "term")
    places = places.select("row", "item", "item_id", "n_distinct", F.col("at").alias("centre"))
    # Blocks of ``distance`` words keep a word's far occurrences out of the join.
    block = F.floor(F.col("centre") / distance)
    near = places.withColumn("block", F.explode(F.array(block - 1, block, block + 1))).join(words.select("item", "term"), "item")
    around = near.join(postings.withColumn("block", F.floor(F.col("at") / distance)), ["row", "term", "block"])
    return (
        around.where(F.abs(F.col("at") - F.col("centre")) < distance)
        .groupBy("row", "item", "item_id", "n_distinct", "centre")
        .agg(F.countDistinct("term").alias("found"))
        .where("found = n_distinct")
        .select("row", "item_id")
        .distinct()
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Measure how much of each document comes from test items.

    Returns the index and, for rows with a hit, ``row``, ``n_hit`` (document
    words inside any occurring window) and ``item_ids`` (sorted as text).
    """
    terms = written(item_terms(items), "items")
    index = build_index(docs, terms, window)
    found = written(find_phrases(index, terms, window), "phrases")
    before = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    stretches = found.select("row", "start", "stop").distinct()
    fresh = F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0)))
    hits = stretches.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    ids = found.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return index, hits.join(ids, "row")


def with_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document's ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``, with its ``doc_id``.

    A document is contaminated if test items cover at least a twentieth of
    its words. Null and wordless texts have no hits.
    """
    index, hits = contamination(docs, items)
    joined = index.drop("postings").join(hits, "row", "left")
    return joined.select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")), F.lit(False)).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Rows are judged by id and text, so repeated rows share one verdict.
    """
    index, hits = contamination(docs, items)
    bad = index.join(hits, "row").where(20 * F.col("n_hit") >= F.col("n_words")).select("id_hash", "text_hash").distinct()
    packed = docs.select(F.struct("*").alias("doc"), *key_columns())
    return packed.join(bad, ["id_hash", "text_hash"], "left_anti").select("doc.*")
