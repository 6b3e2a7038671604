"""Near-duplicate documents by circulant MinHash, with links confirmed on whole shingle sets.

A document is the set of its four-word shingles. Its signature uses two
permutations of the 32-bit numbers: the first scatters the shingles, and the
second, shifted circularly by one place more each time, gives every signature
coordinate as the least value over the set. Coordinates are grouped into
bands; documents that agree on a band meet in a bucket.

Comparing all pairs of a bucket would grow with the square of a group of
copies, so groups are settled in steps that miss no link of a bucket:
equal sets are one document from the start; every document of a bucket is
compared with the bucket's most central one; and only where a bucket then still
holds several groups are the documents outside its largest group compared
with the others, by sketches first and then, where those are close, in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.storage import key_columns, written
from reeltally.llm.words import LOWER_ASCII, chain, mix, slices, split_words, word_hashes
from reeltally.operators.graph import star_forest

SHINGLE = 4
MIN_SIMILARITY_PERCENT = 80
BANDS = 40
ROWS = 5  # two sets with similarity 0.8 share none of the bands in about 1 of 8 million cases
CHUNK = 1024
# One bit of as many signature coordinates. Of two sets with similarity 0.8 a tenth of the bits
# differ, and more than the second number in about 1 of 10 million cases. The short sketch rules
# out most pairs at a quarter of the cost; the long one tells 0.8 from 0.74.
SHORT_SKETCH = (1024, 156)
LONG_SKETCH = (4096, 513)


def second_permutation(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the unsigned 32-bit numbers, applied in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        values ^= values >> np.uint32(shift)
        values *= np.uint32(factor)
    values ^= values >> np.uint32(16)
    return values


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The first ``size`` circulant MinHash coordinates of a non-empty set of 64-bit shingle hashes."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)  # the first permutation
    shifts = np.arange(1, size + 1, dtype=np.uint32)[:, None]
    parts = (scattered[k : k + CHUNK] for k in range(0, len(scattered), CHUNK))
    return np.min([second_permutation(part + shifts).min(axis=1) for part in parts], axis=0)


def shingle_sets(column: pa.Array, length: int = SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer words has them all as its only shingle; one without
    words has none.
    """
    codes, words, bounds = split_words(column, LOWER_ASCII)
    hashes = word_hashes(words)[codes]
    chained = chain(hashes, length)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        sets.append(np.unique(chained[a : b - length + 1]) if b - a >= length else chain(hashes[a:b], max(b - a, 1)))
    return sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column("text"))
        bands = [mix(chain(signature(s), ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)) if len(s) else s for s in sets]
        whole = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                *(part.column(c) for c in ("doc_id", "row", "id_hash", "text_hash")),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(whole, pa.int64()),
                pa.array([b.astype(np.int64) for b in bands], pa.list_(pa.int64())),
            ],
            names=["doc_id", "row", "id_hash", "text_hash", "n_shingles", "set_hash", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = [s.view(np.int64) for s in shingle_sets(part.column("text"))]
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(sets, pa.list_(pa.int64()))], names=["row", "shingles"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        sets = [np.array(s, np.int64).view(np.uint64) for s in part.column("shingles").to_numpy(zero_copy_only=False)]
        bits = [np.packbits(signature(s, LONG_SKETCH[0]).astype(np.uint8) & 1).view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(bits, pa.list_(pa.int64()))], names=["row", "sketch"])


def _whole_sets(wanted: DataFrame, signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingle sets (``row``, ``shingles``) of the wanted rows, from their whole texts."""
    keys = signatures.join(wanted, "row").select("id_hash", "text_hash", "row")
    texts = docs.join(keys, ["id_hash", "text_hash"]).select("row", "text")
    return written(texts.mapInArrow(_sets, "row long, shingles array<long>"), "shingles").dropDuplicates(["row"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``src``, ``dst``) of rows whose whole shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("row").alias("src"), F.col("shingles").alias("a")), "src").join(
        sets.select(F.col("row").alias("dst"), F.col("shingles").alias("b")), "dst"
    )
    shared = F.size(F.array_intersect("a", "b"))
    counted = both.select("src", "dst", shared.alias("shared"), (F.size("a") + F.size("b")).alias("total"))
    return counted.where(100 * F.col("shared") >= MIN_SIMILARITY_PERCENT * (F.col("total") - F.col("shared"))).select("src", "dst")


def _labelled(rows: DataFrame, stars: DataFrame) -> DataFrame:
    """Rows with ``group``: the centre of the star they belong to, or themselves."""
    centres = stars.select(F.col("src").alias("row"), F.col("dst").alias("group"))
    return rows.join(centres, "row", "left").withColumn("group", F.coalesce("group", "row"))


def _unsettled(buckets: DataFrame) -> DataFrame:
    """The rows of buckets that hold several groups: ``bucket``, ``row``, ``group`` and ``outside``.

    ``buckets`` has ``bucket``, ``row`` and ``group``. ``outside`` tells
    whether the row is outside the bucket's largest group.
    """
    sizes = buckets.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    mixed = written(mixed.where("groups > 1").select("bucket", "largest"), "mixed")
    return buckets.join(mixed, "bucket").select("bucket", "row", "group", (F.col("group") != F.col("largest")).alias("outside"))


def _candidates(unsettled: DataFrame, signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs from different groups of a bucket that could be similar, with one row outside the bucket's largest group.

    One bit of many signature coordinates tells most dissimilar sets apart
    without comparing them. A pair counts in the first bucket that it shares.
    """
    sketches = written(sets.select("row", "shingles").mapInArrow(_sketches, "row long, sketch array<long>"), "sketches")
    rows = unsettled.join(signatures.select("row", "bands", F.col("n_shingles").alias("size")).join(sketches, "row"), "row")
    rows = written(rows, "open")
    others = rows.where("outside").select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("row", "group", "size", "bands", "sketch")))
    small, large = F.least("size", "other_size"), F.greatest("size", "other_size")

    def within(bits: int, most: int) -> Column:
        start, other = (F.slice(c, 1, bits // 64) for c in ("sketch", "other_sketch"))
        different = F.zip_with(start, other, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        return F.aggregate(different, F.lit(0), lambda total, n: total + n) <= most

    apart = (F.col("group") != F.col("other_group")) & (~F.col("outside") | (F.col("row") < F.col("other_row")))
    alike = (100 * small >= MIN_SIMILARITY_PERCENT * large) & within(*SHORT_SKETCH) & within(*LONG_SKETCH)
    first_shared = F.col("bucket") == F.array_min(F.array_intersect("bands", "other_bands"))
    return (
        rows.join(others, "bucket")
        .where(apart & alike & first_shared)
        .select(F.greatest("row", "other_row").alias("src"), F.least("row", "other_row").alias("dst"))
    )


def _with_centres(buckets: DataFrame) -> DataFrame:
    """Rows of buckets that hold several, with ``dst``: the bucket's most central row.

    A text that others were copied from with small changes meets more of them
    than they meet each other, so the row with the most company over all its
    buckets is the best one to compare the others with.
    """
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(buckets.join(written(sizes, "sizes"), "bucket"), "shared")
    company = written(shared.groupBy("row").agg(F.sum("n").alias("company")), "company")
    ranked = written(shared.join(company, "row"), "ranked")
    centres = ranked.groupBy("bucket").agg(F.max_by("row", F.struct("company", -F.col("row"))).alias("dst"))
    return written(shared.drop("n").join(written(centres, "centres"), "bucket"), "shared")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``,
    ``id_hash``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``first`` (true for one row of each group, which has that id).
    A text without words, or null, is a group of its own. Repeated rows are
    duplicates of each other like any equal texts. Null ids sort after others.
    """
    texts = docs.select("doc_id", "text", *key_columns())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signatures = written(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _signatures,
            f"doc_id {id_type}, row long, id_hash long, text_hash long, n_shingles long, set_hash long, bands array<long>",
        ),
        "signatures",
    )
    copies = signatures.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("row").alias("first_copy"))
    copies = written(copies, "copies")
    distinct = signatures.join(copies.select(F.col("first_copy").alias("row")), "row")
    buckets = written(distinct.select(F.explode("bands").alias("bucket"), "row"), "bands")
    shared = _with_centres(buckets)
    pairs = written(shared.where("row != dst").select(F.greatest("row", "dst").alias("src"), F.least("row", "dst").alias("dst")).distinct(), "pairs")
    compared = pairs.select(F.explode(F.array("src", "dst")).alias("row")).distinct()
    stars = star_forest(_confirmed(pairs, _whole_sets(compared, signatures, texts)))

    unsettled = written(_unsettled(_labelled(shared.select("bucket", "row"), stars)), "unsettled")
    sets = _whole_sets(unsettled.select("row").distinct(), signatures, texts)
    open_pairs = written(_candidates(unsettled, signatures, sets).join(pairs, ["src", "dst"], "left_anti"), "pairs")
    if not open_pairs.isEmpty():
        stars = star_forest(stars.unionByName(_confirmed(open_pairs, sets)))

    first_copies = signatures.join(copies, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "id_hash", "text_hash", "n_shingles", F.col("row").alias("own_row"), F.coalesce("first_copy", "row").alias("row")
    )
    members = written(_labelled(first_copies, stars), "groups")
    lead = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "own_row")).alias("lead")
    leads = written(members.groupBy("group").agg(lead), "leads")
    return members.join(leads, "group").select(
        "doc_id", "id_hash", "text_hash", "n_shingles",
        F.col("lead.doc_id").alias("component_id"),
        (F.col("own_row") == F.col("lead.own_row")).alias("first"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, with all its columns.

    Rows that repeat both the id and the text of that document also go.
    """
    kept = near_duplicate_groups(docs).where("first").select("id_hash", "text_hash")
    packed = docs.select(F.struct("*").alias("doc"), *key_columns())
    keys = ["id_hash", "text_hash"]
    return packed.join(kept, keys).dropDuplicates(keys).select("doc.*")
