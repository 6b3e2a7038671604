"""Remove passages that stand earlier in the corpus, found by recompression.

A window is a number of consecutive words of one document. A word goes if a
window over it, word for word, also starts earlier: in a document with a
smaller id, or earlier in the same document.

Hashing and comparing every window of a corpus would move more data than the
corpus has. Recompression finds the few that can repeat. In rounds, runs of
equal symbols and then pairs of neighbours get a name made from what they
stand for, so equal word sequences get equal names in every document, but for
symbols at their edges. For each symbol the rounds track which words decided
it. A window owns the symbols decided by its words alone, and equal windows
own the same ones; the least name of three neighbours together is the window's
mark. Only windows whose mark occurs elsewhere are then compared: first whole
runs of neighbouring windows with one mark, which settles copied passages at a
row for each run, and then the single windows of what is left, by a hash of
all words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.storage import discard, written
from reeltally.llm.words import chain, mix, plain_text, ranges, slices, split_words, word_hashes

WINDOW = 20
ROUNDS = 2
GROUP = 3  # neighbouring symbols that make a mark

Symbols = tuple[np.ndarray, np.ndarray, np.ndarray]  # names, and the first and past-the-last word that decided each


def name_runs(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> Symbols:
    """Make each run of equal symbols one symbol; its neighbours decide where it ends."""
    heads = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    ends = np.append(heads[1:], len(names))
    named = mix(names[heads] + (ends - heads).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return named, first[np.maximum(heads - 1, 0)], last[np.minimum(ends, len(names) - 1)]


def name_pairs(names: np.ndarray, first: np.ndarray, last: np.ndarray, number: int) -> Symbols:
    """Join each left symbol with a right symbol after it. A hash of name and round makes a symbol left or right."""
    right = mix(names + np.uint64(number)) >> np.uint64(63) == 1
    joined = np.append(~right[:-1] & right[1:], False)
    after, before = np.append(np.arange(1, len(names)), len(names) - 1), np.maximum(np.arange(-1, len(names) - 1), 0)
    names = np.where(joined, mix(names * np.uint64(3) + names[after]), names)
    keep = ~np.append(False, joined[:-1])
    return names[keep], np.where(right, first[before], first)[keep], np.where(right, last, last[after])[keep]


def window_marks(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts, given their words' hashes: first words, marks and whole hashes."""
    counts = np.diff(bounds)
    starts = ranges(bounds[:-1], np.maximum(counts - WINDOW + 1, 0))
    if not len(starts):
        return starts, np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = chain(words, WINDOW)[starts]

    # A gap before each text and at the end keeps texts apart: no window holds it.
    places = np.arange(len(words)) + np.repeat(np.arange(1, len(counts) + 1), counts)
    names = np.zeros(len(words) + len(counts) + 1, np.uint64)
    names[places] = words
    first, last = np.arange(len(names)), np.arange(1, len(names) + 1)
    size = len(names)
    for number in range(1, ROUNDS + 1):
        names, first, last = name_pairs(*name_runs(names, first, last), number)

    # The symbols decided inside a window are consecutive: from the first that starts in it to the last that ends in it.
    at = places[starts]
    low = np.cumsum(np.bincount(first, minlength=size + 1))[at - 1]
    high = np.cumsum(np.bincount(last, minlength=size + 1))[at + WINDOW]
    marks = hashes.copy()
    for size, some in ((GROUP, high - low >= GROUP), (1, (low < high) & (high - low < GROUP))):
        together = chain(names, size)
        together = np.append(together, together[-1:])
        edges = np.stack([low[some], high[some] - size + 1], axis=1).ravel()
        if len(edges):
            marks[some] = np.minimum.reduceat(together, edges)[::2]
    return starts, marks, hashes


def _heads(marks: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[: len(marks)])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of every text's windows, apart for windows that the text itself repeats, and a digest of its words."""
    for part in slices(batches, "text"):
        codes, words, bounds = split_words(part.column("text"))
        starts, marks, hashes = window_marks(word_hashes(words)[codes], bounds)
        cuts = np.searchsorted(starts, bounds)
        once, again = [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, repeats = marks[a:b], marks[:0]
            if len(np.unique(hashes[a:b])) < b - a:
                _, place, times = np.unique(hashes[a:b], return_inverse=True, return_counts=True)
                repeats = np.unique(own[times[place] > 1])
            again.append(repeats.view(np.int64))
            once.append(np.setdiff1d(own[_heads(own)], repeats).view(np.int64))
        texts = plain_text(part.column("text")).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("doc"),
                pa.array(np.diff(bounds)),
                pa.array([hashlib.sha256(b" ".join(t.encode().split())).hexdigest() for t in texts]),
                pa.array(once, pa.list_(pa.int64())),
                pa.array(again, pa.list_(pa.int64())),
            ],
            names=["doc_id", "doc", "n_words", "digest", "once", "again"],
        )


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text whose mark is among its shared marks, as runs of neighbours with one mark.

    ``run`` is a hash of all words that the run's windows cover; ``periodic``
    tells whether some of its windows are equal.
    """
    for part in slices(batches, "text"):
        codes, words, bounds = split_words(part.column("text"))
        starts, marks, hashes = window_marks(word_hashes(words)[codes], bounds)
        cuts = np.searchsorted(starts, bounds)
        shared = part.column("marks")
        found = []
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            heads = _heads(marks[a:b])
            inside = np.isin(marks[a:b][heads], shared[k].values.to_numpy().view(np.uint64))
            found.append(a + np.flatnonzero(np.repeat(inside, np.diff(np.append(heads, b - a)))))
        rows = np.repeat(np.arange(len(part)), [len(f) for f in found])
        chosen = np.concatenate(found).astype(np.int64)
        if not len(chosen):
            continue
        breaks = (np.diff(chosen) != 1) | (np.diff(rows) != 0) | (marks[chosen[1:]] != marks[chosen[:-1]])
        heads = np.flatnonzero(np.append(True, breaks))
        lengths = np.diff(np.append(heads, len(chosen)))
        places = ranges(np.zeros(len(heads), np.int64), lengths).astype(np.uint64)
        run = mix(np.add.reduceat(mix(hashes[chosen] + places), heads) + lengths.astype(np.uint64))
        own = mix(hashes[chosen]) + np.repeat(np.arange(len(heads)), lengths).astype(np.uint64)
        _, place, times = np.unique(own, return_inverse=True, return_counts=True)
        rows, first = pa.array(rows[heads]), chosen[heads]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(marks[first].view(np.int64)),
                pa.array(run.view(np.int64)),
                part.column("doc_id").take(rows),
                part.column("doc").take(rows),
                pa.array((starts[first] - bounds[:-1][rows.to_numpy()]).astype(np.int32)),
                pa.array(lengths.astype(np.int32)),
                pa.array(np.logical_or.reduceat(times[place] > 1, heads)),
            ],
            names=["mark", "run", "doc_id", "doc", "start", "length", "periodic"],
        )


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every window in the given runs of each text."""
    for part in slices(batches, "text"):
        codes, words, bounds = split_words(part.column("text"))
        hashes = chain(word_hashes(words)[codes], WINDOW)
        runs = part.column("runs")
        rows = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy())
        starts, lengths = (runs.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
        places, rows = ranges(starts, lengths), np.repeat(rows, lengths)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes[bounds[:-1][rows] + places].view(np.int64)),
                part.column("doc_id").take(pa.array(rows)),
                part.column("doc").take(pa.array(rows)),
                pa.array(places.astype(np.int32)),
            ],
            names=["window", "doc_id", "doc", "start"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of the given windows out of each text."""
    for part in slices(batches, "text"):
        rows = []
        for doc, text, runs in zip(*(part.column(c).to_pylist() for c in ("doc", "text", "runs"))):
            words = text.encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, [r["start"] for r in runs], 1)
            np.add.at(gone, [r["start"] + r["length"] + WINDOW - 1 for r in runs], -1)
            gone = np.cumsum(gone[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
            rows.append({"doc": doc, "removed": [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()], "kept": kept.decode()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("doc", pa.int64()),
            ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
            ("kept", pa.string()),
        ]))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What each document loses to earlier ones, for all rows of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``removed`` (ranges of word numbers, from
    ``start`` to before ``stop``) and ``kept_sha256``, the digest of the kept
    words joined by spaces. Null ids come before others; rows that repeat id
    and text count as one document; among texts of one id the order is fixed
    but arbitrary. Texts shorter than a window lose nothing.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    marked = written(
        texts.mapInArrow(
            _mark, f"doc_id {id_type}, doc long, n_words long, digest string, once array<long>, again array<long>"
        ),
        "marks",
    )
    # Of texts with the same words only the first is searched: the others start later throughout.
    firsts = written(marked.groupBy("digest").agg(F.min(F.struct("doc_id", "doc"))["doc"].alias("first")), "firsts")
    searched = marked.join(firsts.select(F.col("first").alias("doc")), "doc").select("doc", "once", "again")
    marks = written(
        searched.select("doc", F.explode("once").alias("mark"), F.lit(1).alias("n"))
        .unionByName(searched.select("doc", F.explode("again").alias("mark"), F.lit(2).alias("n"))),
        "texts",
    )
    sizes = written(marked.select("doc_id", "doc", "n_words", "digest").join(firsts, "digest"), "sizes")
    discard(marked, firsts)
    shared = written(marks.groupBy("mark").agg(F.sum("n").alias("n")).where("n > 1").select("mark"), "shared")
    wanted = written(marks.join(shared, "mark").groupBy("doc").agg(F.collect_set("mark").alias("marks")), "wanted")
    discard(marks, shared)
    work = written(texts.join(wanted, "doc"), "work")
    discard(wanted)

    runs = written(
        work.mapInArrow(_find_runs, f"mark long, run long, doc_id {id_type}, doc long, start int, length int, periodic boolean"), "runs"
    )
    place, run = F.struct("doc_id", "doc", "start"), F.struct("start", "length")
    # All but the first of equal runs go whole. The first may still share windows with other runs of its mark.
    first_runs = runs.groupBy("mark", "run", "length", "periodic").agg(F.min(place).alias("earliest"))
    first_runs = written(first_runs, "first-runs")
    whole_runs = runs.join(first_runs.select("run", "earliest"), "run").where(place > F.col("earliest")).select("doc", run.alias("run"))

    kinds = first_runs.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.max("periodic").alias("periodic"))
    mixed = written(kinds.where("n > 1 or periodic").select("mark"), "mixed")
    open_runs = first_runs.join(mixed, "mark").select("earliest.*", "length").groupBy("doc").agg(F.collect_list(run).alias("runs"))
    windows = work.select("doc_id", "doc", "text").join(open_runs, "doc").mapInArrow(
        _hash_windows, f"window long, doc_id {id_type}, doc long, start int"
    )
    windows = written(windows, "windows")
    discard(mixed)
    earliest = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("earliest"))
    earliest = written(earliest.where("n > 1").select("window", "earliest"), "earliest")
    later = windows.join(earliest, "window").where(place > F.col("earliest"))
    single = later.select("doc", F.struct("start", F.lit(1).alias("length")).alias("run"))
    gone = written(whole_runs.unionByName(single).groupBy("doc").agg(F.collect_list("run").alias("runs")), "gone")
    discard(runs, first_runs, windows, earliest)
    cut = work.select("doc", "text").join(gone, "doc").mapInArrow(
        _remove, "doc long, removed array<struct<start:int,stop:int>>, kept string"
    )
    cut = written(cut.select("doc", "removed", F.sha2("kept", 256).alias("kept_sha256")), "cut")
    discard(work, gone)

    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("stop")))
    is_copy = (F.col("doc") != F.col("first")) & (F.col("n_words") >= WINDOW)
    none = F.array().cast("array<struct<start:int,stop:int>>")
    return (
        sizes.join(cut.dropDuplicates(["doc"]), "doc", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(is_copy, whole).otherwise(F.coalesce("removed", none)).alias("removed"),
            F.when(is_copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        )
    )
