"""Words of whole Arrow text columns, as integer codes.

The corpus operators work on Arrow batches. A batch's texts are split into
words in one vectorised call, and every distinct word of the batch gets a
code, so that work per word (hashing, tokenizing) is done once per distinct
word and spread to its occurrences with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` bytes of text, to bound a task's memory.

    A text longer than the limit comes in a slice of its own; rows keep their order.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def plain_text(column: pa.Array) -> pa.StringArray:
    """The column as 32-bit-offset strings with null as empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def translate(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """Replace single bytes by ``table``, which must map ASCII to ASCII and leave other bytes alone."""
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    replaced = pa.py_buffer(data.to_pybytes().translate(table))
    return pa.StringArray.from_buffers(len(texts), offsets, replaced, None, 0, texts.offset)


def split_words(column: pa.Array, table: bytes | None = None) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
    """Split texts at runs of ASCII white space.

    Returns the code of every word, the distinct words in the order of their
    codes, and the bounds of each row's words: row i has the words from
    ``bounds[i]`` to ``bounds[i + 1]``. Null and blank texts have no words.
    """
    texts = plain_text(column)
    lists = pc.ascii_split_whitespace(translate(texts, table) if table else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    empty = pc.index(encoded.dictionary, pa.scalar("")).as_py()
    if empty >= 0:  # Arrow gives an empty word for white space at either end of a text
        filled = codes != empty
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        codes = codes[filled]
    return codes, encoded.dictionary, bounds


def word_hashes(words: pa.StringArray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task and session."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, in their order.

    Hashes of 1, 2, 4, ... values are built from each other, and those that
    add up to the length are combined.
    """
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, size = None, 0, 1
    while True:
        if length & size:
            part = values[done : done + count]
            total = part if total is None else mix(total * np.uint64(3) + part)
            done += size
        if done == length:
            return total
        values = mix(values[:-size] * np.uint64(3) + values[size:])
        size *= 2


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordIds:
    """Token ids of words, found once per distinct word and kept for later batches.

    ``encode`` maps a list of words to a list of id sequences. Words are told
    apart by 64-bit hashes, which takes a small part of the memory that the
    words would. The store starts afresh beyond ``max_words`` entries; that
    costs time, not results.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_words: int = 3_000_000):
        self._encode = encode
        self._max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.empty(0, np.uint64)  # in ascending order, as are the next two
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self._encode(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, np.fromiter((i for ids in found for i in ids), np.uint32)])
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._lengths = np.concatenate([self._lengths, lengths])[order]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text's ids."""
        codes, words, bounds = split_words(column)
        if len(self._hashes) > self._max_words:
            self._clear()
        hashes = word_hashes(words)
        near = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero(np.append(self._hashes, np.uint64(0))[near] != hashes)
        if len(new):
            self._add(hashes[new], words.take(pa.array(new)).to_pylist())
        rows = np.searchsorted(self._hashes, hashes)[codes]
        lengths = self._lengths[rows]
        ids = self._ids[ranges(self._starts[rows], lengths)]
        return ids, np.concatenate([[0], np.cumsum(lengths)])[bounds]
