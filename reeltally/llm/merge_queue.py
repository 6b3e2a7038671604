"""Byte-pair encoding by a priority queue of merges, and decoding.

A word's symbols form a doubly linked list. All neighbouring pairs that can
merge wait in a heap by merge rank, then position. Each merge joins two
symbols in place and queues the new neighbours; entries whose symbols have
changed since are stale and skipped, so a word of n symbols takes O(n log n).

Works for tokenizer files of one kind: lower case, white space dropped, bytes
as symbols, and a mark on the last symbol of each word. The tokenizer library
normalises a text and cuts it into such symbols, so its Unicode tables apply.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reeltally.llm.tokenizer_file import load, read_tokenizer
from reeltally.llm.words import WordIds, slices


class MergeQueueTokenizer:
    """Encoder and decoder built from the vocabulary and merges of a tokenizer file."""

    def __init__(self, json_text: str):
        spec = json.loads(json_text)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None:
            raise ValueError("only tokenizers that lower-case, drop white space and have no decoder are supported")
        model = spec["model"]
        vocab, mark = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        library = load(json_text)
        self._normalize, self._cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._inner = {s: i for s, i in vocab.items() if len(s) == 1}
        self._last = {s: vocab[s + mark] for s in self._inner if s + mark in vocab}
        self._merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self._strings = {i: s for s, i in (vocab | special).items()}

    def merge(self, piece: str) -> list[int]:
        """Ids of one pre-token, given as a character for each byte."""
        symbols = [self._inner[b] for b in piece[:-1]] + [self._last[piece[-1]]]
        merges, size = self._merges, len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(merges[p][0], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merges]
        heapify(queue)
        while queue:
            _, left, pair = heappop(queue)
            right = after[left]
            if right >= size or (symbols[left], symbols[right]) != pair:
                continue
            symbols[left], symbols[right] = merges[pair][1], -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < size and (pair := (symbols[i], symbols[after[i]])) in merges:
                    heappush(queue, (merges[pair][0], i, pair))
        return [s for s in symbols if s >= 0]

    def _encode_plain(self, text: str) -> list[int]:
        if text.isascii() and text.isprintable():  # its characters are their own symbols: no need for the slower calls
            pieces = self._pieces.findall(text.lower())
        else:
            pieces = [piece for piece, _ in self._cut(self._normalize(text))]
        return [i for piece in pieces for i in self.merge(piece)]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; strings of special tokens in it become those tokens."""
        if not self._special_pattern:
            return self._encode_plain(text)
        parts = self._special_pattern.split(text)
        return [
            i
            for k, part in enumerate(parts)
            for i in ([self._special[part]] if k % 2 else self._encode_plain(part))
        ]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, with a space between them."""
        return " ".join(map(self._strings.__getitem__, ids))


@lru_cache(maxsize=2)
def tokenizer_of(json_text: str) -> MergeQueueTokenizer:
    return MergeQueueTokenizer(json_text)


@lru_cache(maxsize=2)
def word_ids(json_text: str) -> WordIds:
    tokenizer = tokenizer_of(json_text)
    return WordIds(lambda words: [tokenizer.encode(w) for w in words])


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns the id column, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``, one row for each input row. A null or blank
    text has no ids and decodes to an empty string.
    """
    json_text = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, tokenizer = word_ids(json_text.value), tokenizer_of(json_text.value)
        for part in slices(batches, "text"):
            ids, bounds = find(part.column("text"))
            rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary()),
                    pa.array([tokenizer.decode(r.tolist()) for r in rows], pa.string()),
                ],
                names=[id_column, "token_ids", "decoded"],
            )

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_column}` {id_type}, token_ids binary, decoded string")
