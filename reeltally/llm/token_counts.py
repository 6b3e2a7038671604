"""Token counts of documents without making their token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
bytes within each, so a text's token count is the sum over its pre-tokens.
Each document becomes a table of pre-token frequencies; every distinct
pre-token is tokenized once per worker, and the two are joined and summed in
the task that holds the document. A join across the cluster would instead
shuffle a row for every document and pre-token, more than the corpus itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reeltally.llm.tokenizer_file import load, read_tokenizer
from reeltally.llm.words import plain_text, slices

# The pre-token pattern of byte-level BPE tokenizers of this family.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

MAX_KNOWN = 600_000


class PieceCounts:
    """The number of tokens of each distinct pre-token seen so far by a worker."""

    def __init__(self, json_text: str):
        self._tokenizer = load(json_text)
        self._known: dict[str, int] = {}
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def totals(self, texts: list[str]) -> list[int]:
        """Token counts of whole texts.

        A text that contains a special token's string is one piece of its
        own, because the tokenizer cuts those out before pre-tokenizing.
        """
        frequencies = [
            Counter([text]) if any(s in text for s in self._special) else Counter(PRE_TOKEN.findall(text))
            for text in texts
        ]
        if len(self._known) > MAX_KNOWN:
            self._known.clear()
        new = list(set().union(*frequencies) - self._known.keys())
        self._known.update(zip(new, self._encoded_lengths(new)))
        return [sum(self._known[piece] * n for piece, n in counts.items()) for counts in frequencies]


@lru_cache(maxsize=2)
def piece_counts(json_text: str) -> PieceCounts:
    return PieceCounts(json_text)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every document: the id, ``n_bytes`` and ``n_tokens``.

    One row comes out for each row that goes in, repeated rows and null ids
    included; a null text counts as empty. Other columns are not read.
    """
    json_text = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(json_text.value)
        for part in slices(batches, "text"):
            texts = plain_text(part.column("text")).to_pylist()
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(counts.totals(texts), pa.int64())],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long")
