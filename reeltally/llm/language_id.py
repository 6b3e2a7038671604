"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit tells
the languages with a 1 from those with a 0 by hashed byte trigrams: its
weights are log ratios of the two groups' trigram frequencies, which Spark
sums over all labelled documents. A text gets a margin per bit, and the
language whose codeword has the least total loss wins, so one wrong bit does
not decide. A runner-up with nearly the same loss flags the text as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.words import LOWER_ASCII, plain_text, slices, translate

BUCKETS = 1 << 14
SMOOTHING = 0.5
AMBIGUOUS_BELOW = 0.6  # share of the winner between the two best languages

# ASCII letters in lower case; any other ASCII byte is a gap between words.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in LOWER_ASCII)


def codewords(count: int) -> np.ndarray:
    """A matrix of +1 and -1 with a row for each of ``count`` languages.

    Up to seven languages get the exhaustive code: all ways to split them in
    two. More get the most separated of some random codes.
    """
    if count <= 7:
        columns = [(1, *rest) for rest in product((1, -1), repeat=count - 1) if -1 in rest]
        return np.array(columns, np.float64).reshape(-1, count).T
    random = np.random.default_rng(7)
    draws = [random.choice([-1.0, 1.0], (count, math.ceil(10 * math.log2(count)))) for _ in range(50)]
    products = [d @ d.T - 2 * d.shape[1] * np.eye(count) for d in draws]
    return draws[int(np.argmin([p.max() for p in products]))]


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram of the texts, and where each row's trigrams start.

    A gap is added to every text, so no row is empty and none reaches into the next.
    """
    texts = translate(plain_text(column), LETTERS)
    data = b"".join(b"  " + t.encode() + b" " for t in texts.to_pylist())
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    sizes = np.fromiter((s or 0 for s in pc.binary_length(texts).to_pylist()), np.int64, len(texts)) + 3
    mixed = (values[:-2] * 0x9E3779B1) ^ (values[1:-1] * 0x85EBCA77) ^ (values[2:] * 0xC2B2AE3D)
    blank = (values[:-2] == 32) & (values[1:-1] == 32)
    buckets = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18)).astype(np.int64)
    buckets[blank] = BUCKETS  # no evidence
    return np.append(buckets, [BUCKETS, BUCKETS]), np.cumsum(sizes) - sizes


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and per bit a weight for each trigram bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the place of its language and the share of each language, best first."""
        buckets, starts = trigrams(column)
        counts = np.maximum(np.add.reduceat((buckets < BUCKETS).astype(np.float64), starts), 1)
        margins = np.stack([np.add.reduceat(w[buckets], starts) for w in self.weights], axis=1)
        margins = margins / np.sqrt(counts)[:, None]  # evidence grows, but neighbouring trigrams repeat each other
        loss = np.stack([np.logaddexp(0, -margins * row).sum(axis=1) for row in self.code], axis=1)
        odds = np.exp(loss.min(axis=1)[:, None] - loss)
        return loss.argmin(axis=1), odds / odds.sum(axis=1)[:, None]


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit the model to every labelled document; rows without text or label are left out.

    The driver receives one number per language and trigram bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            buckets, starts = trigrams(part.column("text"))
            labels = np.array(part.column("label").to_pylist(), object)
            rows = np.repeat(np.arange(len(labels)), np.diff(np.append(starts, len(buckets))))
            for label in set(labels):
                own = buckets[(labels == label)[rows]]
                sums[label] = sums.get(label, 0) + np.bincount(own, minlength=BUCKETS + 1)[:BUCKETS]
        for label, n in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(n.astype(np.int64))],
                names=["label", "bucket", "n"],
            )

    rows = labelled.select(labelled[text_column].alias("text"), labelled[label_column].alias("label")).dropna()
    totals = (
        rows.mapInArrow(count, "label string, bucket long, n long")
        .where("n > 0")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(totals["label"].unique())
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty((0, BUCKETS + 1)))
    table = totals.pivot(index="label", columns="bucket", values="n").reindex(index=languages, columns=range(BUCKETS))
    shares = table.fillna(0).to_numpy() + SMOOTHING
    shares /= shares.sum(axis=1)[:, None]
    code = codewords(len(languages))
    weights = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in code.T]
    padded = np.array([np.append(w, 0.0) for w in weights]).reshape(-1, BUCKETS + 1)
    return LanguageModel(languages, code, padded.astype(np.float32))


def identify(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The language of every text: the id column, ``lang_pred``, ``score`` and ``ambiguous``.

    ``score`` is the winner's share of the evidence, from 0 to 1. A text that
    is null or has no letter, and any text where the model knows no language,
    gets ``und`` with score 0. Ties go to the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for part in slices(batches, "text"):
            written = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            if known.languages and len(known.languages) > 1:
                best, shares = known.predict(part.column("text"))
            else:
                best, shares = np.zeros(len(written), np.int64), np.ones((len(written), 1))
            written &= bool(known.languages)
            top = -np.sort(-shares, axis=1)[:, :2]
            names = np.array([*known.languages, "und"], object)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(names[np.where(written, best, len(names) - 1)], pa.string()),
                    pa.array(np.where(written, top[:, 0], 0.0)),
                    pa.array(~written | (top[:, 0] < AMBIGUOUS_BELOW * top.sum(axis=1))),
                ],
                names=[id_column, "lang_pred", "score", "ambiguous"],
            )

    rows = docs.select(
        docs[id_column].alias("id"),
        docs[text_column].alias("text"),
        F.coalesce(docs[text_column].rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_column}` {id_type}, lang_pred string, score double, ambiguous boolean")
