"""Token ids of a corpus as flat binary files for memory-mapped training input.

Documents are range-partitioned by id, and each partition becomes one part of
three files: its token ids (unsigned 16-bit where the vocabulary fits, else
32-bit), the 64-bit start of each document within the part, and the 64-bit
document ids. A manifest lists the parts; the position of a part in the whole
token sequence is the prefix sum of the token counts before it. All numbers
are little-endian.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.llm.tokenizer_file import library_word_ids, load, read_tokenizer
from reeltally.llm.words import slices

NO_ID = np.iinfo(np.int64).min  # stands for a null document id in the id file

MANIFEST = "part long, width long, name string, n_docs long, n_tokens long"


def _append(out: pa.NativeFile, values: np.ndarray, kind: str) -> None:
    out.write(values.astype(kind).tobytes())


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize all documents into ``folder``, in ascending order of their integer ids.

    ``end_id`` follows each document's ids; a null or blank text has only
    that. Repeated ids keep all their rows, ordered by text; null ids come
    first. A retried task writes files under a new name, and the manifest
    names only those of finished tasks. ``folder`` must be new.
    """
    spark = docs.sparkSession
    json_text = read_tokenizer(tokenizer_path)
    width = 2 if max(load(json_text).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    sent = spark.sparkContext.broadcast(json_text)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        find, n_docs, n_tokens = library_word_ids(sent.value), 0, 0
        with (
            store.open_output_stream(f"{root}/{name}.tokens") as tokens,
            store.open_output_stream(f"{root}/{name}.starts") as starts,
            store.open_output_stream(f"{root}/{name}.docs") as ids,
        ):
            for rows in slices(batches, "text"):
                found, bounds = find(rows.column("text"))
                _append(tokens, np.insert(found, bounds[1:], end_id), f"<u{width}")
                _append(starts, n_tokens + bounds[:-1] + np.arange(len(rows)), "<i8")
                _append(ids, rows.column("id").fill_null(int(NO_ID)).to_numpy(), "<i8")
                n_docs += len(rows)
                n_tokens += len(found) + len(rows)
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "width": width, "name": name, "n_docs": n_docs, "n_tokens": n_tokens}]
        )

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, MANIFEST).where("n_docs > 0").write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The parts in order, each with ``base``: the number of tokens in the parts before it.

    There is one row for each file part, so the running sum is small.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens from the files: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` counts the tokens of all documents before this one, and
    ``token_ids`` holds unsigned 32-bit integers. Local files are memory-mapped.
    """
    parts = read_manifest(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def numbers(name: str, kind: str) -> np.ndarray:
            path = f"{root}/{name}"
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(path, kind, "r")
            return np.frombuffer(store.open_input_file(path).read_buffer(), kind)

        for row in (r for batch in batches for r in batch.to_pylist()):
            tokens = numbers(f"{row['name']}.tokens", f"<u{row['width']}")
            starts, ids = numbers(f"{row['name']}.starts", "<i8"), numbers(f"{row['name']}.docs", "<i8")
            ends = np.append(starts[1:], len(tokens))
            for k in range(0, len(ids), 1000):
                some = slice(k, k + 1000)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[some], pa.int64(), mask=ids[some] == NO_ID),
                        pa.array(row["base"] + starts[some], pa.int64()),
                        pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[some], ends[some])], pa.binary()),
                    ],
                    names=["doc_id", "start", "token_ids"],
                )

    # One task for each part: the manifest's own rows are too small to be dealt out by size.
    spread = parts.repartitionByRange(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, token_ids binary")
