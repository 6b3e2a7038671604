"""Token files, token counts and BPE coding agree with the tokenizer library on whole texts."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from reeltally.llm import merge_queue, token_counts, token_files
from tests.llm.conftest import ODD_TEXTS

END = 1


def _texts():
    chance = random.Random(5)
    letters = "abcdeÉßñ ,.'’-  \n12АБя漢"
    return ODD_TEXTS + ["".join(chance.choice(letters) for _ in range(chance.randrange(200))) for _ in range(60)]


def _library(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoding_and_decoding(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer, expected = _library(path, _texts())
    rows = merge_queue.encode_and_decode(documents(_texts()), path).orderBy("doc_id").collect()
    for row, ids in zip(rows, expected, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_the_library_does(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    points = [c for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{chr(c)}" for c in points[k : k + 500]) for k in range(0, len(points), 500)]
    tokenizer = merge_queue.tokenizer_of(merge_queue.read_tokenizer(path))
    assert [tokenizer.encode(t) for t in texts] == _library(path, texts)[1]


def test_token_counts(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    _, expected = _library(path, _texts())
    rows = token_counts.count_tokens(documents(_texts()), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(ids) for ids in expected]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in _texts()]


def test_token_files_round_trip(spark, documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    _, expected = _library(path, _texts())
    folder = f"file://{tempfile.mkdtemp(prefix='tokens-')}/new"
    token_files.write_token_files(documents(_texts()).repartition(5), folder, path, END)
    rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert row.start == start
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [*ids, END]
        start += len(ids) + 1


def test_null_ids_and_empty_tables(spark, documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    for docs in (documents(["a"]).limit(0), spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")):
        folder = f"file://{tempfile.mkdtemp(prefix='tokens-')}/new"
        token_files.write_token_files(docs, folder, path, END)
        ids = [r.doc_id for r in token_files.read_token_files(spark, folder).orderBy("start").collect()]
        assert ids == ([None, 3, 3] if docs.count() else [])
        assert merge_queue.encode_and_decode(docs, path).count() == docs.count()


def test_tokenizers_that_keep_white_space_are_refused(documents, tokenizer_dir):
    from reeltally.llm.tokenizer_file import library_word_ids, read_tokenizer

    with pytest.raises(ValueError):
        library_word_ids(read_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json"))
