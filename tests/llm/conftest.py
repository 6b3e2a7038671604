"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

from reeltally.llm.storage import send_package


@pytest.fixture(scope="session", autouse=True)
def package(spark):
    send_package(spark)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table, with further columns whose names operators use themselves."""

    def make(texts, langs=None):
        langs = langs or ["en"] * len(texts)
        rows = [(i, t, lang, "web", "x", 7) for i, (t, lang) in enumerate(zip(texts, langs))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string, n_words long")

    return make


# Texts made up for the tests: null, empty, blank, repeated, long and unusual ones.
ODD_TEXTS = [
    None, "", " \n\t", "one", "One", "a b c", "x " * 30_000, "naïve café ΑΣ İstanbul 😀", "it's we'll <|endoftext|> end",
    "tab\x0bform\x0cfeed\r\nline", "é é", "word" * 500, "no break line", "a b c", "1234 56.78 !!! ??", "\x00 nul",
]
