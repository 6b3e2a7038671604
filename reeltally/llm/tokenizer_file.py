"""Tokenizer files of the ``tokenizers`` library, read once and sent to the tasks.

The driver reads the file, and tasks get its text, so executors need no copy
of the file. Loaded tokenizers stay in a worker for later tasks.
"""

from __future__ import annotations

import os
from functools import lru_cache

from reeltally.llm.words import WordIds


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def load(json_text: str):
    """The library's tokenizer with truncation and padding off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(json_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def library_word_ids(json_text: str) -> WordIds:
    """Ids by the library for tokenizers whose tokens never span white space."""
    tokenizer = load(json_text)
    if len(tokenizer.encode("a b", add_special_tokens=False).ids) != 2 or tokenizer.encode(" \n", add_special_tokens=False).ids:
        raise ValueError("this tokenizer keeps white space, so texts can't be encoded word by word")
    return WordIds(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
