"""Tokenizer files, and text coding through a table of distinct words.

Most words of a corpus are repeats, and tokenizers whose tokens never reach
over a space treat a word alike wherever it stands. Coding each distinct word
once gives the same ids at a fraction of the time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np

# Distinct words that one Python worker remembers at a time.
REMEMBERED_WORDS = 200_000

# New words given to the tokenizer at a time; its results take far more room than the ids.
WORDS_AT_ONCE = 4_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def id_bytes(lists: Iterable[list[int]]) -> list[bytes]:
    """Each list of ids as bytes of little-endian 32-bit integers."""
    return [np.array(ids, "<u4").tobytes() for ids in lists]


class WordTable:
    """Ids of distinct words, as ``id_bytes``."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]]) -> None:
        self.split, self.encode, self.ids = split, encode, {}

    def code(self, texts: list[str]) -> list[bytes]:
        """Ids of each text: its words are looked up and joined by position."""
        split = [self.split(text) for text in texts]
        new = list(set().union(*split).difference(self.ids))
        if len(self.ids) + len(new) > REMEMBERED_WORDS:
            self.ids.clear()
            new = list(set().union(*split))
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start:start + WORDS_AT_ONCE]
            self.ids.update(zip(part, self.encode(part)))
        known = self.ids.__getitem__
        return [b"".join(map(known, words)) for words in split]
