"""Word shingles: hashes of every run of five consecutive words of a text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

SHINGLE_WORDS = 5
WORD = re.compile(r"\w+")

# Distinct words that one Python worker remembers at a time.
REMEMBERED_WORDS = 500_000

# Texts coded at a time, so that a batch of long texts stays small.
TEXTS_AT_ONCE = 500

_ODD = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """64-bit hashes of the words in runs of text without white space, as bytes;
    frequent runs are looked up."""

    def __missing__(self, run: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[run] = codes = b"".join(xxhash.xxh3_64_intdigest(word).to_bytes(8, "little") for word in WORD.findall(run.lower()))
        return codes

    def of(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").split())), "<u8")


def coded_texts(rows: DataFrame) -> DataFrame:
    """Rows (key, text) as (key, content, codes), read once for all later steps.

    ``codes`` holds a 32-bit hash of each lower-case word. ``content`` is a digest of
    the words: equal for copies that differ only in case, punctuation and white
    space, and null for texts without words.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCodes()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [words.of(t) for t in part.column(1).to_pylist()]
                contents = pa.array([hashlib.md5(c.tobytes()).digest() if len(c) else None for c in found], pa.binary())
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                codes = pa.array(np.concatenate(found).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), contents, pa.ListArray.from_arrays(offsets, codes)],
                                                 ["key", "content", "codes"])

    key = rows.schema[0].dataType
    kinds = StructType([StructField("key", key), StructField("content", BinaryType()), StructField("codes", ArrayType(IntegerType()))])
    return rows.mapInArrow(coded, kinds)


def code_lists(codes: pa.ListArray) -> list[np.ndarray]:
    """The word codes of each row of a batch, null rows as empty ones."""
    flat = codes.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)
    ends = np.cumsum(codes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.split(flat, ends[:-1]) if len(ends) else []


def scrambled(codes: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit codes over all of their bits."""
    codes = (codes ^ (codes >> np.uint64(31))) * _ODD
    return codes ^ (codes >> np.uint64(29))


def shingles(codes: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every window of ``length`` words, in order. A shorter text that
    has words is one window."""
    count = max(len(codes) - length + 1, min(len(codes), 1))
    total = np.zeros(count, np.uint64)
    for at in range(min(length, len(codes))):
        total = total * _ODD + codes[at:at + count]
    return scrambled(total)
