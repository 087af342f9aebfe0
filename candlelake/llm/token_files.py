"""Token ids of a corpus in compact binary files, in document order.

Ids are packed with Simple-8b: each 64-bit word starts with a four-bit selector
that tells how many ids of how many bits follow. A file is a row of blocks of whole
documents, and ends with the blocks' offsets. A block is coded and decoded with
array operations, one per selector.

    block   documents, ids, words (int64 each), keys (int64), null keys (uint8),
            ids per document (int64), packed words (uint64)
    end     offset of each block (int64), number of blocks (int64), ``IDS8``
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlelake.llm.inputs import corpus_table, file_system, stored
from candlelake.llm.vocabulary import WordTable, id_bytes, tokenizer_file
from candlelake.session import run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MAGIC = b"IDS8"

# Ids per word, by selector; each gets an equal part of 60 bits. The selector
# after the last marks an escape: the next word is one id of up to 64 bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = len(COUNTS)
LIMITS = np.array([1 << (60 // count) for count in COUNTS], np.uint64)

# How a tokenizer must treat a text so that its words can be cut into lower-case parts.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}

# Texts of only these Latin and Cyrillic letters, digits, marks and spaces are cut. None of
# the characters combines with a neighbour, and each has one lower-case form wherever it stands.
PLAIN = re.compile("[\t\n\r -~\xa0¡-©«-±´-¸»¿-įı-ſЀ-ҁ‐-‧‰-⁞]*")
LETTERS = "a-zµß-öø-ſЀ-ҁ"
PART = re.compile(rf"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\t\n\r \xa00-9{LETTERS}]+")

# Distinct parts that one Python worker remembers at a time.
REMEMBERED_PARTS = 350_000

BLOCK_IDS = 1 << 17
FILE_BYTES = 64 << 20

MANIFEST = "path string, part long, number long, documents long, ids long"


def pack(ids: np.ndarray) -> np.ndarray:
    """The words of a list of uint64 ids: each takes as many ids as fit."""
    size = len(ids)
    best = np.full(size, ESCAPE, np.int8)
    needed = np.searchsorted(LIMITS, ids, "right").astype(np.int8)     # the first selector whose part holds an id
    most, reach = needed, 1
    for selector in range(ESCAPE - 1, -1, -1):
        if COUNTS[selector] > size:
            break
        while reach < COUNTS[selector]:     # ``most`` is the greatest need of ``reach`` ids in a row
            most, reach = np.maximum(most[:-1], needed[reach:]), reach + 1
        fits = np.flatnonzero(most <= selector)
        if not len(fits):
            break
        best[fits] = selector
    steps = np.array([*COUNTS, 1])[best].tolist()
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    places = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == ESCAPE)[:-1]]) if size else starts
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    for selector in np.unique(chosen):
        rows = chosen == selector
        first, packed = starts[rows], np.uint64(selector) << np.uint64(60)
        if selector == ESCAPE:
            words[places[rows] + 1] = ids[first]
        else:
            for slot in range(COUNTS[selector]):
                packed = packed | ids[first + slot] << np.uint64(slot * (60 // COUNTS[selector]))
        words[places[rows]] = packed
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of packed words."""
    selectors = (words >> np.uint64(60)).astype(np.intp)
    places = np.arange(len(words))
    if (selectors >= ESCAPE).any():     # only then can a word be a raw id
        heads, at = [], 0
        kinds = selectors.tolist()
        while at < len(kinds):
            heads.append(at)
            at += 2 if kinds[at] == ESCAPE else 1
        places = np.array(heads, np.int64)
        selectors = selectors[places]
    ends = np.cumsum(np.array([*COUNTS, 1])[selectors])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        rows = selectors == selector
        if selector == ESCAPE:
            ids[starts[rows]] = words[places[rows] + 1]
            continue
        width = 60 // COUNTS[selector]
        first, packed = starts[rows], words[places[rows]]
        for slot in range(COUNTS[selector]):
            ids[first + slot] = (packed >> np.uint64(slot * width)) & np.uint64((1 << width) - 1)
    return ids


def _block(keys: list[int | None], coded: list[bytes]) -> bytes:
    lengths = np.array([len(ids) // 4 for ids in coded], np.int64)
    words = pack(np.frombuffer(b"".join(coded), "<u4").astype(np.uint64))
    return b"".join([np.array([len(keys), lengths.sum(), len(words)], "<i8").tobytes(),
                     np.array([k or 0 for k in keys], "<i8").tobytes(), np.array([k is None for k in keys], "u1").tobytes(),
                     lengths.astype("<i8").tobytes(), words.astype("<u8").tobytes()])


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return dict(zip([*printed, *sorted(set(range(256)).difference(printed))], [*printed, *range(256, 512)]))


class PartTable(dict):
    """Ids of the lower-case parts that a tokenizer finds in texts, each coded once.

    Parts repeat far more often than words with their capitals and punctuation, and go
    straight to the tokenizer's model. Words that are not plain stay whole, for the tokenizer,
    after a space that it drops.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, byte_letters()
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED_PARTS:
            self.clear()
        if part[0] == " ":
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        else:
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(spelled)]
        self[part] = coded = array("I", ids).tobytes()
        return coded

    def plain(self, text: str) -> bool:
        return PLAIN.fullmatch(text) is not None and not any(token in text for token in self.added)

    def parts(self, text: str) -> list[str]:
        if self.plain(text):
            return PART.findall(text.lower())
        return [part for word in words(text) for part in (PART.findall(word.lower()) if self.plain(word) else [" " + word])]

    def code(self, texts: list[str]) -> list[bytes]:
        return [b"".join(map(self.__getitem__, self.parts(text))) for text in texts]


def words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def word_table(path: str) -> WordTable | PartTable:
    """Ids of a tokenizer that drops white space, so words are coded one by one, or
    part by part where its settings are those that ``PART`` follows. A Python worker
    keeps the table for its next tasks, until the file changes."""
    return _loaded_table(path, os.stat(path).st_mtime_ns)


@lru_cache(maxsize=1)
def _loaded_table(path: str, changed: int) -> WordTable | PartTable:
    tokenizer = Tokenizer.from_file(path)
    steps = [json.loads(step.__getstate__()) if step else None for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)]
    if steps == [NORMALIZER, SPLITTER]:
        return PartTable(tokenizer)
    return WordTable(words, lambda new: id_bytes(e.ids for e in tokenizer.encode_batch(new, add_special_tokens=False)))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write the ids of all texts, an end id after each, in ascending key order.

    Returns the manifest: one row per file, in order by (part, number). A task that runs
    again writes files of new names, and only those of the finished attempt are
    listed. Null texts count as empty, null keys (bigint) come first, and rows with equal keys all stay.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = word_table(tokenizer), np.array([END_ID], "<u4").tobytes()
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        part = number = 0

        def blocks() -> Iterator[tuple[int, int, bytes]]:
            nonlocal part
            keys: list[int | None] = []
            coded: list[bytes] = []
            size = 0
            for batch in batches:
                for start in range(0, len(batch), 200):
                    rows = batch.slice(start, 200)
                    part = rows["part"][0].as_py()
                    keys += rows["key"].to_pylist()
                    new = [ids + end for ids in table.code([t or "" for t in rows["text"].to_pylist()])]
                    coded += new
                    size += sum(map(len, new)) // 4
                    if size >= BLOCK_IDS:
                        yield len(keys), size, _block(keys, coded)
                        keys, coded, size = [], [], 0
            if keys:
                yield len(keys), size, _block(keys, coded)

        source = blocks()
        block = next(source, None)
        while block:
            path, offsets, at, documents_in, ids_in = f"{uuid.uuid4().hex}.ids", [], 0, 0, 0
            with system.open_output_stream(os.path.join(root, path)) as out:
                while block and at < FILE_BYTES:
                    offsets.append(at)
                    out.write(block[2])
                    at, documents_in, ids_in = at + len(block[2]), documents_in + block[0], ids_in + block[1]
                    block = next(source, None)
                out.write(np.array([*offsets, len(offsets)], "<i8").tobytes() + MAGIC)
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "part": part, "number": number,
                                               "documents": documents_in, "ids": ids_in}])
            number += 1

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = ["key", F.xxhash64("text")]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().cast("long").alias("part"), "key", "text")
    return stored(dealt.mapInArrow(written, MANIFEST), "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(key, start, ids) of every document in the files: ``start`` counts the ids of
    all documents before it, ``ids`` holds little-endian unsigned 32-bit integers."""
    files = manifest.orderBy("part", "number").toPandas()      # one small row per file
    files["before"] = files["ids"].cumsum() - files["ids"]
    spark = manifest.sparkSession

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    size = file.size()
                    if file.read_at(4, size - 4) != MAGIC:
                        raise ValueError(f"{path} is not a complete file of token ids")
                    count = int(np.frombuffer(file.read_at(8, size - 12), "<i8")[0])
                    table = size - 12 - 8 * count
                    offsets = [*np.frombuffer(file.read_at(8 * count, table), "<i8").tolist(), table]
                    for start, end in zip(offsets, offsets[1:]):
                        data = file.read_at(end - start, start)
                        rows, ids, _ = np.frombuffer(data, "<i8", 3).tolist()
                        keys = np.frombuffer(data, "<i8", rows, 24)
                        missing = np.frombuffer(data, "u1", rows, 24 + 8 * rows).astype(bool)
                        lengths = np.frombuffer(data, "<i8", rows, 24 + 9 * rows)
                        flat = unpack(np.frombuffer(data, "<u8", -1, 24 + 17 * rows)).astype("<u4").tobytes()
                        ends = np.cumsum(lengths)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, mask=missing), pa.array(before + ends - lengths),
                             pa.array([flat[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                            ["key", "start", "ids"])
                        before += ids

    listed = spark.createDataFrame(list(zip(files["path"].tolist(), files["before"].tolist())), "path string, before long")
    return listed.repartition(max(1, len(files))).mapInArrow(documents, "key long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from the files."""
    manifest = write_token_files(corpus_table(spark, folder, "documents"), run_dir(spark, "ids"), tokenizer_file(TOKENIZER))
    return read_token_files(manifest).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
