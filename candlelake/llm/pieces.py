"""SentencePiece encoding and decoding through a table of distinct words.

The library marks every space, and the start of each text, and segments the
marked text. Where the model's pieces hold markers only at their start, no
piece reaches from one marked word into the next. Each distinct marked word is
then segmented once, and the ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table
from candlelake.llm.vocabulary import WordTable, id_bytes, tokenizer_file

MODEL = "piece_bpe_32k.model"
MARK = "▁"

# One space and what it marks: further spaces, then a word, if any.
MARKED_WORD = re.compile(f"[ {MARK}]([ {MARK}]*[^ {MARK}]+|[ {MARK}]*)")

# Texts coded at a time, so that a batch of long texts stays small.
TEXTS_AT_ONCE = 500


def piece_table(model: sentencepiece.SentencePieceProcessor) -> WordTable:
    """The table of a model, whose words stand without their first marker."""
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.vocab_size())):
        raise ValueError("pieces of this model reach over spaces, so its words can't be segmented one by one")
    lone = model.encode(MARK + "a")[:-1] or [model.piece_to_id(MARK)]

    def encode(words: list[str]) -> list[bytes]:
        # The library puts the missing marker before each word, but not before nothing.
        return id_bytes(ids if word else lone for word, ids in zip(words, model.encode(words, num_threads=1)))

    return WordTable(marked_words, encode)


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker."""
    if not text:
        return []
    if MARK in text or "  " in text or " " in (text[0], text[-1]):
        return MARKED_WORD.findall(" " + text)
    return text.split(" ")   # the same for single spaces, and faster


def encode_pieces(text: Column, model_file: str) -> Column:
    """Ids of the whole text and the end id, as array<int>. Null is coded as
    the empty text, which has the end id alone."""
    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        table, end = piece_table(model), np.array([model.eos_id()], "<u4").tobytes()
        for batch in batches:
            parts = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.slice(start, TEXTS_AT_ONCE).to_pylist()]
                parts.append(id_lists([ids + end for ids in table.code(texts)]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encoded(text)


def id_lists(coded: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in coded)]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), "<i4")))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each id list, as the library's ``decode`` gives it; null for null."""
    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            flat, ends = batch.flatten().to_numpy(), np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            rows = zip([0, *ends], ends, batch.is_valid().to_pylist())
            yield pa.array([model.decode(flat[a:b].tolist()) if valid else None for a, b, valid in rows], pa.string())

    return decoded(ids)


def encode_documents(documents: DataFrame, text: str = "text", model_file: str | None = None) -> DataFrame:
    """The documents with ``ids``; an input column of this name is replaced."""
    return documents.withColumn("ids", encode_pieces(documents[text], model_file or tokenizer_file(MODEL)))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's ids and of the text decoded from them."""
    coded = encode_documents(corpus_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    decoded = decode_pieces(coded["ids"], tokenizer_file(MODEL))
    return coded.withColumn("decoded", decoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
