"""Lines that many documents share, such as menus, notices and licences, kept in one document only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table, stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Shorter lines, such as headings and list marks, say little about copying.
LEAST_CHARS = 10


def line_key(line: Column) -> Column:
    """128-bit hash of a line without outer white space and the case of A-Z; null for short lines."""
    key = F.translate(F.trim(line, F.lit(BLANKS)), UPPER, LOWER)
    return F.when(F.length(key) >= LEAST_CHARS, F.unhex(F.md5(key)))


def _remaining(texts: Column, dropped: Column) -> Column:
    """Texts without the lines at the dropped positions."""
    @F.arrow_udf("string")
    def joined(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, positions in batches:
            kept = []
            for text, gone in zip(batch, positions):
                text = text.as_py()
                if gone.is_valid:
                    gone = set(gone.as_py())
                    text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
                kept.append(text)
            yield pa.array(kept, pa.string())
    return joined(texts, dropped)


def without_repeated_lines(documents: DataFrame, min_documents: int = 2) -> DataFrame:
    """Documents (doc_id, text) with each repeated line left in its first document only.

    A line is repeated if at least ``min_documents`` documents hold it, ignoring outer
    white space and the case of A-Z. It stays, as often as it occurs, in the document
    with the smallest doc_id, and goes from all others. Returns doc_id, text, n_lines (before)
    and n_dropped. A null text counts as empty, which is one line. Rows that share a
    doc_id count as one document, and rows without one as another, which comes last. Other
    columns are not read.
    """
    # The hash tells rows apart that share a doc_id.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    lines = texts.select("doc_id", "hash", F.posexplode(F.transform(F.split("text", "\n", -1), line_key)).alias("position", "line"))
    lines = stored(lines.where("line IS NOT NULL"), "lines")
    repeated = lines.select("line", "doc_id").distinct().groupBy("line").agg(
        F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))
    # Both sides of the join are plain scans, so that a line held by very many documents is split over tasks.
    repeated = stored(repeated.where(F.col("documents") >= min_documents).select("line", "first"), "repeated")
    dropped = lines.join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("first"))) \
        .select(F.col("doc_id").alias("id"), "hash", "position").distinct() \
        .groupBy("id", "hash").agg(F.collect_list("position").alias("dropped"))
    found = texts.join(dropped, texts["doc_id"].eqNullSafe(dropped["id"]) & (texts["hash"] == dropped["hash"]), "left")
    return found.select("doc_id", _remaining(F.col("text"), F.col("dropped")).alias("text"),
                        (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of every document and a digest of what remains of its text."""
    kept = without_repeated_lines(corpus_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
