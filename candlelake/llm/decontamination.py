"""Documents that leak benchmark items, found by greedy string tiling.

Shared five-word seeds bring documents and items together. Tiling then marks
the longest passages that both hold, longest first and never overlapping, so an
item is recognised even if its passages stand in another order. A document
leaks an item if the tiles cover enough of the item's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import as_one_column, corpus_table, stored
from candlelake.llm.shingles import SHINGLE_WORDS, WordCodes, code_lists, shingles

COVERED = 0.8

# Bits of the table that tells which seeds occur in no item. Its size is fixed;
# seeds that share a bit only cost a comparison.
SEED_BITS = 1 << 24

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _window_hashes(codes: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of all windows of unmarked words."""
    if len(codes) < length:
        return np.empty(0, np.intp), np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers, dtype=np.uint64)])
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    # Windows at different places compare after both are raised to the same power.
    return starts, (sums[starts + length] - sums[starts]) * powers[::-1][starts]


def _matches(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Places where unmarked passages of this length are equal, word for word."""
    shift = np.uint64(pow(int(_BASE), abs(len(text) - len(item)), 1 << 64))
    starts, hashes = _window_hashes(item, free_item, length)
    places, there = _window_hashes(text, free_text, length)
    if len(text) > len(item):
        hashes = hashes * shift
    else:
        there = there * shift
    hit = np.flatnonzero(np.isin(there, hashes))
    at: dict[int, list[int]] = {}
    for place, value in zip(places[hit].tolist(), there[hit].tolist()):
        at.setdefault(value, []).append(place)
    for start, value in zip(starts.tolist(), hashes.tolist()):
        for place in at.get(value, ()):
            if np.array_equal(item[start:start + length], text[place:place + length]):
                yield start, place


def tiles(item: np.ndarray, text: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling of two lists of word codes: (start in item, start in text, words)."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    found: list[tuple[int, int, int]] = []
    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most     # a match of some length holds matches of all shorter ones
        while low < high:
            middle = (low + high + 1) // 2
            if next(_matches(item, text, free_item, free_text, middle), None):
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        for start, place in list(_matches(item, text, free_item, free_text, low)):
            if free_item[start:start + low].all() and free_text[place:place + low].all():
                free_item[start:start + low] = free_text[place:place + low] = False
                found.append((start, place, low))
        most = low - 1
    return found


def _seeds(codes: np.ndarray) -> np.ndarray:
    return shingles(codes) if len(codes) >= SHINGLE_WORDS else np.empty(0, np.uint64)


# A task has a Python process, with its own table of words, for every function in a row. So each
# function below takes texts, not the codes of another one. Those whose results are filtered count
# as nondeterministic, as Spark would otherwise call them once for the filter and once more for the result.


def _known_seeds(text: Column, bits: np.ndarray) -> Column:
    """The distinct seeds of each text that the table ``bits`` knows."""
    @F.arrow_udf("array<bigint>")
    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordCodes()
        for batch in batches:
            rows = []
            for seeds in (_seeds(words.of(t)) for t in batch.to_pylist()):
                slot = (seeds % np.uint64(SEED_BITS)).astype(np.intp)
                rows.append(np.unique(seeds[(bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1]).view(np.int64))
            yield pa.array(rows, pa.list_(pa.int64()))
    return known.asNondeterministic()(text)


def _coded_items(text: Column) -> Column:
    """The word codes of each item and its seeds in order."""
    @F.arrow_udf("struct<codes: array<bigint>, seeds: array<bigint>>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordCodes()
        for batch in batches:
            codes = [words.of(t) for t in batch.to_pylist()]
            lists = [pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64())) for rows in (codes, map(_seeds, codes))]
            yield pa.StructArray.from_arrays(lists, ["codes", "seeds"])
    return coded(text)


def _tiled(item: Column, text: Column) -> Column:
    """The tiles of each item, given by its word codes, and text."""
    @F.arrow_udf("array<struct<item_start: int, text_start: int, words: int>>")
    def tiled(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_start", pa.int32()), ("text_start", pa.int32()), ("words", pa.int32())]))
        words = WordCodes()
        for items, texts in batches:
            yield pa.array([[dict(zip(("item_start", "text_start", "words"), t)) for t in tiles(codes, words.of(whole))]
                            for codes, whole in zip(code_lists(items), texts.to_pylist())], kind)
    return tiled.asNondeterministic()(item, text)


def _searched(documents: DataFrame, benchmark: DataFrame, text: str, item_text: str) -> tuple[DataFrame, DataFrame]:
    """Documents with ``seeds``, those they may share with an item; and the
    stored items (item, codes, seeds)."""
    items = stored(benchmark.select(F.struct(*[benchmark[f"`{c}`"] for c in benchmark.columns]).alias("item"), _coded_items(benchmark[item_text]).alias("coded"))
                   .select("item", "coded.codes", "coded.seeds", F.monotonically_increasing_id().alias("number")), "items")
    used = items.select(F.explode("seeds").alias("seed")).select(F.pmod("seed", F.lit(SEED_BITS)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    flags = np.zeros(SEED_BITS, bool)
    flags[used.to_numpy(np.intp)] = True
    return documents.withColumn("seeds", _known_seeds(documents[text], np.packbits(flags))), items


def _leaks(suspects: DataFrame, items: DataFrame, text: str, covered: float) -> DataFrame:
    """(row, item, coverage, tiles) for the stored suspects and the items they leak."""
    seeds = items.select("number", F.size("codes").alias("words"), F.explode("seeds").alias("seed"))
    # No tile lies outside the seeds, so items with too few of them are settled here.
    pairs = (suspects.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("row", "number")
             .agg(F.count("*").alias("shared"), F.first("words").alias("words"))
             .where(F.col("shared") * SHINGLE_WORDS >= F.lit(covered) * F.col("words")).select("row", "number"))
    both = (pairs.join(suspects.select("row", F.col(text).alias("whole")), "row")
            .join(items.select("number", "item", "codes"), "number"))
    share = F.aggregate("tiles", F.lit(0), lambda total, tile: total + tile["words"]) / F.size("codes")
    return (both.withColumn("tiles", _tiled(F.col("codes"), F.col("whole"))).withColumn("coverage", share)
            .where(F.col("coverage") >= covered).select("row", "item", "coverage", "tiles"))


def leaked_items(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                 key: str = "doc_id", covered: float = COVERED) -> DataFrame:
    """(key, item, coverage, tiles) for each document and benchmark item that it leaks.

    ``item`` is the item's whole row. Items and texts of fewer than five words,
    null ones included, match nothing. Repeated documents and items each give their own rows.
    """
    searched, items = _searched(documents.select(key, text), benchmark, text, item_text)
    suspects = stored(searched.where(F.size("seeds") > 0).withColumn("row", F.monotonically_increasing_id()), "suspects")
    return suspects.select("row", key).join(_leaks(suspects, items, text, covered), "row").drop("row")


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                  covered: float = COVERED) -> DataFrame:
    """The documents that leak no item. Only documents that share a seed with one are shuffled."""
    text = f"document.{text}"
    searched, items = _searched(as_one_column(documents, "document"), benchmark, text, item_text)
    suspects = stored(searched.where(F.size("seeds") > 0).withColumn("row", F.monotonically_increasing_id()), "suspects")
    cleared = suspects.join(_leaks(suspects, items, text, covered), "row", "left_anti").select("document")
    return searched.where(F.size("seeds") == 0).select("document").unionAll(cleared).select("document.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that leaks a benchmark item, with the item and how much of it is covered."""
    documents, benchmark = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark")
    return leaked_items(documents, benchmark).select("doc_id", F.col("item.item_id").alias("item_id"), "coverage", "tiles")
