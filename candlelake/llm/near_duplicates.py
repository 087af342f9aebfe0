"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of five-word shingles. Improved consistent weighted
sampling draws samples that two texts share with a probability equal to their
weighted Jaccard similarity. Texts that agree on a whole band of samples meet
in a bucket and are compared with two leaders of it. Members of one class need
no comparison with each other. Those still in different classes meet again by their
rarest shingles, of which similar texts always share one, until no two that could be
similar are left uncompared. So a group of copies costs about its size and not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table, spare_name, stored
from candlelake.llm.shingles import code_lists, coded_texts, shingles

SIMILAR = 0.8

# Two texts of similarity 0.8 share no band once in 1,500 times.
BANDS, ROWS = 24, 6

# Document frequencies are kept in this many counters, which hashes of shingles
# share. The excess by sharing is a fixed part of the corpus at every size.
COUNTERS = 1 << 16

# Shingles in less than this share of all texts weigh alike. Copies make their own
# shingles frequent; a lower share would let the few edits of a large group's
# members outweigh what they have in common.
RARE_SHARE = 0.5

# Counters that order the shingles of texts without a class by frequency. Sharing a
# counter can only cost comparisons, never a link.
ORDER_COUNTERS = 1 << 20


class ShingleWeights:
    """Weight of each shingle of a text: (1 + ln tf) * ln(1 + 1 / share of texts)."""

    def __init__(self, shares: np.ndarray) -> None:
        self.idf = np.log1p(1 / np.clip(shares, RARE_SHARE, 1.0))

    def weigh(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles in ascending order, and their weights."""
        found, times = np.unique(shingles(codes), return_counts=True)
        return found, (1 + np.log(times)) * self.idf[(found % np.uint64(COUNTERS)).astype(np.intp)]

    def similarity(self, one: np.ndarray, other: np.ndarray) -> float:
        """Weighted Jaccard similarity of two texts given by their word codes."""
        (a, weight_a), (b, weight_b) = self.weigh(one), self.weigh(other)
        _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        shared = np.minimum(weight_a[in_a], weight_b[in_b]).sum()
        return float(shared / max(weight_a.sum() + weight_b.sum() - shared, 1e-12))


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers r, ln c and beta of the sampling, by shingle slot and sample."""
    rng = np.random.default_rng(11)
    shape = (1 << 13, BANDS * ROWS)
    return (rng.gamma(2, 1, shape).astype("f4"), np.log(rng.gamma(2, 1, shape)).astype("f4"),
            rng.random(shape, "f4"))


USUAL_WEIGHT = float(np.log1p(1 / RARE_SHARE))     # of a rare shingle that a text holds once


@lru_cache(maxsize=1)
def _usual_ranks() -> tuple[np.ndarray, np.ndarray]:
    """For shingles of the usual weight: the rank of each slot's draw within each
    sample, and the slots in order of their draws."""
    draws = _draws(np.arange(len(_variates()[0])), np.float32(np.log(USUAL_WEIGHT)))[0]
    order = draws.argsort(0, kind="stable")
    return order.argsort(0).astype(np.uint16), order


def _draws(slots: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sampling's ln a and its level for shingles of these slots and log weights."""
    r, log_c, beta = (table[slots] for table in _variates())
    level = np.floor(logs / r + beta)
    return log_c - r * (level - beta + 1), level


def band_keys(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit key per band for a text's shingles and their weights.

    A sample picks the shingle of the least draw. Most shingles have the usual
    weight, for which the draws are ranked beforehand; only the others are drawn here.
    """
    samples = np.arange(BANDS * ROWS)
    least, chosen, levels = np.full(len(samples), np.inf, "f4"), np.zeros(len(samples), np.uint64), np.zeros(len(samples), "f4")
    slots = (found >> np.uint64(40)).astype(np.intp) % len(_variates()[0])
    usual = np.abs(weights - USUAL_WEIGHT) < 1e-6
    if usual.any():
        ranks, order = _usual_ranks()
        held = np.zeros(len(ranks), np.uint64)
        held[slots[usual][::-1]] = found[usual][::-1]
        best = order[np.minimum.reduce(ranks[slots[usual]], 0), samples]
        r, log_c, beta = (table[best, samples] for table in _variates())
        levels = np.floor(np.float32(np.log(USUAL_WEIGHT)) / r + beta)
        least, chosen = log_c - r * (levels - beta + 1), held[best]
    others = np.flatnonzero(~usual)
    for start in range(0, len(others), 4096):
        part = others[start:start + 4096]
        draws, level = _draws(slots[part], np.log(weights[part]).astype("f4")[:, None])
        best = draws.argmin(0)
        lower = draws[best, samples] < least
        least = np.where(lower, draws[best, samples], least)
        chosen = np.where(lower, found[part[best]], chosen)
        levels = np.where(lower, level[best, samples], levels)
    codes = (chosen + levels.astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in codes.T:
        keys = (keys ^ row) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def shingle_counts(coded: DataFrame, counters: int) -> tuple[np.ndarray, int]:
    """How many of the coded texts hold a shingle of each counter, and how many have words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(counters, np.int64), 0
        for batch in batches:
            for codes in code_lists(batch.column(0)):
                counts[np.unique((shingles(codes) % np.uint64(counters)).astype(np.intp))] += 1
                texts += len(codes) > 0
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], texts))], ["slot", "n"])

    rows = (coded.select("codes").mapInArrow(counted, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(counters + 1, np.int64)     # the last one, slot -1, counts texts
    totals[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return totals[:-1], int(totals[-1])


def shingle_weights(coded: DataFrame) -> ShingleWeights:
    """Weights from the document frequencies over all coded texts."""
    counts, texts = shingle_counts(coded, COUNTERS)
    return ShingleWeights(counts / max(texts, 1))


def _bands(codes: Column, weights: ShingleWeights) -> Column:
    @F.arrow_udf("array<bigint>")
    def drawn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([band_keys(*weights.weigh(c)) if len(c) else None for c in code_lists(batch)], pa.list_(pa.int64()))
    return drawn(codes)


def rare_shingles(found: np.ndarray, weights: np.ndarray, counts: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles that make up just over 1 - ``similar`` of a text's weight, without
    those of no other text, and for each the greatest weight of a partner.

    The rarest shingle that two similar texts share is among these of both, as one that
    shares none of them shares less than ``similar`` of the weight. All rarer ones are then not
    shared. What is left must be ``similar`` of the union, so it bounds the partner's weight.
    """
    seen = counts[(found % np.uint64(len(counts))).astype(np.intp)]
    order = np.lexsort((found, seen))
    total = weights[order].cumsum()
    first = order[:np.searchsorted(total, (1 - similar + 1e-9) * total[-1], "right") + 1]
    left = total[-1] - total[:len(first)] + weights[first]
    most = left * (1 + 1 / similar) - total[-1] * (1 - 1e-9)
    held = seen[first] > 1
    return found[first[held]], most[held]


def _rare_buckets(texts: DataFrame, weights: ShingleWeights, similar: float) -> DataFrame:
    """Buckets (band, content, total, most) in which any two similar texts meet, one for each rare
    shingle. Two members can be similar only if the ``total`` weight of each is at most the other's ``most``."""
    counts = np.minimum(shingle_counts(texts, ORDER_COUNTERS)[0], 2 ** 32 - 1).astype(np.uint32)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weighed = [weights.weigh(codes) for codes in code_lists(batch.column(1))]
            bands, most = zip(*(rare_shingles(*w, counts, similar) for w in weighed))
            text = np.repeat(np.arange(len(weighed)), [len(b) for b in bands])
            total = np.array([w.sum() for _, w in weighed])[text]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(bands).view(np.int64)), batch.column(0).take(pa.array(text)),
                                              pa.array(total), pa.array(np.concatenate(most))], ["band", "content", "total", "most"])

    rare = stored(texts.select("content", "codes").mapInArrow(placed, "band long, content binary, total double, most double"), "rare")
    least = rare.groupBy("band").agg(F.count("*").alias("members"), F.min("total").alias("least")).where("members > 1")
    return stored(rare.join(least, "band").where("least <= most").drop("members", "least"), "members")


def _compared(pairs: DataFrame, texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """The pairs (a, b) with their similarity, stored."""
    @F.arrow_udf("double")
    def similarity(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([weights.similarity(a, b) for a, b in zip(code_lists(one), code_lists(other))], pa.float64())

    both = (pairs.join(texts.select(F.col("content").alias("a"), F.col("codes").alias("codes_a")), "a")
            .join(texts.select(F.col("content").alias("b"), F.col("codes").alias("codes_b")), "b"))
    return stored(both.select("a", "b", similarity("codes_a", "codes_b").alias("similarity")), "compared")


def _merged(named: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (content, root) after joining those that the links (a, b) connect, stored."""
    ends = (links.join(named.select(F.col("content").alias("a"), F.col("root").alias("root_a")), "a")
            .join(named.select(F.col("content").alias("b"), F.col("root").alias("root_b")), "b"))
    roots = connected(ends.where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return stored(named.withColumnRenamed("root", "node").join(roots, "node", "left")
                  .select("content", F.coalesce("root", "node").alias("root")), "classes")


def linked_classes(members: DataFrame, texts: DataFrame, weights: ShingleWeights, similar: float = SIMILAR) -> DataFrame:
    """(content, root) for every member (band, content) of the buckets: the least text
    of its class. Two members of a bucket that are similar are always in one class.

    Each round names leaders, compares them with the members of their bucket that are
    in other classes, and joins classes by the links found. The first leader is any
    member, the second the one closest to it, which lies nearer to the middle of a group
    of copies. Texts of buckets that still hold several classes then move to the buckets
    of their rare shingles. There ever more members lead, linked or not, until those of a
    bucket that have not led are all in one class: every pair of a bucket has then been
    compared or is in one class. The largest class of a bucket can wait for the others to lead.
    """
    named = stored(members.select("content", F.col("content").alias("root")).distinct(), "classes")
    compared: list[DataFrame] = []
    led: DataFrame | None = None
    turn = 0
    while True:
        placed = members.join(named, "content")
        if turn == 0:
            leaders = members.groupBy("band").agg(F.min("content").alias("leader"))
        elif turn == 1:
            met = members.join(led, "band").where("content != leader").select(
                "band", "content", F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b"))
            leaders = met.join(compared[0], ["a", "b"]).groupBy("band").agg(F.max_by("content", "similarity").alias("leader"))
        else:
            waiting = placed.join(led.withColumnRenamed("leader", "content"), ["band", "content"], "left_anti")
            if turn == 2:
                several = waiting.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
                unsettled = waiting.join(several, "band", "left_semi").select("content").distinct()
                members = _rare_buckets(stored(texts.join(unsettled, "content", "left_semi"), "unsettled"), weights, similar)
                placed = waiting = members.join(named, "content")
                led = None
            largest = (waiting.groupBy("band", "root").count()
                       .groupBy("band").agg(F.max(F.struct("count", "root")).alias("most"), F.count("*").alias("classes"))
                       .where("classes > 1").select("band", F.col("most.root").alias("largest")))
            slot = F.pmod(F.xxhash64("content", F.lit(turn)), F.lit(8 ** (turn - 2)))
            leaders = (waiting.join(largest, "band").where("root != largest")
                       .groupBy("band", slot.alias("slot")).agg(F.min("content").alias("leader")).drop("slot"))
        leaders = stored(leaders, "leaders")
        if turn > 1 and leaders.isEmpty():
            return named
        leading = leaders.join(named.select(F.col("content").alias("leader"), F.col("root").alias("leader_root")), "leader")
        fitting = "root != leader_root"
        if turn > 1:
            leading = leading.join(members.select("band", F.col("content").alias("leader"), F.col("total").alias("leader_total"),
                                                  F.col("most").alias("leader_most")), ["band", "leader"])
            fitting += " AND total <= leader_most AND leader_total <= most"
        pairs = (placed.join(leading, "band").where(fitting)
                 .select(F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b")).distinct())
        if compared:
            pairs = pairs.join(reduce(DataFrame.unionAll, compared), ["a", "b"], "left_anti")
        found = _compared(pairs, texts, weights)
        named = _merged(named, found.where(F.col("similarity") >= similar))
        compared.append(found)
        led = leaders if led is None else led.unionAll(leaders)
        turn += 1


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the least node it is connected to.

    Each round points all larger neighbours of a node, then all smaller ones,
    to the least neighbour, until every node points to its root.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.where("node != root").distinct(), "links")


def classes(documents: DataFrame, text: str = "text", key: str = "doc_id", similar: float = SIMILAR) -> DataFrame:
    """(key, content, class_id) for every row: texts of one class are linked by near copies.

    ``class_id`` is the least key of the class. Copies with the same words are
    one text from the start. Texts without words, nulls included, are copies of
    nothing: their class is their own key and their content null. Repeated rows
    are kept; a null key is never a class's least key unless all are null.
    """
    coded = stored(coded_texts(documents.select(F.col(key).alias("key"), F.col(text).alias("text"))), "coded")
    weights = shingle_weights(coded)
    signed = stored(coded.where("content is not null").select("content", _bands(F.col("codes"), weights).alias("bands"))
                    .dropDuplicates(["content"]).select("content", F.explode("bands").alias("band")), "bands")
    shared = signed.groupBy("band").count().where("count > 1").select("band")
    members = stored(signed.join(shared, "band"), "members")
    partners = stored(coded.join(members.select("content").distinct(), "content", "left_semi").select("content", "codes")
                      .dropDuplicates(["content"]), "partners")
    roots = linked_classes(members, partners, weights, similar)
    signed = coded.select("key", "content")
    least = signed.where("content is not null").groupBy("content").agg(F.min("key").alias("key"))
    rooted = least.join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    named = rooted.groupBy("root").agg(F.min("key").alias("class_id"))
    by_text = rooted.join(named, "root").select("content", "class_id")
    return (signed.where("content is not null").select("key", "content").join(by_text, "content")
            .select(F.col("key").alias(key), "content", "class_id")
            .unionAll(signed.where("content is null").select("key", "content", F.col("key").alias("class_id"))))


def distinct_documents(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each class, that with the least key, with all its columns.

    Documents without words stay. Rows equal in key and text are one document.
    """
    row = spare_name(documents, "row")
    marked = documents.withColumn(row, F.struct(documents[key].alias("key"), F.xxhash64(documents[text]).alias("text")))
    others = classes(marked, text, row).where(F.col("class_id") != F.col(row)).select(row)
    return marked.join(others, row, "left_anti").dropDuplicates([row]).drop(row)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return classes(corpus_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id")
