"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Each half of the vectors has its own small codebook; a pair of codes is a cell. A
search visits cells by the sum of their half-score bounds (centroid score plus the
radius around it), and ends once no unvisited cell can hold a better row for any of
its score windows. Results are therefore exact. The rows lie in blocks by the hash of
their id, and every anchor searches every block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.inputs import stored

SCALE = 256
HALF_CODES = 16

# Rows that the codebooks are fitted on. All rows are indexed, with exact radii.
CODEBOOK_ROWS = 10_000

# Rows scored together, from as many cells as it takes.
ROWS_AT_ONCE = 1024

# Each search of a block has a fixed cost, so that small blocks don't pay.
LEAST_BLOCK_ROWS = 16_384

_LOWEST, _HIGHEST = -(2 ** 63), 2 ** 63 - 1


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, label, embedding) as (vec_id, label, vector) with components floor(scale * x).

    Rows with a null id, label, vector or component take no part, nor do those with a
    component that is not finite or leaves 32 bits. Of rows that share an id, the one
    with the smallest label, then vector, counts. Shorter vectors are filled up with zeros.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < 2 ** 31)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label"), vector.alias("vector"))).alias("row")).select("vec_id", "row.label", "row.vector")


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def codebook(points: np.ndarray, codes: int = HALF_CODES, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means, starting from the first points."""
    centroids = points[:codes]
    for _ in range(rounds):
        code = nearest(points, centroids)
        centroids = np.stack([points[code == c].mean(axis=0) if (code == c).any() else centroids[c]
                              for c in range(len(centroids))])
    return centroids


class CellIndex:
    """The rows of one block by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.ids, self.labels = ids, labels
        # Products of such components are exact in floating point, where they are much faster.
        exact = np.abs(vectors).max(initial=0) ** 2 * max(vectors.shape[1], 1) < 2 ** 52
        self.vectors = vectors.astype(np.float64) if exact else vectors
        self.half = codebooks[0].shape[1]
        self.sides = []
        codes = []
        for points, centroids in zip((vectors[:, :self.half], vectors[:, self.half:]), codebooks):
            code = nearest(points, centroids)
            radii = np.full(len(centroids), -np.inf)
            np.maximum.at(radii, code, np.linalg.norm(points - centroids[code], axis=1))
            self.sides.append((centroids, radii))
            codes.append(code)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Each cell's rows with the highest score that they can have, highest first."""
        bounds, codes = [], []
        for part, (centroids, radii) in zip((anchor[:self.half], anchor[self.half:]), self.sides):
            used = np.flatnonzero(radii >= 0)
            # Rounding must not lower a bound below a true score.
            bound = (centroids[used] @ part + np.linalg.norm(part) * radii[used]) * 1.0
            bound += 1e-9 * np.abs(bound) + 1e-3
            by_bound = np.argsort(-bound, kind="stable")
            bounds.append(bound[by_bound].tolist())
            codes.append(used[by_bound].tolist())
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)] if self.ids.size else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            cell = codes[0][i] * len(self.sides[1][0]) + codes[1][j]
            yield -bound, self.order[self.starts[cell]:self.starts[cell + 1]]

    def search(self, anchor_id: int, label, anchor: np.ndarray, windows: list[tuple[int, int]], same_label: bool,
               wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each score window, ids and scores of its ``wanted`` best rows of the same or of other labels."""
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(windows)
        # Lowest score that still matters to a window.
        floors = [low if low <= high else math.inf for low, high in windows]
        kind = np.float64 if np.abs(anchor).max(initial=0) < 2 ** 20 and self.vectors.dtype == np.float64 else np.int64
        vectors = self.vectors if kind == self.vectors.dtype else self.vectors.astype(kind)
        cells = self.cells(anchor)
        certified = not windows
        while not certified:
            part, size = [], 0
            for bound, rows in cells:
                certified = bound < min(floors)
                if certified:
                    break
                part.append(rows)
                size += len(rows)
                if size >= ROWS_AT_ONCE:
                    break
            else:
                certified = True
            if not size:
                continue
            rows = np.concatenate(part)
            rows = rows[((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor_id)]
            scores = (vectors[rows] @ anchor.astype(kind)).astype(np.int64)
            for w, (_, high) in enumerate(windows):
                fits = (scores >= floors[w]) & (scores <= high)
                if fits.any():
                    ids = np.concatenate([best[w][0], self.ids[rows[fits]]])
                    values = np.concatenate([best[w][1], scores[fits]])
                    first = np.lexsort((ids, -values))[:wanted]
                    best[w] = ids[first], values[first]
                    if len(first) == wanted:
                        floors[w] = max(floors[w], int(values[first[-1]]))
        return best


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


class Miner:
    """A table of integer vectors in blocks, searched by anchors of the same table."""

    def __init__(self, vectors: DataFrame):
        size = vectors.agg(F.count("vec_id").alias("rows"), F.max(F.size("vector")).alias("width")).first()
        self.width = max(size["width"] or 0, 2)
        # Beyond the least size, a block has ten times the root of all rows: blocks and the rows of each grow alike.
        self.blocks = max(1, math.ceil(size["rows"] / max(LEAST_BLOCK_ROWS, 10 * math.sqrt(size["rows"]))))
        filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(self.width) - F.size("vector")))
        self.rows = vectors.select("vec_id", "label", filled.alias("vector"),
                                   F.pmod(F.xxhash64("vec_id"), F.lit(self.blocks)).cast("int").alias("block"))
        sample = self.rows.orderBy(F.xxhash64("vec_id", F.lit("codebook")), "vec_id").limit(CODEBOOK_ROWS) \
            .select("vector").toArrow().column(0).combine_chunks()
        points = _matrix(sample) if len(sample) else np.zeros((1, self.width), np.int64)
        self.codebooks = [codebook(half.astype(np.float64)) for half in np.split(points, [self.width // 2], axis=1)]

    def best(self, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        """For anchors (vec_id, label, vector, windows), the ``wanted`` best rows of each score window:
        (anchor_id, at, vec_id, score, rank), where ``at`` is the window's place from 0."""
        codebooks = self.codebooks
        kind = self.rows.schema["label"].dataType

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A block's rows come first, then its anchors, which pass through one batch at a time.
            block, parts, index = None, [], None
            for batch in batches:
                blocks, asks = (batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("block", "asks"))
                cuts = np.flatnonzero(np.diff(blocks * 2 + asks)) + 1
                found = []
                for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                    if start == end:
                        continue
                    run = batch.slice(start, end - start)
                    ids, labels = (run.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                    vectors = _matrix(run.column("vector"))
                    if blocks[start] != block:
                        block, parts, index = blocks[start], [], None
                    if not asks[start]:
                        parts.append((ids, labels, vectors))
                        continue
                    if index is None:
                        index = CellIndex(*(np.concatenate(column) for column in zip(*parts)), codebooks) if parts else None
                        parts = []
                    if index is None:
                        continue
                    for anchor, label, vector, windows in zip(ids, labels, vectors, run.column("windows").to_pylist()):
                        spans = [(w["low"], w["high"]) for w in windows]
                        for at, (near, scores) in enumerate(index.search(anchor, label, vector, spans, same_label, wanted)):
                            found.append((np.full(len(near), anchor), np.full(len(near), at), near, scores))
                if found:
                    columns = [np.concatenate(column).astype(np.int64) for column in zip(*found)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "at", "vec_id", "score"])

        window = "array<struct<low: bigint, high: bigint>>"
        rows = self.rows.select("block", F.lit(False).alias("asks"), "vec_id", F.col("label").cast(kind), "vector",
                                F.lit(None).cast(window).alias("windows"))
        asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1))).alias("block"),
                                F.lit(True).alias("asks"), "vec_id", "label", "vector", F.col("windows").cast(window))
        dealt = rows.unionByName(asking).repartition(self.blocks, "block").sortWithinPartitions("block", "asks")
        found = dealt.mapInArrow(searched, "anchor_id bigint, at bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "at").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = SCALE) -> DataFrame:
    """The first ``negatives`` rows of other labels for each anchor and each of its first ``positives`` rows.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` picks the anchors by them. A
    score is the integer inner product with the anchor; higher scores come first, ties by
    smaller id. A negative scores between ``least_percent`` and ``most_percent`` of the
    positive, so that near copies with a wrong label are left out. Anchors without a
    positive, and positives without such a row, give nothing; nor does an empty table.
    """
    vectors = stored(integer_vectors(rows, scale), "vectors")
    miner = Miner(vectors)
    anchors = miner.rows.where(is_anchor).drop("block")
    everything = F.array(F.struct(F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")))
    near = miner.best(anchors.withColumn("windows", everything), True, positives)
    per_anchor = stored(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives")), "positives")

    scored = F.filter("positives", lambda p: p["score"] >= 0)
    asked = anchors.join(per_anchor.select("vec_id", scored.alias("positives")), "vec_id").withColumn("windows", F.transform(
        "positives", lambda p: F.struct(F.ceil(p["score"].cast("decimal(20,0)") * least_percent / 100).cast("long").alias("low"),
                                        F.floor(p["score"].cast("decimal(20,0)") * most_percent / 100).cast("long").alias("high"))))
    far = miner.best(asked, False, negatives)
    pairs = per_anchor.select(F.col("vec_id").alias("anchor_id"), F.posexplode(scored).alias("at", "positive"))
    return far.join(pairs.withColumn("at", F.col("at").cast("long")), ["anchor_id", "at"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"))
