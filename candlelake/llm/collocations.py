"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by fingerprint, one length after the other. A phrase can only be
frequent if all shorter phrases in it are, so those of the next length pass a filter
of fixed size first. The shuffle adds up counts by fingerprint and keeps a pointer
to one occurrence; only frequent phrases are then read from the texts. A fingerprint
that stands for more than one phrase is recounted by the words themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table, stored

# Maps A-Z to a-z, tabs to spaces and the characters that end a piece to a byte that UTF-8 never uses.
BREAK = b"\xff"
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)

# Bytes of text hashed at a time, and bytes of short texts counted together.
HASHED_AT_ONCE = 1 << 20
COUNTED_AT_ONCE = 1 << 21

# The filter has this many bits at every size of the corpus: 8 MB.
FILTER_BITS = 26

# Odd factors of the polynomials; they have inverses modulo 2 ** 64.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

UNDETERMINED = "und"


class Polynomial:
    """Rabin-Karp hashes of runs of values, from differences of prefix sums modulo 2 ** 64."""

    def __init__(self, factor: int):
        self.factors = factor, pow(factor, -1, 2 ** 64)
        self.powers = [np.ones(1, np.uint64)] * 2

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each start and end."""
        if len(self.powers[0]) <= len(values):
            for side, factor in enumerate(self.factors):
                powers = np.full(len(values) + 1, factor, np.uint64)
                powers[0] = 1
                self.powers[side] = np.cumprod(powers)
        prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[0][:len(values)], out=prefix[1:])
        return (prefix[ends] - prefix[starts]) * self.powers[1][starts]


def _spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(FACTORS[0])
    return hashes ^ (hashes >> np.uint64(29))


class FrequentFilter:
    """A bit for each range of fingerprints that holds a frequent one."""

    def __init__(self, frequent: DataFrame):
        slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
        words = frequent.groupBy(F.shiftright(slot, 5).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 31 AS INT))")).alias("bits"))
        found = words.toArrow()
        bits = np.zeros(2 ** (FILTER_BITS - 5), np.uint32)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
        self.shared = frequent.sparkSession.sparkContext.broadcast(bits)

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        slots = fingerprints >> np.uint64(64 - FILTER_BITS)
        return (self.shared.value[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


class Words:
    """The lower-case words of a text: where they start and end, the piece each lies in, and two hashes of each."""

    def __init__(self, text: bytes, hashes: PhraseHashes):
        self.text = text.translate(_BYTES)
        data = np.frombuffer(self.text, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != ord(" ")) & (data != BREAK[0])
        self.starts, self.ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
        self.piece = np.searchsorted(np.flatnonzero(data == BREAK[0]), self.starts)
        # Long texts are hashed in parts that hold whole words.
        self.hashes, first = [np.empty(len(self.starts), np.uint64) for _ in hashes.bytes], 0
        while first < len(self.starts):
            start = self.starts[first]
            last = max(np.searchsorted(self.ends, start + HASHED_AT_ONCE, side="right"), first + 1)
            part = data[start:self.ends[last - 1]]
            for found, (codes, rolling) in zip(self.hashes, hashes.bytes):
                found[first:last] = _spread(rolling.runs(codes[part], self.starts[first:last] - start, self.ends[first:last] - start))
            first = last

    def phrases(self, length: int) -> np.ndarray:
        """First words of all phrases of ``length`` words."""
        return np.flatnonzero(self.piece[length - 1:] == self.piece[:len(self.piece) - length + 1]) if len(self.piece) >= length \
            else np.empty(0, np.int64)

    def written(self, first: int, length: int) -> str:
        return b" ".join(self.text[s:e] for s, e in zip(self.starts[first:first + length], self.ends[first:first + length])).decode()


class PhraseHashes:
    """Fingerprints of phrases, and a second, independent hash of 31 bits. Equal phrases of two languages differ."""

    def __init__(self, bits: int):
        self.narrow = np.uint64(64 - bits)
        values = np.random.default_rng(0).integers(1, 2 ** 64, (2, 256), np.uint64)
        self.bytes = [(codes, Polynomial(factor)) for codes, factor in zip(values, FACTORS)]
        self.words = [Polynomial(factor) for factor in FACTORS]

    def _hashed(self, side: int, words: Words, firsts: np.ndarray, length: int, seed: np.uint64) -> np.ndarray:
        return _spread(self.words[side].runs(words.hashes[side], firsts, firsts + length) + seed)

    def first(self, words: Words, firsts: np.ndarray, length: int, seed: np.uint64) -> np.ndarray:
        """The fingerprints of the phrases of ``length`` words that start at ``firsts``."""
        return (self._hashed(0, words, firsts, length, seed) >> self.narrow) << self.narrow

    def second(self, words: Words, firsts: np.ndarray, length: int, seed: np.uint64) -> np.ndarray:
        return (self._hashed(1, words, firsts, length, seed) >> np.uint64(33)).astype(np.int32)


def _language_seed(language: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(language))


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, bytes, np.ndarray]]:
    """The texts of a batch put together by language, up to COUNTED_AT_ONCE: the language,
    the rows of the texts, the bytes, and where each text ends."""
    language = batch.column("lang").dictionary_encode()
    for code, name in enumerate(language.dictionary.to_pylist()):
        rows, run, size = np.flatnonzero(language.indices.to_numpy() == code), [], 0
        for at, row in enumerate(rows.tolist(), 1):
            run.append(batch.column("text")[row].as_py() or b"")
            size += len(run[-1])
            if size >= COUNTED_AT_ONCE or at == len(rows):
                yield name, rows[at - len(run):at], b"\n".join(run), np.cumsum([len(text) + 1 for text in run])
                run, size = [], 0


def fingerprint_counts(texts: DataFrame, length: int, shorter: FrequentFilter | None, bits: int) -> DataFrame:
    """Occurrences of each phrase of ``length`` words by language and fingerprint: (lang, fingerprint, count,
    doc_id, least, most). ``doc_id`` points to a document that holds it; ``least`` and ``most``
    are the smallest and largest second hash, and differ if the fingerprint stands for several phrases."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PhraseHashes(bits)
        for batch in batches:
            for language, joined, text, ends in _joined(batch):
                words, seed = Words(text, hashes), _language_seed(language)
                firsts = words.phrases(length)
                if shorter is not None:
                    firsts = firsts[shorter.holds(hashes.first(words, firsts, length - 1, seed))
                                    & shorter.holds(hashes.first(words, firsts + 1, length - 1, seed))]
                if not firsts.size:
                    continue
                found = hashes.first(words, firsts, length, seed)
                order = np.argsort(found)
                found, second = found[order], hashes.second(words, firsts, length, seed)[order]
                starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
                rows = pa.array(joined[np.searchsorted(ends, words.starts[firsts[order[starts]]], side="right")])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(rows), pa.array(found[starts].view(np.int64)),
                     pa.array(np.diff(np.append(starts, len(found)))), batch.column("doc_id").take(rows),
                     pa.array(np.minimum.reduceat(second, starts)), pa.array(np.maximum.reduceat(second, starts))],
                    ["lang", "fingerprint", "count", "doc_id", "least", "most"])

    key = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(counted, f"lang string, fingerprint bigint, count bigint, doc_id {key}, least int, most int")
    return found.groupBy("lang", "fingerprint").agg(
        F.sum("count").alias("count"), F.min("doc_id").alias("doc_id"), F.min("least").alias("least"), F.max("most").alias("most"))


def phrases_at(texts: DataFrame, pointers: DataFrame, bits: int) -> DataFrame:
    """The words behind pointers (lang, fingerprint, least, length, count, doc_id): (lang, phrase, length,
    count). Phrases are told by both hashes, as another one in the document may have the fingerprint."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PhraseHashes(bits)
        for batch in batches:
            for lang, text, asked in zip(batch.column("lang"), batch.column("text"), batch.column("asked")):
                words, lang, asked = Words(text.as_py() or b"", hashes), lang.as_py(), asked.values
                seed = _language_seed(lang)
                wanted, lengths, counts = (asked.field(c).to_numpy() for c in ("both", "length", "count"))
                for length in np.unique(lengths).tolist():
                    firsts = words.phrases(length)
                    both = hashes.first(words, firsts, length, seed).view(np.int64) ^ hashes.second(words, firsts, length, seed)
                    found, at = np.unique(both, return_index=True)
                    _, held, place = np.intersect1d(found, wanted[lengths == length], assume_unique=True, return_indices=True)
                    phrases = [words.written(first, length) for first in firsts[at[held]].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                         pa.array(np.full(len(phrases), length)), pa.array(counts[lengths == length][place])],
                        ["lang", "phrase", "length", "count"])

    grouped = pointers.groupBy(F.col("lang").alias("of"), F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("fingerprint").bitwiseXOR(F.col("least")).alias("both"), "length", "count")).alias("asked"))
    held = texts.join(grouped, texts["doc_id"].eqNullSafe(grouped["id"]) & (texts["lang"] == grouped["of"]))
    found = held.select("lang", "text", "asked").mapInArrow(read, "lang string, phrase string, length bigint, count bigint")
    # Rows that share a doc_id may both hold a phrase.
    return found.dropDuplicates(["lang", "phrase"])


def recounted(texts: DataFrame, shared: DataFrame, length: int, bits: int) -> DataFrame:
    """Counts by the words themselves of all phrases of a length whose fingerprint is among the shared ones."""
    suspects = FrequentFilter(shared)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PhraseHashes(bits)
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                words, lang = Words(text.as_py() or b"", hashes), lang.as_py()
                firsts = words.phrases(length)
                firsts = firsts[suspects.holds(hashes.first(words, firsts, length, _language_seed(lang)))]
                if firsts.size:
                    counts = Counter(words.written(first, length) for first in firsts.tolist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(counts)), pa.array(list(counts)), pa.array(list(counts.values()))], ["lang", "phrase", "count"])

    # A phrase that only shares a filter bit with a suspect is counted in full as well, and dropped as a repeated row.
    return texts.select("lang", "text").mapInArrow(written, "lang string, phrase string, count bigint") \
        .groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(texts: DataFrame, max_words: int, least: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words found ``least`` times in a language, (lang, phrase, length, count),
    and the number of words of each language, (lang, n)."""
    pointers, shorter, totals, again = None, None, None, []
    for length in range(1, max_words + 1):
        counts = fingerprint_counts(texts, length, shorter, bits)
        if totals is None:
            counts = stored(counts, "words")
            totals = counts.groupBy("lang").agg(F.sum("count").alias("n"))
            counts = counts.where(F.col("count") >= least)
        else:
            counts = stored(counts.where(F.col("count") >= least), f"phrases-{length}")
        shared = counts.where("least != most")
        if not shared.isEmpty():
            again.append(recounted(texts, shared, length, bits).where(F.col("count") >= least)
                         .select("lang", "phrase", F.lit(length).cast("long").alias("length"), "count"))
        level = counts.where("least = most").withColumn("length", F.lit(length).cast("long"))
        pointers = level if pointers is None else pointers.unionByName(level)
        shorter = FrequentFilter(counts) if length < max_words else None
    phrases = phrases_at(texts, pointers, bits)
    for more in again:
        phrases = phrases.unionByName(more)
    return stored(phrases.dropDuplicates(["lang", "phrase"]) if again else phrases, "phrases"), totals


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(documents: DataFrame, max_words: int = 3, least: int = 10, covered_percent: int = 50,
                 per_language: int = 2000, bits: int = 64) -> DataFrame:
    """The best phrases of 2 to ``max_words`` words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``documents`` has doc_id, text and lang; a null language counts as ``und``, a null
    text as empty. Texts are split into pieces at punctuation and line ends, and those into words;
    A-Z are lower-cased. With ``a`` occurrences of a phrase, ``l`` and ``r`` of its two
    parts, the score is floor(1000000 * a * a / (l * r)) at the cut that gives the lowest, the first of
    equal ones. Phrases found fewer than ``least`` times are left out, and so are those which a longer
    phrase contains in ``covered_percent`` of their occurrences or more. ``n`` is the
    number of words of the language. Counts may reach 10 ** 12. ``bits`` narrows the fingerprints.
    """
    texts = documents.select("doc_id", F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), F.col("text").cast("binary").alias("text"))
    phrases, totals = frequent_phrases(texts, max_words, least, bits)

    longer = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = longer.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"), "words") \
        .select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words")).alias("right"))
    parts = phrases.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("count"))
    lefts = parts.toDF("of_left", "left_part", "l")
    rights = parts.toDF("of_right", "right_part", "r")
    scored = cuts.join(lefts, (F.col("lang") == F.col("of_left")) & (F.col("left") == F.col("left_part"))) \
        .join(rights, (F.col("lang") == F.col("of_right")) & (F.col("right") == F.col("right_part")))
    wide = {c: f"CAST({c} AS DECIMAL(13,0))" for c in "alr"}
    score = F.expr(f"CAST(1000000 AS DECIMAL(7,0)) * {wide['a']} * {wide['a']} div ({wide['l']} * {wide['r']})")
    best = scored.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = longer.where("length > 2").select("lang", F.col("count").alias("outer"), "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("size")) \
        .select("lang", "outer", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("first")) \
        .select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "outer") \
        .groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    alone = best.join(inner, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (100 * F.col("outer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= per_language)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of every language over all documents."""
    return collocations(corpus_table(spark, sf_dir, "documents"))
