"""Toxicity scores learned from document labels by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a probability from its
words and their beginnings, and the document is toxic if any sentence is (noisy-or). Training needs
only document labels, yet the fitted model also tells which sentences offend.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table, fold, sample_per_class, spare_name

# Labelled texts drawn per class for training, and the characters read of each.
TEXTS_PER_CLASS = 4000
CHARS_PER_TEXT = 20_000

# Features whose weights are summed at a time in training.
FEATURES_AT_ONCE = 1 << 20

# Words and word beginnings must occur in this many sampled texts to get a weight.
LEAST_TEXTS = 5

# Lengths of the word beginnings that get weights of their own, for inflected forms.
BEGINNINGS = range(5, 9)

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings marked by a trailing hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n <= len(word))]


@dataclass
class SentenceModel:
    """Feature weights of a sentence's log-odds, and the log-odds without them."""
    weights: dict[str, float]
    bias: float

    @cached_property
    def word_weight(self) -> Callable[[str], float]:
        """Summed weight of a word's features; frequent words are remembered."""
        weight = self.weights.get
        return lru_cache(maxsize=1 << 17)(lambda word: sum(weight(f, 0.0) for f in word_features(word)))

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias}

    def sentences(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Spans of the text's sentences and their probabilities."""
        weight, spans, odds = self.word_weight, [], []
        for match in SENTENCE.finditer(text):
            spans.append(match.span())
            odds.append(sum(map(weight, WORD.findall(match[0].lower()))))
        return spans, 1 / (1 + np.exp(-np.clip(np.array(odds, float) + self.bias, -40, 40)))


def noisy_or(chances: np.ndarray) -> float:
    """Probability that at least one sentence is toxic; 0 without sentences."""
    return float(-np.expm1(np.log1p(-np.minimum(chances, 1 - 1e-12)).sum()))


def train(texts: list[str], toxic: list[int], rounds: int = 300, rate: float = 0.15,
          shrink: float = 2e-5) -> SentenceModel:
    """Maximise the likelihood of the document labels under the noisy-or.

    Adam steps over all texts at once. ``shrink`` pulls weights that the
    labels don't need to exactly zero, which leaves few words in the model.
    """
    if len(set(toxic)) < 2:
        return SentenceModel({}, 40.0 if set(toxic) == {1} else -40.0)
    seen = Counter(feature for text in texts for feature in
                   {f for sentence in SENTENCE.findall(text) for word in WORD.findall(sentence.lower()) for f in word_features(word)})
    index = {feature: i for i, feature in enumerate(sorted(f for f, n in seen.items() if n >= LEAST_TEXTS))}
    del seen
    # Numbers of the known features, how many each sentence has, and how many sentences each text has.
    features, lengths, sentences = array("i"), array("i"), array("i")
    for text in texts:
        before = len(lengths)
        for sentence in SENTENCE.findall(text) or [""]:
            known = [index[f] for word in WORD.findall(sentence.lower()) for f in word_features(word) if f in index]
            features.extend(known)
            lengths.append(len(known))
        sentences.append(len(lengths) - before)
    features = np.frombuffer(features, np.int32) if features else np.empty(0, np.int32)
    sentence_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    document_of = np.repeat(np.arange(len(texts)), sentences)
    parts = [slice(start, start + FEATURES_AT_ONCE) for start in range(0, len(features), FEATURES_AT_ONCE)]
    answer = np.array(toxic) == 1
    share = np.where(answer, 0.5 / answer.sum(), 0.5 / (~answer).sum())
    theta = np.zeros(len(index) + 1)
    theta[-1] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = np.full(len(document_of), theta[-1])
        for part in parts:
            odds += np.bincount(sentence_of[part], theta[features[part]], len(document_of))
        chance = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
        clean = np.exp(np.bincount(document_of, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(texts)))
        pull = np.where(answer, -clean / np.maximum(1 - clean, 1e-12), 1.0) * share
        slope = pull[document_of] * chance
        slopes = np.append(np.zeros(len(index)), slope.sum())
        for part in parts:
            slopes[:-1] += np.bincount(features[part], slope[sentence_of[part]], len(index))
        first += 0.1 * (slopes - first)
        second += 0.01 * (slopes ** 2 - second)
        pace = rate / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
        theta -= pace * first / (1 - 0.9 ** step)
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - np.minimum(pace[:-1] * shrink, 0.05), 0)
    return SentenceModel({w: float(theta[i]) for w, i in index.items() if theta[i]}, float(theta[-1]))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                       label: str = "toxic", per_class: int = TEXTS_PER_CLASS, per_text: int = CHARS_PER_TEXT) -> SentenceModel:
    """Train on about ``per_class`` labelled texts of each class, and on the first ``per_text`` characters of each.

    A document labelled more than once counts as toxic if any label says so.
    The drawn labels are few by that parameter, so they are broadcast to the
    scan of the texts.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("k")).agg(F.max(label).alias("y"))
    drawn = sample_per_class(marked, "y", "k", per_class)
    rows = (documents.where(F.length(text) > 0)
            .select(F.col(key).alias("k"), F.substring(text, 1, per_text).alias("t"))
            .join(F.broadcast(drawn), "k").collect())
    rows.sort(key=lambda r: (r.k, r.t))
    return train([r.t for r in rows], [r.y for r in rows])


def score_toxicity(documents: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """The documents with ``score`` and ``toxic_sentences``.

    ``score`` is the noisy-or over all sentences of the whole text; null and
    empty texts get 0. ``toxic_sentences`` lists the sentences of probability
    0.5 or more by their start and length in characters. Input columns of
    these names are replaced.
    """
    @F.pandas_udf("score double, toxic_sentences array<struct<start: int, length: int, score: double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, found = [], []
            for value in batch:
                spans, chances = model.sentences(value or "")
                scores.append(noisy_or(chances))
                found.append([{"start": spans[i][0], "length": spans[i][1] - spans[i][0], "score": float(chances[i])}
                              for i in np.flatnonzero(chances >= 0.5)])
            yield pd.DataFrame({"score": scores, "toxic_sentences": found})

    kept, found = [f"`{c}`" for c in documents.columns if c not in ("score", "toxic_sentences")], spare_name(documents, "found")
    return documents.select(*kept, scored(documents[text]).alias(found)).select(*kept, f"{found}.score", f"{found}.toxic_sentences")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from
    training, as the column ``held_out`` tells."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = corpus_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = fit_toxicity_model(documents, labels)
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return (score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    "toxic_sentences"))
