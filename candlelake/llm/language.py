"""Language identification with a bidirectional gated recurrent network over bytes.

Every byte position of a text gets a probability for each language from the
states of a forward and a backward recurrence; a document's probabilities are
the means over its positions. The network is trained in numpy by
backpropagation through time on a bounded sample of labelled texts, and then
labels whole texts in Arrow batches, so each row is handled on its own and no
row is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.inputs import corpus_table, fold, sample_per_class, spare_name

UNDETERMINED = "und"

# Texts sampled per language for training, and the characters taken from each.
TEXTS_PER_LANGUAGE = 1500
CHARS_PER_TEXT = 800

HIDDEN = 8            # state size of each direction
WINDOW = 128          # bytes that one recurrence runs over
WINDOWS_AT_ONCE = 2048


@dataclass
class Recurrence:
    """One direction of the network. The first axis of both tables holds the
    update gate, the reset gate and the candidate state."""
    inputs: np.ndarray   # (3, 256, hidden): what each byte adds, biases included
    states: np.ndarray   # (3, hidden, hidden)

    @classmethod
    def fresh(cls, hidden: int, rng: np.random.Generator) -> Recurrence:
        return cls(rng.normal(0, 0.3, (3, 256, hidden)).astype("f4"),
                   rng.normal(0, hidden ** -0.5, (3, hidden, hidden)).astype("f4"))

    def run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each position. ``codes`` is (positions, windows).
        ``keep`` collects what the way back through time needs."""
        length, windows = codes.shape
        hidden = self.states.shape[-1]
        out = np.empty((length, windows, hidden), "f4")
        given, fed = np.empty((2, 3, windows, hidden), "f4")
        state = np.zeros((windows, hidden), "f4")
        for step, column in enumerate(codes.astype(np.intp)):
            for table, part in zip(self.inputs, given):
                np.take(table, column, axis=0, out=part, mode="clip")
            np.matmul(state, self.states, out=fed)
            gates = given[:2]
            gates += fed[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)   # the logistic function of x is (1 + tanh(x / 2)) / 2
            gates += 1
            gates *= 0.5
            candidate = given[2]
            candidate += gates[1] * fed[2]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((column, state, *given.copy(), fed[2].copy()))
            np.subtract(state, candidate, out=out[step])
            out[step] *= gates[0]
            out[step] += candidate
            state = out[step]
        return out

    def gradients(self, kept: list, from_above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables, backwards through time."""
        on_states, on_codes = np.zeros_like(self.states), []
        carried = np.zeros_like(from_above[0])
        for (_, before, update, reset, candidate, recalled), above in zip(reversed(kept), from_above[::-1]):
            carried = carried + above
            on_candidate = carried * (1 - update) * (1 - candidate ** 2)
            on_update = carried * (before - candidate) * update * (1 - update)
            on_reset = on_candidate * recalled * reset * (1 - reset)
            on_fed = np.stack([on_update, on_reset, on_candidate * reset])
            on_codes.append(np.stack([on_update, on_reset, on_candidate]))
            on_states += before.T @ on_fed
            carried = carried * update + (on_fed @ self.states.transpose(0, 2, 1)).sum(0)
        codes = np.concatenate([step[0] for step in reversed(kept)])
        order = np.argsort(codes, kind="stable")
        present, starts = np.unique(codes[order], return_index=True)
        on_inputs = np.zeros_like(self.inputs)
        on_inputs[:, present] = np.add.reduceat(np.concatenate(on_codes, 1)[:, order], starts, axis=1)
        return on_inputs, on_states


@dataclass
class ByteLanguageModel:
    """The trained network. Small (a few ten kilobytes), so tasks get a copy."""
    languages: list[str]
    ahead: Recurrence
    back: Recurrence
    readout: np.ndarray   # (2 * hidden + 1, languages), the last row is the bias
    windows_at_once: int = field(default=WINDOWS_AT_ONCE)

    def position_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """(positions, windows, languages) for byte codes (positions, windows)."""
        return self._softmax(self.ahead.run(codes), self.back.run(codes[::-1])[::-1])

    def _softmax(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        hidden = forward.shape[-1]
        scores = forward @ self.readout[:hidden] + backward @ self.readout[hidden:-1] + self.readout[-1]
        np.exp(scores, out=scores)   # states lie in (-1, 1), so scores stay small
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """(texts, languages): mean of the position probabilities of each whole text."""
        totals = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts))
        for owners, codes in _packed(texts, self.windows_at_once):
            real = codes != 0
            chances = self.position_probabilities(codes)
            if not real[-1].all():
                chances *= real[:, :, None]
            np.add.at(totals, owners, chances.sum(0))
            np.add.at(sizes, owners, real.sum(0))
        return totals / np.maximum(sizes, 1)[:, None]


def _packed(texts: list[str], windows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of at most ``windows`` byte windows: their texts' positions in
    the list, and their codes (positions, windows) padded with zeros. A long
    text is spread over as many groups as it needs."""
    owners: list[int] = []
    parts: list[bytes] = []
    for at, text in enumerate(texts):
        data = text.lower().encode("utf-8", "replace").replace(b"\0", b" ")
        for start in range(0, len(data), WINDOW * windows):
            part = data[start:start + WINDOW * windows]
            count = -(-len(part) // WINDOW)
            if parts and len(owners) + count > windows:
                yield np.array(owners), _codes(parts)
                owners, parts = [], []
            owners.extend([at] * count)
            parts.append(part.ljust(count * WINDOW, b"\0"))
    if parts:
        yield np.array(owners), _codes(parts)


def _codes(parts: list[bytes]) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW).T)


def train(texts: list[str], labels: list[str], steps: int = 550, batch: int = 256, span: int = 64,
          rate: float = 0.01, hidden: int = HIDDEN, seed: int = 7) -> ByteLanguageModel:
    """Fit the network on windows of the given texts, each language equally often.

    Some windows are cut short, so that the network also meets the padding
    after short texts. Adam steps with a falling rate.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [[t.lower().encode("utf-8", "replace").replace(b"\0", b" ") for t, label in zip(texts, labels)
                    if label == language and t.strip()] or [b" "] for language in languages]
    model = ByteLanguageModel(languages, Recurrence.fresh(hidden, rng), Recurrence.fresh(hidden, rng),
                              np.zeros((2 * hidden + 1, len(languages)), "f4"))
    weights = [model.ahead.inputs, model.ahead.states, model.back.inputs, model.back.states, model.readout]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        answers = rng.integers(0, len(languages), batch)
        rows = []
        for answer in answers:
            data = by_language[answer][rng.integers(len(by_language[answer]))]
            start = rng.integers(max(1, len(data) - span))
            rows.append(data[start:start + (span if rng.random() < 0.8 else rng.integers(4, span))].ljust(span, b"\0"))
        codes = np.frombuffer(b"".join(rows), np.uint8).reshape(batch, span).T
        real = (codes != 0).astype("f4")
        kept_ahead: list = []
        kept_back: list = []
        forward = model.ahead.run(codes, kept_ahead)
        backward = model.back.run(codes[::-1], kept_back)[::-1]
        error = model._softmax(forward, backward)
        error[:, np.arange(batch), answers] -= 1
        error *= (real / real.sum())[:, :, None]
        both = np.concatenate([forward, backward, np.ones((*codes.shape, 1), "f4")], -1)
        on_readout = both.reshape(-1, both.shape[-1]).T @ error.reshape(-1, len(languages))
        above = error @ model.readout[:-1].T
        slopes = [*model.ahead.gradients(kept_ahead, above[..., :hidden]),
                  *model.back.gradients(kept_back, above[::-1, :, hidden:]), on_readout]
        scale = min(1.0, 1.0 / (1e-9 + float(np.sqrt(sum((g ** 2).sum() for g in slopes)))))
        pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for weight, slope, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (slope * scale - m)
            v += 0.001 * ((slope * scale) ** 2 - v)
            weight -= (pace * m / (np.sqrt(v) + 1e-8)).astype("f4")
    return model


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       per_language: int = TEXTS_PER_LANGUAGE, max_languages: int = 256,
                       per_text: int = CHARS_PER_TEXT) -> ByteLanguageModel:
    """Train on about ``per_language`` texts of each of the ``max_languages`` most frequent
    languages, drawn by key hash. From each, a stretch of ``per_text`` characters is read."""
    rows = labelled.where(F.length(text) > 0).select(F.col(key).alias("k"), F.col(lang).alias("label"), F.col(text).alias("t"))
    spare = F.greatest(F.length("t") - per_text, F.lit(1))
    part = F.substring("t", F.lit(1) + F.pmod(F.xxhash64("k"), spare).cast("int"), F.lit(per_text))
    sample = sample_per_class(rows, "label", "k", per_language, max_languages).select("k", "label", part.alias("t")).collect()
    sample.sort(key=lambda r: (str(r.k), r.label, r.t))
    return train([r.t for r in sample], [r.label for r in sample])


def label_languages(documents: DataFrame, model: ByteLanguageModel, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``.

    Texts that are null or have no letter get ``und`` and score 0, as do all
    texts where the model has learned no language. Every input row gives one
    output row; input columns named ``lang_pred`` or ``score`` are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letter = regex.compile(r"\p{L}")
        for batch in batches:
            names = np.full(len(batch), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            known = [i for i, t in enumerate(batch) if t and letter.search(t)] if model.languages else []
            if known:
                chances = model.document_probabilities([batch.iat[i] for i in known])
                names[known] = np.array(model.languages, object)[chances.argmax(1)]
                scores[known] = np.clip(chances.max(1), 0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    kept, label = [f"`{c}`" for c in documents.columns if c not in ("lang_pred", "score")], spare_name(documents, "label")
    return documents.select(*kept, labelled(documents[text]).alias(label)).select(*kept, f"{label}.lang_pred", f"{label}.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held
    out from training, as the column ``held_out`` tells."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = fit_language_model(documents.where(fold(F.col("doc_id"), 3) != 1))
    return (label_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
