"""Hard negatives, collocations and repeated lines against plain Python; all rows are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlelake.llm import collocations, hard_negatives, repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENT = "doc_id long, text string, lang string, `a.b` string, count long"


def negatives_by_hand(rows):
    usable = {}
    for key, label, vector in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            vector = [int(np.floor(256 * x)) for x in vector]
            usable[key] = min(usable.get(key, (label, vector)), (label, vector))
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), key, of) for key, (of, other) in usable.items() if key != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score]
            found |= {(anchor, positive, at, key, -score, -other) for at, (other, key, _) in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("scale", [0.2, 1e5])
def test_hard_negatives_equal_a_full_search(spark, scale, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK_ROWS", 100)    # several blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(4)), [float(x) for x in scale * (centres[i % 4] + rng.normal(size=6))]) for i in range(600)]
    # Ties, a repeated row, a repeated id, and rows that take no part.
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(40)] + [rows[10], (20, 3, rows[7][2])]
    rows += [(2000, None, rows[0][2]), (2005, 1, None), (2010, 1, [None] * 6), (2015, 1, [float("nan")] * 6), (2020, 1, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, block int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == negatives_by_hand(rows)


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).count() == 0


def collocations_by_hand(rows, least, per_language):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        outer = Counter()
        for phrase, n in count.items():
            if len(phrase) == 3 and n >= least:
                for part in (phrase[:2], phrase[1:]):
                    outer[part] = max(outer[part], n)
        best = []
        for phrase, a in count.items():
            if len(phrase) > 1 and a >= least and 100 * outer[phrase] < 50 * a:
                score, _, left, right = min((1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                            for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, at, phrase.decode(), -a, left, right, total[lang], -score)
                  for at, (score, a, phrase, left, right) in enumerate(sorted(best)[:per_language], 1)]
    return sorted(found)


def made_up_texts():
    draw = random.Random(5)
    words = ["The", "old", "mill", "river", "Ünder", "und", "de", "été", "\x00", "a b", "\U0001f600", "x" * 50]
    texts = ["".join(draw.choice(words[:draw.choice((3, 12))]) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(draw.randrange(80)))
             for _ in range(300)]
    rows = [(i % 290, text, draw.choice(["de", "en", "und", "", None])) for i, text in enumerate(texts)]
    return rows + [(None, "the old mill " * 30, "en"), (7, None, "de"), (8, "", None), rows[3], (9, "river old " * 4000, "fr")]


@pytest.mark.parametrize("bits", [64, 7])
def test_collocations_equal_plain_counts(spark, bits, monkeypatch):
    """Seven bits make most fingerprints stand for several phrases, which are then counted by their words."""
    monkeypatch.setattr(collocations, "HASHED_AT_ONCE", 100)
    rows = made_up_texts()
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], DOCUMENT)
    found = collocations.collocations(table, least=4, per_language=60, bits=bits)
    assert sorted(map(tuple, found.collect())) == collocations_by_hand(rows, 4, 60)


def test_repeated_lines_stay_in_their_first_document(spark):
    notice, menu = "All rights are reserved.", "Home | News | Contact"
    rows = [(5, f"{notice}\nfive\n {notice.upper()}\t\n{menu}"), (3, f"three\n{notice}\n{notice}"), (9, None), (8, ""), (4, "short\n\n"),
            (6, "short\n\n"), (7, f"{menu}\r\nseven"), (7, f"other\n{menu}"), (None, f"{notice}\nlast"), (2, "Ärger im Büro\nx"), (1, "ärger im Büro\nx"),
            (10, "\n".join([notice, "kept"] * 5000))]
    table = spark.createDataFrame([(key, text, "en", "x", 1) for key, text in rows], DOCUMENT)
    found = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in repeated_lines.without_repeated_lines(table).collect()}
    assert found == {
        (5, f"five\n{menu}", 4, 2), (3, f"three\n{notice}\n{notice}", 3, 0), (9, "", 1, 0), (8, "", 1, 0), (4, "short\n\n", 3, 0),
        (6, "short\n\n", 3, 0), (7, "seven", 2, 1), (7, "other", 2, 1), (None, "last", 2, 1), (2, "Ärger im Büro\nx", 2, 0),
        (1, "ärger im Büro\nx", 2, 0), (10, "\n".join(["kept"] * 5000), 10000, 5000)}


def test_empty_tables(spark):
    table = spark.createDataFrame([], DOCUMENT)
    assert collocations.collocations(table).count() == 0
    assert repeated_lines.without_repeated_lines(table).count() == 0
