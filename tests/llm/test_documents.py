"""Corpus operators against plain Python and the tokenizer libraries; all texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlelake.llm import archives, decontamination, language, near_duplicates, pieces, quality, token_files, toxicity
from candlelake.llm.vocabulary import tokenizer_file
from candlelake.session import run_dir

# Column names that clash with those the operators may add, and one with a dot.
CLASHING = "label string, found string, words int, lines int, row int, seeds int, document string, `a.b` int, text string, doc_id long"
TEXTS = [None, "", " ", "\n\n", " starts with a space", "ends with one ", "two  spaces\tand a tab", "▁marked ▁ text", "# $ % & |",
         "one two three " * 40, "same line\nsame line\nother", "Ünï cödé 😀 \x00 text", "word " * 3000, "a b c a b c", "1 2"]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([("x", "y", 1, 2, 3, 4, "z", 5, text, i) for i, text in enumerate(texts)], CLASHING)


def measured_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    draw = random.Random(2)
    texts = TEXTS + [" ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(90))) for _ in range(60)]
    judged = quality.judge(quality.measure(table(spark, texts))).collect()
    assert len(judged) == len(texts)
    for row in judged:
        expected = measured_by_hand(texts[row.doc_id])
        assert tuple(row[name] for name in quality.MEASURES[:5]) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row.base_failed and row.kept) and 0 <= row.quality <= 1


def test_pieces_equal_the_library(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(pieces.MODEL))
    texts = TEXTS + [" " + text for text in TEXTS if text]
    coded = pieces.encode_documents(table(spark, texts))
    for row in coded.withColumn("back", pieces.decode_pieces(coded["ids"], tokenizer_file(pieces.MODEL))).collect():
        ids = model.encode(texts[row.doc_id] or "") + [model.eos_id()]
        assert row.ids == ids and row.back == model.decode(ids)


def test_token_files_equal_the_library(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file(token_files.TOKENIZER))
    manifest = token_files.write_token_files(table(spark), run_dir(spark, "ids"), tokenizer_file(token_files.TOKENIZER))
    start = 0
    for row in sorted(token_files.read_token_files(manifest).collect()):
        ids = tokenizer.encode(TEXTS[row.key] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, bytes(row.ids)) == (start, b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_parts_of_texts_get_the_ids_of_whole_texts():
    """Characters beside each other as no real text has them, made up for the test."""
    from tokenizers import Tokenizer
    path = tokenizer_file(token_files.TOKENIZER)
    tokenizer, draw = Tokenizer.from_file(path), random.Random(8)
    letters = [chr(c) for c in range(0x2100)] + ["'s", "'LL", "İ", "J\u030c", "<|endoftext|>", " ", "the"] * 40
    texts = ["".join(draw.choices(letters, k=12)) for _ in range(3000)]
    texts += ["".join(draw.choices([x for x in letters if token_files.PLAIN.fullmatch(x)], k=12)) for _ in range(3000)]
    table = token_files.word_table(path)
    coded = [memoryview(ids).cast("I").tolist() for ids in table.code(texts)]
    assert coded == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert "the" in table and "The" not in table     # one entry for every way to write a word
    assert token_files.word_table(path) is table


def test_toxic_sentences_are_located(spark):
    draw = random.Random(4)
    calm, harsh = [f"calm{i}" for i in range(60)], [f"harsh{i}" for i in range(8)]

    def text(toxic):
        sentences = [" ".join(draw.choices(calm, k=8)) for _ in range(draw.randrange(2, 9))]
        if toxic:
            sentences.insert(draw.randrange(len(sentences)), " ".join(draw.choices(harsh, k=2) + draw.choices(calm, k=4)))
        return ". ".join(sentences)

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.train([r[1] for r in rows[:400]], [r[2] for r in rows[:400]])
    found = toxicity.score_toxicity(table(spark, [r[1] for r in rows[400:]] + TEXTS[:4]), model).collect()
    scored = {r.doc_id: r for r in found}
    assert sum((scored[i].score >= 0.5) == (toxic == 1) for i, (_, _, toxic) in enumerate(rows[400:])) >= 190
    for i, (_, whole, toxic) in enumerate(rows[400:]):
        if toxic and scored[i].toxic_sentences:
            worst = max(scored[i].toxic_sentences, key=lambda s: s.score)
            assert "harsh" in whole[worst.start:worst.start + worst.length]
    assert all(0 <= scored[i].score <= 1 for i in range(200, 204))


def test_training_reads_a_bounded_part_of_long_texts(spark):
    documents = spark.createDataFrame([(i, ("bad " if i % 2 else "good ") * 50_000) for i in range(20)], "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(documents, labels, per_text=500)
    assert toxicity.noisy_or(model.sentences("bad bad")[1]) > toxicity.noisy_or(model.sentences("good good")[1])


def test_languages_of_new_texts(spark):
    draw = random.Random(6)
    letters = {"aa": "abcdef", "bb": "fghijk"}

    def text(lang):
        return " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (None, "x", "aa"), (900, None, "bb")], "doc_id long, text string, lang string"))
    new = [text(lang) for lang in ["aa", "bb"] * 10]
    found = {r.doc_id: r for r in language.label_languages(table(spark, new + [None, "", "12 + 3", new[0] * 500]), model).collect()}
    assert [found[i].lang_pred for i in range(24)] == ["aa", "bb"] * 10 + ["und"] * 3 + ["aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_equal_payloads_are_revisits(spark):
    page = "<p>" + "text é " * 300
    rows = [(3, "http://a.org/", page), (9, "http://b.org/", page), (5, None, page), (1, "http://c.org/", "short"), (2, "http://d.org/", "short"), (4, "http://e.org/", None)]
    folder = os.path.join(run_dir(spark, "pages"))
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = {r.page_id: r for r in archives.page_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        9: ("response", None), 3: ("revisit", 9), 5: ("revisit", 9), 1: ("response", None), 2: ("response", None), 4: ("response", None)}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_stages_keep_all_columns_and_accept_empty_tables(spark):
    documents = table(spark, TEXTS + [" ".join(f"plain{i}" for i in range(80))]).withColumn("lang", F.lit("en"))
    items = spark.createDataFrame([(1, " ".join(f"plain{i}" for i in range(20)))], "`item.id` long, text string")
    for stage in (near_duplicates.distinct_documents, lambda rows: decontamination.without_leaks(rows, items),
                  lambda rows: corpus_pipeline.identify_language(spark, rows, ""), lambda rows: corpus_pipeline.filter_quality(spark, rows, "")):
        assert stage(documents).columns == documents.columns
        assert stage(documents).where("words != 1 OR row != 3 OR document != 'z'").count() == 0
        assert stage(documents.limit(0)).count() == 0
    assert decontamination.without_leaks(documents, items).count() == len(TEXTS)
