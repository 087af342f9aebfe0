"""Small checks of the corpus operators; all texts are made up for the tests."""

from datetime import datetime

import numpy as np
import pytest

import corpus_pipeline
from candlelake.llm import archives, decontamination, near_duplicates, page_text, token_files, url_filters
from candlelake.llm.inputs import stored

WORDS = [f"w{i}" for i in range(400)]


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 7, 500):
        for bits in (1, 16, 60, 64):
            ids = rng.integers(0, 2 ** bits - 1, size, dtype=np.uint64, endpoint=True)
            assert (token_files.unpack(token_files.pack(ids)) == ids).all()


@pytest.mark.parametrize("count", range(7))
def test_loser_tree_merges_runs(count):
    rng = np.random.default_rng(count)
    runs = [sorted((int(x),) for x in rng.integers(0, 9, rng.integers(0, 6))) for _ in range(count)]
    assert list(archives.LoserTree([iter(run) for run in runs])) == sorted(x for run in runs for x in run)


def test_tiles_cover_a_reordered_item():
    item = np.arange(40, dtype=np.uint64)
    text = np.concatenate([np.arange(900, 950), item[20:], [7], item[:20], [8]]).astype(np.uint64)
    assert sorted(decontamination.tiles(item, text)) == [(0, 71, 20), (20, 50, 20)]


def test_near_copies_share_a_class(spark):
    base = " ".join(WORDS[:200])
    rows = [(4, base), (2, base.upper()), (9, base.replace("w100", "other")), (5, " ".join(WORDS[200:])), (7, None), (8, ""), (4, base)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.class_id) for r in near_duplicates.classes(documents).collect()}
    assert found == {(4, 2), (2, 2), (9, 2), (5, 5), (7, 7), (8, 8)}
    assert sorted(r.doc_id for r in near_duplicates.distinct_documents(documents).collect()) == [2, 5, 7, 8]


def test_copies_of_copies_share_a_class(spark):
    rng = np.random.default_rng(3)
    texts = [[f"w{i}" for i in rng.integers(0, 5000, 200)]]
    while len(texts) < 400:     # each is an earlier one with three words changed
        words = list(texts[rng.integers(len(texts))])
        for at in rng.integers(0, 200, 3):
            words[at] = f"w{rng.integers(0, 5000)}"
        texts.append(words)
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.classes(documents).collect()} == {0}


def test_similar_texts_meet_by_a_rare_shingle():
    draw = np.random.default_rng(8)
    weights = near_duplicates.ShingleWeights(draw.random(near_duplicates.COUNTERS))
    first = draw.integers(0, 1 << 32, 150).astype(np.uint64)
    texts = [first]
    for _ in range(120):     # edited copies of edited copies, some longer or shorter
        text = texts[draw.integers(len(texts))].copy()
        text[draw.integers(0, len(text), draw.integers(0, 4))] = draw.integers(0, 40)
        texts.append(text[draw.integers(0, 15):] if draw.random() < 0.3 else np.append(text, draw.integers(0, 40, draw.integers(0, 9)).astype(np.uint64)))
    weighed = [weights.weigh(text) for text in texts]
    slots = np.concatenate([np.unique(found % np.uint64(512)) for found, _ in weighed]).astype(np.intp)
    rare = [dict(zip(*near_duplicates.rare_shingles(*w, np.bincount(slots, minlength=512), 0.8))) for w in weighed]
    similar = 0
    for a in range(len(texts)):
        for b in range(a):
            if weights.similarity(texts[a], texts[b]) >= 0.8:
                similar += 1
                assert any(weighed[a][1].sum() <= rare[b][s] and weighed[b][1].sum() <= rare[a][s] for s in rare[a].keys() & rare[b].keys())
    assert similar > 100


def test_leaked_items_are_found(spark):
    item = " ".join(WORDS[:30])
    documents = spark.createDataFrame([(1, "before " + item + " after"), (2, " ".join(WORDS[100:150])), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    assert [(r.doc_id, r["item"].item_id) for r in decontamination.leaked_items(documents, items).collect()] == [(1, 5)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(documents, items).collect()) == [2, 3]


def test_no_task_needs_two_python_processes_to_find_leaks(spark, monkeypatch, capsys):
    plans = []

    def planned(rows, label):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return stored(rows, label)

    monkeypatch.setattr(decontamination, "stored", planned)
    rows = spark.createDataFrame([(1, " ".join(WORDS[:30]))], "doc_id long, text string")
    leaks = planned(decontamination.leaked_items(rows, rows), "leaks")
    assert leaks.count() == 1
    assert [plan.count("EvalPython") for plan in plans] == [1, 1, 1]     # items, suspects, leaks


def test_listed_paths_match_in_their_case(spark):
    time = datetime(2026, 1, 2)
    captures = spark.createDataFrame([(1, "https://Example.com/Story", time), (2, "https://example.com/story", time),
                                      (3, "https://sub.other.org/A", time)], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("a", "EXAMPLE.com/Story", datetime(2026, 1, 1), True), ("a", "Other.org", datetime(2026, 1, 1), True)],
                                    "list_name string, target string, listed_at timestamp, blocked boolean")
    assert {r.page_id: r.blocked for r in url_filters.judge_captures(captures, entries).collect()} == {1: True, 2: False, 3: True}


def test_main_text_of_new_pages():
    model, rng = page_text.train_on_composed_pages(pages=150), np.random.default_rng(99)
    same = 0
    for _ in range(50):
        page = page_text._LabelledPage(page_text.composed_page(rng))
        truth = np.array([1.0, *(float(page.main[i]) for i in range(1, len(page.nodes)))])
        same += page.text(model.chances(page.features())) == page.text(truth)
    assert same >= 45


def test_unlabelled_documents_stay(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, "слова", None), (3, "12 + 3", None), (4, None, None)],
                                      "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, documents, "").collect()) == [1, 2]


def test_footer_of_a_short_page_is_dropped():
    links = "".join(f"<li><a href='/{word}'>{word}</a></li>" for word in ("Home", "News", "Weather", "Sport", "Travel", "About"))
    page = page_text.Page(f"<html><body><nav><ul>{links}</ul></nav><div class='ad'>Buy one of these and get another one.</div>"
                          "<article><h1>A short title of a very short page here.</h1><p><b>A short title of a very short page here.<br></article>"
                          "<footer>&copy; www.pages.example.com &middot; Imprint of the whole site. Terms apply.</footer></body></html>")
    text = page.text(page_text.train_on_composed_pages().chances(page.features()))
    assert "A short title" in text and "Imprint" not in text
