"""Text measures against a plain implementation, and the classifier on rows it has not seen."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import quality
from sensorlake.llm.text import text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(c in quality.SYMBOLS for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def made_up_rows():
    rng = random.Random(5)
    plain = ["the", "river", "ran", "é", "naïve", "below", "stone", "walls", "and", "trees"]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) + rng.choice("abcde") for _ in range(rng.randint(55, 90))]
        good = i % 3 > 0
        rows.append((i, " ".join(w if good else w.upper() + "!!" for w in words), int(good)))
    return rows


ODD = [None, "", " \n \n", "a b c a b c", "x\nx\nx \n\nx", "#*$ %&|<> é é", "a a a a", "a\r\nb\r\na\r\n", "l\n" * 70,
       "word " * 5000, "\nq w e\nq w e\n"]


def test_measures_and_verdicts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, g, 0) for i, _, g in rows if i % 2], "doc_id long, quality int, toxic int")
    model = quality.train(docs, labels)
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    everything = docs.union(odd)
    texts = {r.doc_id: r.text for r in everything.collect()}
    found = {r.doc_id: r for r in quality.verdicts(everything, model).collect()}
    assert len(found) == len(texts)
    for i, r in found.items():
        counts = plain_measures(texts[i])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, texts[i]
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)
    unseen = [(found[i], g) for i, _, g in rows if i % 2 == 0 and not found[i].base_failed]
    assert sum(r.kept == bool(g) for r, g in unseen) >= 0.97 * len(unseen)
    kept = {r.doc_id for r in quality.kept_documents(everything, model).collect()}
    assert kept == {i for i, r in found.items() if r.kept}


def test_probability_follows_the_shares_of_all_labels(spark):
    """Made-up texts that say nothing about their quality: each is good as often as labels are."""
    rng = random.Random(9)
    texts = [(i, " ".join(rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(60))) for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(1500)], "doc_id long, quality int")
    unseen = docs.filter("doc_id >= 1500")
    for most in (100, 1500):
        found = [r.good_probability for r in quality.verdicts(unseen, quality.train(docs, labels, most)).collect()]
        assert 0.8 < sum(found) / len(found) < 0.97, most


def test_without_labels_only_the_counts_decide(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60))), (2, "short")], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in quality.verdicts(docs, model).collect()} == {1: True, 2: False}


def test_a_text_is_judged_alone():
    """Neighbours in a batch add nothing to a text's probability."""
    draw = np.random.default_rng(3)
    model = quality.QualityModel(draw.standard_normal(2 * quality.BUCKETS), 1.0, 0.0)
    texts = ["a text", "b", "", "é", "many words in a text", None]
    alone = [model.probability(*text_bytes(pa.array([t], pa.string())))[0] for t in texts]
    for order in (range(6), reversed(range(6))):
        order = list(order)
        found = model.probability(*text_bytes(pa.array([texts[i] for i in order])))
        assert found == pytest.approx([alone[i] for i in order], abs=1e-12)


def test_empty_tables_and_long_texts(spark):
    documents = spark.createDataFrame([(1, "some words " * 120_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(documents.limit(0), labels)
    assert quality.verdicts(documents.limit(0), model).count() == 0
    assert quality.verdicts(documents, model).first().n_words == 240_000
