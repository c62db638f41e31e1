"""Ranked search equals scoring every document for every item."""

import math
import random
import re

import numpy as np
import pytest

from sensorlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(documents, items, top=10):
    found = [(i, terms_of(text)) for i, text in documents]
    found = [(i, terms) for i, terms in found if terms]
    total = sum(len(terms) for _, terms in found)
    result = []
    for item_id, text in items:
        scores = []
        wanted = set(terms_of(text))
        df = {t: sum(t in terms for _, terms in found) for t in wanted}
        for doc_id, terms in found:
            m = 10 + 90 * len(terms) * len(found) // total
            score = 0
            for t in wanted:
                tf = terms.count(t)
                weight = math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


def made_up_texts(count):
    draw = random.Random(2)
    words = [f"{'W' if n % 3 else 'É'}{n}" for n in range(150)]
    weights = [1 / (n + 1) for n in range(150)]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, weights, k=draw.randint(1, 60))) for _ in range(count)]
    return [*texts, *texts[:20], *[texts[0]] * 30, None, "", " .,"]


def test_ranking_equals_scoring_all(spark):
    texts = made_up_texts(700)
    documents = list(enumerate(texts))
    items = [(n, text) for n, text in enumerate([*texts[:15], "w1 W2 é3 É3", "unknown terms", "", None])]
    rows = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, terms string").repartition(3)
    found = search.best_documents(rows, spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_ranking(documents, items)


@pytest.mark.parametrize("leaf", [1, 5, 64])
def test_tree_search_equals_scoring_all(leaf, monkeypatch):
    monkeypatch.setattr(search, "LEAF", leaf)
    draw = np.random.default_rng(4)
    held = [np.flatnonzero(draw.random(40) < 0.7 / np.sqrt(np.arange(1, 41))) for _ in range(500)]
    held = [h if len(h) else np.array([39]) for h in held] + [np.arange(3)] * 50
    first = np.append(0, np.cumsum([len(h) for h in held]))
    terms, length = np.concatenate(held), draw.integers(10, 500, len(held))
    counts = draw.integers(1, 20, len(terms))
    tree = search.TermTree(np.arange(len(held)), length, first, terms, counts)
    adds = search.damped(counts, np.repeat(length, np.diff(first)))
    for _ in range(30):
        weights = np.where(draw.random(40) < 0.2, draw.integers(1, 5000, 40), 0)
        scores = np.add.reduceat(weights[terms] * adds, first[:-1])
        found = scores > 0
        want = search.highest(scores[found], np.flatnonzero(found), 10)
        nothing = np.empty(0, np.int64)
        assert [x.tolist() for x in tree.search(weights, (nothing, nothing), 10)] == [x.tolist() for x in want]


def test_items_in_blocks(spark):
    texts = made_up_texts(700)
    documents = list(enumerate(texts))
    items = [(n, texts[n]) for n in range(8)]
    blocks = spark.createDataFrame(documents, "doc_id long, text string")
    search_chars = sum(len(t) for _, t in items) // 3
    whole = search.best_documents(blocks, spark.createDataFrame(items, "item_id long, text string"))
    before, search.ITEM_CHARS = search.ITEM_CHARS, search_chars
    try:
        parts = search.best_documents(blocks, spark.createDataFrame(items, "item_id long, text string"))
        assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    finally:
        search.ITEM_CHARS = before


def test_empty_tables_and_missing_ids(spark):
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    documents = spark.createDataFrame([(None, "One"), (5, "one"), (None, None)], "doc_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in search.best_documents(documents, items).orderBy("rank").collect()]
    assert found == [("a", 1, 5), ("a", 2, None)]
    assert search.best_documents(documents.limit(0), items).count() == 0
    assert search.best_documents(documents, items.limit(0)).count() == 0
