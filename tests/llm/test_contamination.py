"""Contamination equals a plain search for every item window in every text."""

import random
import re

import pytest

from sensorlake.llm.contamination import clean_documents, shared_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(text, items, window=10):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item))
        size = min(window, len(own))
        if not size:
            continue
        for begin in range(len(own) - size + 1):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[begin : begin + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), hit, found


def texts_and_items():
    draw = random.Random(5)
    letters = ["a", "B", "é", "É", "x1", "中文", "K"]
    items = [(n, " ".join(draw.choices(letters, k=draw.choice([11, 14, 25])))) for n in range(12)]
    items += [(12, "Lone"), (13, "three little-words"), (14, None), (15, " ,. "), (3, items[3][1]), (16, items[3][1])]
    texts = [None, "", " \n", "lone", "a lone, Three LITTLE words", "three little", items[5][1], items[5][1].swapcase()]
    for _ in range(60):
        parts = [" ".join(draw.choices(letters, k=draw.randrange(30))) for _ in range(3)]
        parts.insert(draw.randrange(4), items[draw.randrange(12)][1].replace(" ", draw.choice([" ", "\t-", "_"])))
        texts.append(draw.choice([" ", ", ", "\n"]).join(parts))
    return texts, items


def test_hits_equal_plain_search(spark):
    texts, items = texts_and_items()
    rows = [(n if n % 7 else None, text, n) for n, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, passage long").repartition(3)
    found = shared_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.document.passage, r.n_words, sorted(r.hit_words), sorted(r.item_ids)) for r in found.collect())
    want = []
    for n, text in enumerate([*texts, texts[-1]]):
        count, hit, ids = expected(text, items)
        want.append((min(n, len(texts) - 1), count, sorted(hit), sorted(ids)))
    assert got == sorted(want)
    assert sum(bool(hit) for _, _, hit, _ in want) > 50


def test_documents_or_shared_words_are_removed(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, f"Before, {item}! After.", "x"), (2, "clean text", None), (3, None, None), (2, "clean text", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string")
    items = spark.createDataFrame([(0, item)], "item_id long, text string")
    kept = clean_documents(documents, items)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    cut = {r.doc_id: r.text for r in clean_documents(documents, items, whole=False).collect()}
    assert cut == {1: "Before! After.", 2: "clean text", 3: None}


@pytest.mark.parametrize("n_items", [0, 1])
def test_empty_tables(spark, n_items):
    items = spark.createDataFrame([(0, "a b")][:n_items], "item_id long, text string")
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [len(r.hit_words) for r in shared_passages(documents, items).collect()] == [2 * n_items]
    assert shared_passages(documents.limit(0), items).count() == 0


def test_text_beyond_a_million_characters(spark):
    item = " ".join(f"word{n}" for n in range(10))
    text = "filler text " * 100_000 + item
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = shared_passages(documents, spark.createDataFrame([(0, item)], "item_id long, text string")).first()
    assert sorted(found.hit_words) == list(range(200_000, 200_010))
