"""Passage removal against a plain count of every window, for small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from sensorlake.llm import substrings

SIZE = substrings.WINDOW


def plain_report(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + SIZE] for t in raw for i in range(len(t) - SIZE + 1))
    result = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - SIZE + 1):
            if seen[t[i : i + SIZE]] > 1:
                gone[i : i + SIZE] = b"\1" * SIZE
        left = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return result


def made_up_texts():
    rng = random.Random(11)

    def words(n):
        return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(n))

    passages = [words(n) for n in (30, 60, 200)] + ["x" * SIZE, "x" * (SIZE - 1)]
    texts = [words(rng.randint(5, 300)) for _ in range(40)]
    texts += [words(rng.randint(0, 30)) + p + words(rng.randint(0, 30)) for p in passages for _ in range(4)]
    for text in texts[:25]:
        cut = rng.randrange(len(text))
        texts.append(text[:cut] + "#" + text[cut + 1 :])
    texts += [texts[0]] * 30 + ["ab " * 400, "ab " * 90, "na" * 3000, None, "", "short"]
    exact = words(80).encode()[:SIZE].decode("utf-8", "ignore").ljust(SIZE)[:SIZE]
    return [*texts, exact, "?" + exact[:-1], "!" + exact + "!"]


@pytest.mark.parametrize("held", [1 << 20, 50])
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, held):
    monkeypatch.setattr(substrings, "GROUP_ROWS", held)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = substrings.removal_report(docs.repartition(7)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(plain_report(texts)))


def test_shortened_documents_keep_their_columns(spark):
    twice = "é" * SIZE
    docs = spark.createDataFrame([(1, twice + "one", "x", 5), (2, "z" + twice, "y", 6), (3, None, "v", 7), (None, twice, "w", 8)],
                                 "doc_id long, text string, runs string, id int")
    kept = {r.id: tuple(r) for r in substrings.without_repeats(docs).collect()}
    assert kept == {5: (1, "one", "x", 5), 6: (2, "z", "y", 6), 7: (3, None, "v", 7), 8: (None, twice, "w", 8)}


def test_empty_table(spark):
    assert substrings.removal_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id_and_long_texts(spark):
    passage = " ".join(f"passage{n}" for n in range(60))
    filler = " ".join(f"filler{n}" for n in range(150_000))
    texts = [f"one {passage} end", f"another text {passage}", "short", f"{filler} {passage}"]
    documents = spark.createDataFrame([(7, t, 1) for t in texts], "doc_id long, text string, repeated_runs int")
    kept = substrings.without_repeats(documents)
    assert kept.columns == documents.columns
    assert sorted(len(r.text) for r in kept.collect()) == sorted(len(t) - (len(passage) + 1) * (passage in t) for t in texts)
