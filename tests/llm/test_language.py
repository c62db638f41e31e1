"""Language trees: exact code lengths, and accuracy on rows kept from training."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from sensorlake.llm import language
from sensorlake.llm.text import text_bytes


def made_up_rows():
    rng = random.Random(4)
    kinds = {"aa": ["the", "river", "stone", "and", "walls"], "bb": ["der", "fluß", "und", "stein", "mauer"], "cc": ["río", "piedra", "los", "muros"]}
    return [(i, " ".join(rng.choices(kinds[k], k=rng.randint(3, 60))).title(), k) for i, k in enumerate(rng.choices(list(kinds), k=300))]


def plain_length(training, text):
    """Code length by walking from the longest context to the shortest."""
    padded = [b"\0" * 3 + t.lower().encode() for t in training]
    follow = {}
    for t in padded:
        for i in range(3, len(t)):
            for n in range(4):
                follow.setdefault(t[i - n : i], Counter())[t[i]] += 1
    bits, t = 0.0, b"\0" * 3 + text.lower().encode()
    for i in range(3, len(t)):
        for n in (3, 2, 1, 0, None):
            if n is None:
                bits += 8
                break
            seen = follow.get(t[i - n : i])
            if seen:
                total = sum(seen.values()) + len(seen)
                if t[i] in seen:
                    bits -= math.log2(seen[t[i]] / total)
                    break
                bits -= math.log2(len(seen) / total)
    return bits


def test_code_lengths_follow_the_trees(spark, monkeypatch):
    monkeypatch.setattr(language, "MIN_CONTEXT_COUNT", 1)
    rows = made_up_rows()[:80]
    trees = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    import pyarrow as pa

    texts = ["the river", "Stein", "", "xyz the", "und"]
    found = trees.code_lengths(*text_bytes(pa.array(texts)))
    for k, name in enumerate(trees.languages):
        training = [t for i, t, lang in rows if lang == name and crc32(str(i).encode()) % 4 != 2]
        assert found[:, k] == pytest.approx([plain_length(training, t) for t in texts], rel=1e-4)


def test_held_out_accuracy_and_odd_texts(spark):
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 34 !", None), (1003, "ß", None), (1004, "río " * 9000, "cc")]
    docs = spark.createDataFrame(made_up_rows() + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs)).collect()}
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert (found[1003].lang_pred, found[1004].lang_pred) == ("bb", "cc")
    unseen = [found[i].lang_pred == lang for i, _, lang in made_up_rows() if crc32(str(i).encode()) % 4 == 2]
    assert all(found[i].held_out == (crc32(str(i).encode()) % 4 == 2) for i in found)
    assert len(unseen) > 50 and np.mean(unseen) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.train(docs)).first().lang_pred == "und"


def test_clashing_columns_empty_tables_and_long_texts(spark):
    rows = [(n, "ein langer Satz " * 5, "de", "x") for n in range(20)] + [(99, "ein Satz " * 150_000, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    trees = language.train(documents)
    found = {r.doc_id: r.lang_pred for r in language.identify(documents, trees).collect()}
    assert set(found.values()) == {"de"} and len(found) == 21
    assert language.identify(documents.limit(0), trees).count() == 0
