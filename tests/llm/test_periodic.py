"""Periodic runs and collapsed texts against a plain search over all periods."""

import random
import re

from sensorlake.llm.periodic import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_text(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    draw = random.Random(11)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "b " * 40, "a b " * 3, "a b\n" * 4, "x " + "a a b " * 5 + "a a a a a a a"]
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(1, 4)):
            unit = draw.choices(["a", "b", "é", "中"], k=draw.choice([1, 2, 3, 5, 8, 13]))
            parts += (unit * 12)[: draw.randint(1, 12 * len(unit))] + draw.choices("abc", k=draw.randrange(5))
        texts.append(draw.choice([" ", "  ", "\n"]).join(parts))
    return texts


def test_runs_equal_plain_search(spark):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, text, i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, runs long").repartition(3)
    got = sorted((r.document.runs, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(documents).collect())
    want = []
    for i, text in enumerate([*texts, texts[-1]]):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        want.append((min(i, len(texts) - 1), len(words), runs, plain_text(words, runs)))
    assert got == sorted(want)
    assert sum(len(runs) for _, _, runs, _ in want) > 300
    assert periodic_runs(documents.limit(0)).count() == 0


def test_long_texts(spark):
    plain = " ".join(f"w{i}" for i in range(200_000))
    unit = " ".join(f"u{i}" for i in range(30_000))
    documents = spark.createDataFrame([(1, plain), (2, f"{plain} {' '.join([unit] * 5)} end")], "doc_id long, text string")
    found = {r.document.doc_id: r for r in periodic_runs(documents).collect()}
    assert found[1].runs == [] and found[1].collapsed == plain
    assert [tuple(r) for r in found[2].runs] == [(200_000, 150_000, 30_000)]
    assert found[2].collapsed == f"{plain} {unit} end"
