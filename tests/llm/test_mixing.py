"""Targets against step-by-step resharing, and the sample against its targets."""

import random
from collections import Counter

import pytest

from sensorlake.llm import mixing


def reshared(sizes):
    """Share by weight, fix what is above its bound, and share the rest again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def made_up_rows():
    rng = random.Random(9)
    sources = ["b"] * 900 + ["a"] * 80 + ["é"] * 200 + [None] * 150 + ["z"] * 3 + ["~"] * 30
    rows = [(i, " ".join("w" * rng.randint(1, 400)), s, "x") for i, s in enumerate(sources)]
    return rows + [(5000, None, "a", "x"), (5001, "", None, "x"), (5002, " \n", "void", "x")]


def test_sources_come_near_their_targets(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = {r.doc_id: r for r in mixing.mix(docs.repartition(6)).collect()}
    assert found == {r.doc_id: r for r in mixing.mix(docs.repartition(3)).collect()}
    sizes, taken = Counter(), Counter()
    for i, text, source, _ in rows:
        assert found[i].size == len((text or "").split())
        assert found[i].taken == found[i].copies * found[i].size and found[i].copies <= 3
        sizes[source] += found[i].size
        taken[source] += found[i].taken
    targets = reshared(dict(sizes))
    for i, _, source, _ in rows:
        assert found[i].source_size == sizes[source]
        assert found[i].target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 60)
    repeated = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert repeated == {i: r.copies for i, r in found.items() if r.copies}


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_documents_without_an_id_and_clashing_columns(spark):
    rows = [(None, f"{'w ' * n}", "a", n) for n in range(1, 40)] + [(n, "w " * 20, "b", n) for n in range(100, 130)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    taken = Counter(r.copies for r in mixed.collect() if r.doc_id is None)
    assert sum(taken[n] * n for n in range(1, 40)) == pytest.approx((780 + 600) / 3, abs=40)
