"""Vector groups against a comparison of all pairs."""

import math

import numpy as np
import pytest

from sensorlake.llm import embeddings


def made_up_vectors():
    rng = np.random.default_rng(12)
    base = rng.standard_normal((900, 24))
    close = base[:60] + 0.05 * rng.standard_normal((60, 24))
    chain = base[100] + np.cumsum(0.25 * rng.standard_normal((12, 24)), axis=0)
    dense = base[200] + 0.12 * rng.standard_normal((700, 24))
    rows = [(x.tolist(), i % 3) for i, x in enumerate(base)] + [(x.tolist(), i % 3) for i, x in enumerate(close)]
    rows += [(x.tolist(), 1) for x in chain] + [(x.tolist(), 2) for x in dense] + [(base[5].tolist(), 2)] * 40
    rows += [((2.5 * base[6]).tolist(), 0), (None, 1), ([], 1), ([0.0] * 24, 1), (base[7].tolist(), None), ([1.0, None], 0),
             ([math.nan] * 24, 0), ([math.inf, 1.0], 0), ([1.0, 0.0], 0), ([1.0, 0.1], 0), ([1e200, 1e199], 0), ([-0.0, 1.0], 1), ([0.0, 1.0], 1)]
    return [(i * 7 % 10_007, v, label) for i, (v, label) in enumerate(rows)]


@pytest.mark.parametrize("block", [512, 100])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rows = made_up_vectors()
    links, root = {i: set() for i, _, _ in rows}, {i: i for i, _, _ in rows}
    groups = {}
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            groups.setdefault((label, len(v)), []).append((i, np.array(v) / max(map(abs, v))))
    for members in groups.values():
        ids, x = np.array([i for i, _ in members]), np.stack([v for _, v in members])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= 0.93), strict=True):
            if a != b:
                links[int(ids[a])].add(int(ids[b]))
    for start in sorted(links):
        reached = [start] if root[start] == start else []
        while reached:
            for n in links[reached.pop()]:
                if root[n] > start:
                    root[n] = start
                    reached.append(n)
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(vectors.repartition(4)).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert {i: r.component_id for i, r in found.items()} == root
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def clusters_side_by_side():
    """Made-up vectors: pairs of clusters with cosines of about 0.98 inside and 0.94 across, among many single ones."""
    rng = np.random.default_rng(3)
    rows = list(rng.standard_normal((1500, 48)))
    for _ in range(6):
        axes = np.linalg.qr(rng.standard_normal((48, 42)))[0].T
        for side in (0, 1):
            rows += [np.sqrt(0.94) * axes[0] + 0.2 * axes[1 + side] + np.sqrt(0.02) * axes[3 + 19 * side + k] for k in range(19)]
    return [(i, v.tolist(), 1) for i, v in enumerate(rows)]


def test_links_behind_full_lists_join_groups(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "compared_groups", None)
    vectors = spark.createDataFrame(clusters_side_by_side(), "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.component_id, r.n_links) for r in embeddings.near_duplicates(vectors).collect()}
    assert found == {i: (i, 0) if i < 1500 else (1500 + (i - 1500) // 38 * 38, 37) for i in range(1500 + 6 * 38)}


def test_parts_of_one_tight_cluster_are_connected(spark):
    """Copies of one made-up vector with rounding noise, which no plane divides."""
    rng = np.random.default_rng(8)
    noisy = rng.standard_normal(16) + 1e-9 * rng.standard_normal((3000, 16))
    rows = [(i, i, "a", 16, v.tobytes()) for i, v in enumerate(noisy)]
    nodes = spark.createDataFrame(rows, "id long, root long, label string, size int, vector binary")
    groups = embeddings.connected_components(embeddings.first_graph(nodes).select("id", "other"))
    assert {r.root for r in groups.collect()} == {0}
    assert groups.count() == 2999


def test_all_vectors_are_compared_when_the_graph_never_suffices(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "MAX_ROUNDS", 1)
    monkeypatch.setattr(embeddings, "audited_recall", lambda *_: 0.0)
    monkeypatch.setattr(embeddings, "bridged", lambda graph, nodes, groups, threshold, turn: groups.limit(0))
    vectors = spark.createDataFrame(clusters_side_by_side(), "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.component_id for r in embeddings.near_duplicates(vectors).collect()}
    assert found == {i: i if i < 1500 else 1500 + (i - 1500) // 38 * 38 for i in range(1500 + 6 * 38)}


def test_empty_table(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_repeated_rows_each_get_one(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [0.0, 1.0], "a"), (3, None, "a"), (3, None, "a")]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [(1, 1, 1), (1, 1, 1), (2, 0, 2), (3, 0, 3), (3, 0, 3)]
