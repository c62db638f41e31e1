"""SimHash groups against a plain implementation that compares all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorlake.llm import simhash
from sensorlake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 else f"W{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 150))) for _ in range(120)]
    for text in texts[:60]:
        changed = text.split(" ")
        changed[len(changed) // 2] = "other"
        texts += [" ".join(changed), text.replace("w", "W").replace(" ", " \n\t")]
    return [*texts, None, "", "  \n", "one", "one two", "a b c d", *["same text again"] * 30]


def test_groups_equal_all_pairs_comparison(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    marks = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3]
    groups = plain_groups(near, range(len(marks)))
    assert len(set(groups.values())) < len(texts) - 60
    found = {r.doc_id: r for r in simhash.near_duplicates(docs.repartition(5)).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == dict(enumerate(marks))
    assert {i: r.component_id for i, r in found.items()} == groups
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("spread", [4, 12, 40])
def test_trie_join_connects_what_all_pairs_connect(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, spread, (4, 150, 2)).astype(np.uint64)
    keys = np.unique((centres[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel())
    found = [p for i, j in simhash.close_pairs(keys, 3, 48) for p in zip(i.tolist(), j.tolist(), strict=True)]
    near = [(i, j) for i in range(len(keys)) for j in range(i) if int(keys[i] ^ keys[j]).bit_count() <= 3]
    assert plain_groups(found, range(len(keys))) == plain_groups(near, range(len(keys)))


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(0, 200)]
    hub = [(1000, 1001 + i) for i in range(300)]
    edges = spark.createDataFrame([*chain, *hub, (5000, 5000), (None, 3)], "a long, b long").repartition(40)
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {1001 + i: 1000 for i in range(300)}
    assert connected_components(edges.filter(F.lit(False))).count() == 0
