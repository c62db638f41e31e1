"""Token files round trip: grammars expand to the ids they were made from, whole and in part."""

import random
import zlib

import numpy as np
import pytest

from sensorlake.llm import encoding, token_files


def made_up_ids(kind, rng):
    if kind == "repeats":
        return np.tile(rng.integers(0, 50, 40), 300)
    if kind == "one id":
        return np.full(5000, 7)
    return rng.integers(0, {"few": 9, "many": 50_000}[kind], 20_000)


@pytest.mark.parametrize("kind", ["repeats", "one id", "few", "many"])
def test_grammar_round_trip(kind):
    ids = made_up_ids(kind, np.random.default_rng(1)).astype(np.uint32)
    payload = token_files.compress(ids, np.arange(0, len(ids), 997), 50_257)
    assert np.array_equal(token_files.expand(payload), ids)
    for start, stop in [(0, 1), (5, 5), (17, 1803), (996, 998), (len(ids) - 1, None), (len(ids) - 3, len(ids))]:
        assert np.array_equal(token_files.expand(payload, start, stop), ids[start:stop])
    if kind in ("repeats", "few"):
        assert len(payload) < 1.6 * len(ids)
    assert len(token_files.expand(token_files.compress(ids[:1], np.array([0]), 50_257))) == 1


@pytest.mark.parametrize("shard", [1 << 20, 300])
def test_documents_come_back_in_order(spark, tmp_path, monkeypatch, shard):
    monkeypatch.setattr(token_files, "SHARD_IDS", shard)
    rng = random.Random(8)
    texts = [None, "", "<|endoftext|> a"] + [" ".join(rng.choices(["some", "made", "up", "words!"], k=rng.randint(1, 90))) for _ in range(150)]
    rows = [(i * 3 - 20, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, part int")
    source = encoding.read_tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs.repartition(5), source, f"{tmp_path}/files")
    found = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, f"{tmp_path}/files").collect()}
    tokenizer, start = encoding.ChunkEncoder(source).tokenizer, 0
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(found) == len(rows)
    token_files.write_token_files(docs.limit(0), source, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
