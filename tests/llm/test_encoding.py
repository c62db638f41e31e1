"""Chunked encoding equals the tokenizer's own, for both kinds of tokenizer and any chunk length."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import encoding
from sensorlake.llm.text import text_bytes

ODD = [None, "", " ", "\n\n a", "a  b  c  d", "tab\t\tend \n", "don't  '  's I'll", "x<|endoftext|>y <|endoftext|> z",
       "ÀÉ é ΑΣ ß", "  lead", "trail  ", "\r\nline\r\n\r\n  two", "日本語 テキスト", "a" * 3000, "1234 5,6 ...!!", "🙂 🙂🙂",
       "<|startoftext|> a", "\x1c a\x85 b　 c"]


def made_up_texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé'1.!", k=rng.randint(1, 8))) for _ in range(200)]
    return ODD + ["".join(w + rng.choice([" ", " ", "  ", "\n", " \n", "\t"]) for w in rng.choices(words, k=200)) for _ in range(30)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cut_bits", [0, 2, 5])
def test_same_tokens_as_the_whole_text(spark, name, cut_bits):
    texts, source = made_up_texts(), encoding.read_tokenizer(name)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: tuple(r)[1:] for r in encoding.encoded_texts(docs.repartition(3), source, cut_bits).collect()}
    tokenizer = encoding.ChunkEncoder(source).tokenizer
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert found[i] == (len(ids), *digests), repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_joins_before_wide_blanks_do_not_depend_on_earlier_texts(name):
    source = encoding.read_tokenizer(name)
    texts = [f"end.{breaks}{mark}so" for breaks in ("\n", "\n\n", "\n\n\n\n\n", " \n \n") for mark in "«\u00a0「\u3000\u2003—"]
    for ordered in (texts, texts[::-1]):
        encoder = encoding.ChunkEncoder(source)
        assert encoder.encode(*text_bytes(pa.array(ordered))) == [encoder.whole(t) for t in ordered]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_need_no_new_joins(name):
    """Made-up words with 2000 different endings, alone and before stops."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvwxyzABCéß", k=rng.randint(1, 9))) + "".join(rng.choices("aeioumnrst", k=3)) for _ in range(2000)]
    texts = [" ".join(w + rng.choice(["", "", ",", ".", "!"]) for w in rng.sample(words, 300)) for _ in range(20)] + made_up_texts()[1:]
    encoder = encoding.ChunkEncoder(encoding.read_tokenizer(name), decodes=name.startswith("word"))
    plain = encoder.encode(*text_bytes(pa.array(texts[:20])))
    assert len(encoder.joins) < 100
    assert plain + encoder.encode(*text_bytes(pa.array(texts[20:]))) == [encoder.whole(t) for t in texts]


def test_stretches_grow_until_joins_agree():
    encoder = encoding.ChunkEncoder(encoding.read_tokenizer("byte_bpe_50k.json"))
    for text in ("internationalisation of words", "aaaa    bbbb", "don't stop"):
        for size in (1, 2, 3):
            pieces = [text[i : i + size] for i in range(0, len(text), size)]
            assert encoder._stitched(pieces, {1}) == encoder.whole(text)


def test_colliding_words_have_their_own_tokens():
    """Two made-up words whose polynomial hashes are equal for any odd base."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    encoder = encoding.ChunkEncoder(encoding.read_tokenizer("byte_bpe_50k.json"))
    texts = [f"x {word} y", f"x {other} y"]
    assert encoder.encode(*text_bytes(pa.array(texts))) == [encoder.whole(t) for t in texts]


def test_remembered_chunks_stay_within_their_memory():
    encoder = encoding.ChunkEncoder(encoding.read_tokenizer("word_bpe_49k.json"), remembered=100_000)
    for part in range(20):
        texts = [" ".join(f"w{part}x{n}" for n in range(size)) for size in (5, 100)]
        assert encoder.encode(*text_bytes(pa.array(texts))) == [encoder.whole(t) for t in texts]
        assert len(encoder.chunks) < 1900


def test_empty_tables_and_texts_beyond_a_slice(spark):
    source = encoding.read_tokenizer("word_bpe_49k.json")
    text = " ".join(f"word{n % 1000}, " for n in range(150_000))
    documents = spark.createDataFrame([(1, text), (1, None)], "doc_id long, text string")
    sizes = sorted(r.n_tokens for r in encoding.encoded_texts(documents, source).collect())
    assert sizes == [0, len(encoding.ChunkEncoder(source).tokenizer.encode(text, add_special_tokens=False).ids)]
    assert encoding.encoded_texts(documents.limit(0), source).count() == 0
