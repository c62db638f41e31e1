"""Formatting round trips, on made-up chat turns."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorlake.llm import chat

TRICKY = st.text(st.sampled_from("<[\\|/s>INST]turnbodyé\n")) | st.lists(
    st.sampled_from(["<|end|>", "<\\|body|>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", " ok "])).map("".join)


@given(TRICKY, TRICKY)
def test_turns_read_back_exactly(role, text):
    formatted, start, length, attached = chat.format_turn(role, text, None)
    assert chat.read_turn(formatted) == (role, text)
    assert formatted.count("<|") == 3 and "</s>" not in formatted and "[INST]" not in formatted
    assert (start, length, attached) == (len(chat.TURN + chat.escape(role) + chat.BODY), 0, [])


# The turns below are made up for the test.
ROWS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi"), (1, 2, "user", None), (1, 3, "assistant", "é <|end|>"),
    (2, 0, "system", ""), (3, None, "assistant", "x"), (3, 0, None, "y"), (None, 0, "assistant", "z"), (3, 0, None, "y"),
]


def test_digests_of_whole_conversations(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.formatted_conversations(rows.repartition(4)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, r in found.items():
        turns = sorted((x for x in ROWS if x[0] == conv_id), key=lambda x: (x[1] is not None, x[1] or 0))
        loss = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        every = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.formatted_chars > len(every)


def test_parts_become_ordered_placeholders(spark):
    parts = [{"type": "text", "text": "see <|", "ref": None, "units": None}, {"type": "image", "text": None, "ref": "a.png", "units": 4},
             None, {"type": "audio", "text": None, "ref": "b.wav", "units": None}, {"type": "document", "text": None, "ref": None, "units": 2}]
    rows = spark.createDataFrame([(1, 0, "user", "unused", parts)], f"conv_id long, turn int, role string, text string, parts {chat.PARTS}")
    row = chat.format_turns(rows).first()
    assert chat.read_turn(row.formatted)[1] == "see <|<|image_1|><|audio_2|><|document_3|>"
    assert [tuple(a) for a in row.attachments] == [("<|image_1|>", "a.png", 1024), ("<|audio_2|>", "b.wav", 25), ("<|document_3|>", None, 1200)]
    assert row.n_tokens_attached == 2249
    assert chat.formatted_conversations(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        chat.Flattener().visit({"type": "video"})
