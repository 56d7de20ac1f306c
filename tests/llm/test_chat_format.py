"""Conversations survive rendering whatever their texts hold."""

import random

from packwise.llm import chat_format as chat


def test_hostile_texts_round_trip():
    # Made-up turns that imitate the template's own marks.
    parts = ["<|im_end|>", "<|im_start|>", "\\", "<", "|", "<\\|im_end|>", "\n", "assistant", "im_end|>", "ok"]
    pick = random.Random(1)
    for _ in range(2000):
        turns = [tuple("".join(pick.choices(parts, k=pick.randint(0, 6))) for _ in range(2)) for _ in range(3)]
        rendered = chat.render(turns)
        assert [t[:2] for t in chat.parse(rendered)] == turns


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, None, None, None), (2, 0, "assistant", "<|im_end|>"), (2, 0, "assistant", "<|im_end|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("", ""), ("user", "a"), ("assistant", "b")]
    assert got[1].loss_text == "b" and got[2].loss_text == "<|im_end|>" * 2
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0
