"""Turns of transcripts; all chats here are made up for the test."""

from __future__ import annotations

from wordloom.llm.transcripts import parse_transcripts, train_turn_model

CHATS = [
    [("system", "Setup: be kind"), ("user", "User: how far is it?"), ("assistant", "Assistant: not far\n\nten minutes"), ("user", "User: thanks")],
    [("user", "Human: is it late?"), ("assistant", "AI: no"), ("user", "Human: good\nbye"), ("assistant", "AI: bye")],
    [("user", "Zoe: hello?"), ("assistant", "Bot: hello"), ("user", "where are you?"), ("assistant", "Bot: here\nNote: always")],
]


def model(spark):
    rows = []
    for chat_id, chat in enumerate(CHATS * 5):
        lines = [(role, line, i == 0) for role, text in chat for i, line in enumerate(text.split("\n"))]
        rows += [(chat_id, at, line, role, opens) for at, (role, line, opens) in enumerate(lines)]
    return train_turn_model(spark.createDataFrame(rows, "conv_id long, position long, line string, role string, opens boolean"))


def test_roles_are_recovered(spark):
    transcripts = ["\n".join(text for _, text in chat) for chat in CHATS] + [None, " \n", "Q: lost?\nthen more\nA: found"]
    df = spark.createDataFrame(list(enumerate(transcripts)), "conv_id long, transcript string")
    got = {r.conv_id: r for r in parse_transcripts(df, model(spark)).collect()}
    for i, chat in enumerate(CHATS[:2]):
        assert [t.role for t in got[i].turns] == [role for role, _ in chat]
    assert got[0].turns[2].text == "not far\n\nten minutes"
    assert [t.role for t in got[2].turns][:2] == ["user", "assistant"]
    assert got[3].turns == got[4].turns == [] and got[3].rendered == ""
    assert got[5].rendered == "<|user|>\nlost?\nthen more\n<|end|>\n<|assistant|>\nfound\n<|end|>"
    assert parse_transcripts(df.limit(0), model(spark)).count() == 0
