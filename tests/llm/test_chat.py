import hashlib

from feedloom.llm.chat import chat_digests, format_chats, read_chats


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Chats made up for this test.
CHATS = {
    1: [("user", "hi"), ("user", "again"), ("assistant", "yes"), ("assistant", ""), ("user", "bye")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\|end|> <|end|><|next|>\\<|start|>$1 \\ <<SYS>> <s")],
    3: [("assistant", None), (None, "é🙂\n")],
    4: [("<|message|>", "a\n\nb")],
    5: [("assistant", "x" * 100_000)] * 3,
}


def test_reading_back_restores_turns_and_loss_text(spark):
    rows = [(c, i, role, text, "formatted") for c, chat in CHATS.items() for i, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, formatted string")
    chats = {r.conv_id: r for r in read_chats(format_chats(turns)).collect()}
    digests = {r.conv_id: r for r in chat_digests(turns).collect()}
    for c, chat in CHATS.items():
        chat = [(role or "", text or "") for role, text in chat]
        assert [tuple(t) for t in chats[c].turns] == chat
        loss = "".join(text for role, text in chat if role == "assistant")
        d = digests[c]
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(chat), len(loss), len(chats[c].formatted))
        assert d.turns_sha256 == _sha("".join(f"{r}\n{t}\n" for r, t in chat))
        assert d.loss_sha256 == _sha(loss)
    assert chats[1].formatted.count("<|start|>") == 3  # neighbours of one role share a block
    assert chat_digests(turns.limit(0)).count() == 0
