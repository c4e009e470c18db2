"""Formatted chats read back exactly.  All turns here are made up for the tests."""

import hashlib

from citypicks.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, text_length int"


def check(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    examples = chat.expand_replies(df)
    got = {r.conv_id: r for r in chat.digest(examples).collect()}
    convs = {}
    for c, t, role, text in rows:
        convs.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    assert set(got) == set(convs)
    for c, turns in convs.items():
        turns.sort()
        said = "".join(t for _, r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    return examples.orderBy("conv_id", "position").collect()


def test_examples(spark):
    out = check(spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "so"), (1, 3, "assistant", "no"), (1, 4, "user", "bye")])
    assert [(e.position, e.text[e.loss_start:e.loss_end]) for e in out] == [(1, "yes"), (3, "no"), (4, "")]
    assert out[0].text == "<|turn user|>hi<|end|><|turn assistant|>yes<|end|>"


def test_control_strings_and_odd_rows(spark):
    nasty = ["<|end|>", "\\", "\\\\<|", "<\\|end|\\>", "<|>", "|>|>\\", "<|turn assistant|>x<|end|>", "\n\r é😀", "", None, "$1 \\$1"]
    rows = [(c, t, role, text) for c in range(3) for t, text in enumerate(nasty) for role in [["user", "assistant"][(t + c) % 2]]]
    rows += [(7, None, None, None), (7, None, "assistant", "a"), (8, 1, "assistant", "same"), (8, 1, "assistant", "same"), (9, 0, "a|>b<|", "x")]
    rows += [(None, 0, "user", "no id"), (10, 0, "user", "x" * 200_000 + "\\"), (10, 1, "assistant", "<|" * 50_000)]
    check(spark, rows)


def test_no_rows(spark):
    assert chat.expand_replies(spark.createDataFrame([], SCHEMA)).collect() == []
