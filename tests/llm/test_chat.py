"""Formatting conversations: exact round trips, loss spans, and templates that rewrite history."""

import hashlib

from cardwatch.llm import chat

#: Made-up turns for this test; some hold the template's own control strings.
TURNS = [
    (1, 1, "assistant", r"\### Assistant: </turn> ok"),
    (1, 0, "user", "#### a </turn>\n<\\/turn> \\"),
    (1, 2, "assistant", ""),
    (2, 0, "sys:tem", None),
    (2, 1, None, "### user: x"),
    (2, 1, None, "### user: x"),
    (None, 0, "assistant", "é👍 </"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_loss(spark):
    got = {r.conv_id: r for r in chat.digests(chat.format_conversations(frame(spark, TURNS))).collect()}
    assert set(got) == {1, 2, None}
    for conv, row in got.items():
        turns = sorted((t, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert not row.rewrites_history


def test_control_strings_occur_only_as_marks():
    text = chat.marked_turns([("user", "######## </turn> </turn>")] * 3)
    assert text.count("###") == text.count("</turn>") == 3


def test_template_that_rewrites_history(spark):
    def drops_old_system(turns):
        return "|".join(t for r, t in turns if r != "system" or len(turns) == 1)

    rows = [(1, 0, "system", "rules"), (1, 1, "assistant", "hello"), (2, 0, "user", "a"), (2, 1, "assistant", "b")]
    got = {r.conv_id: r for r in chat.format_conversations(frame(spark, rows), drops_old_system).collect()}
    assert got[1].rewrites_history and not got[1].loss
    assert not got[2].rewrites_history and [tuple(s) for s in got[2].loss] == [(2, 3)]


def test_no_conversations(spark):
    assert chat.digests(chat.format_conversations(frame(spark, []))).count() == 0
