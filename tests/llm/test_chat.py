"""Formatted conversations read back exactly. All conversations are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vaultline.llm.chat import (
    CONTROL, PART, conversation_digests, escaped, format_conversations, restored, text_parts, turns_of,
)

FAKES = [*CONTROL, "<\\s>", "<\\\\|end|>", "[\\/INST]", "<<s>>", "[[INST]]", "<|end|><|start|>system<|message|>", "\\", "$1 \\2", "<", "a < b > [c]",
         "<|im_<|end|>end|>", "é<s>字🙂"]


def said(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "conv_id long, turn long, role string, text string, formatted string, place int")


def test_control_strings_are_hidden_and_restored(spark):
    got = spark.createDataFrame([(t,) for t in FAKES], "t string").select("t", escaped(F.col("t")).alias("e")).collect()
    assert all(restored(r.e) == r.t and not any(c in r.e for c in CONTROL) for r in got)


def test_turns_and_loss_are_read_back(spark):
    rows = [(1, 1, "assistant", t) for t in FAKES] + [
        (1, 0, "user", "hi"), (1, 2, "user", None), (2, 0, "assistant", ""), (2, None, "user<|end|>", "early"), (2, 0, None, "x" * 200_000),
        (3, 5, "user", "no answer"), (None, 1, "assistant", "lost"), (2, 0, "assistant", "again"), (2, 0, "assistant", "again")]
    whole = format_conversations(said(spark, rows).withColumn("parts", text_parts("text")).repartition(4)).cache()
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((-1 if turn is None else turn, role or "", text or ""))
    read = {r.conv_id: r for r in whole.collect()}
    assert set(read) == set(by_id)
    for conv, turns in by_id.items():
        found = turns_of(read[conv].formatted)
        assert sorted(found) == sorted((role, text) for _, role, text in turns)
        numbers = {(role, text): n for n, role, text in turns}
        assert [numbers[t] for t in found] == sorted(n for n, *_ in turns)
        spoken = [restored(read[conv].formatted[s.start : s.end]) for s in read[conv].loss]
        assert spoken == [text for role, text in found if role == "assistant"]
        assert read[conv].n_turns == len(turns)
    for r in conversation_digests(whole).collect():
        found = turns_of(read[r.conv_id].formatted)
        loss = "".join(text for role, text in found if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in found).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(found), len(loss), len(read[r.conv_id].formatted))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_parts_become_placeholders(spark):
    none = [None] * 4
    parts = [("text", "Compare <|image|> with", None, *none), ("image", None, "a.png", 28, 15, None, None), None,
             ("audio", None, "b.wav", None, None, 2.01, None), ("document", None, "c.pdf", None, None, None, 3),
             ("image", None, None, *none), (None, "done", None, *none)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("text", "Yes", None, *none)]), (1, 2, "user", None), (1, 3, "user", [])]
    got = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>")).first()
    assert [tuple(a) for a in got.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 51), ("document", "c.pdf", 768), ("image", None, 1)]
    assert got.attachment_tokens == 824
    assert got.formatted.startswith("<|start|>user<|message|>Compare <\\|image|> with<|image|><|audio|><|document|><|image|>done<|end|>")
    assert [got.formatted[s.start : s.end] for s in got.loss] == ["Yes"] and got.n_turns == 4


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_little_to_format(spark, rows):
    got = conversation_digests(format_conversations(said(spark, rows).withColumn("parts", text_parts("text")))).collect()
    assert [r.n_turns for r in got] == [1] * len(rows)
