"""Senders, transcripts, validation and record conversions on hand-written messages."""

import pytest
from pyspark.sql import functions as F

from gavel.functions import messages as M
from gavel.operators import records

MSGS = "array<struct<sender:string,text:string>>"


def chats(spark, lists, bio=None):
    rows = [(i, m, bio) for i, m in enumerate(lists)]
    return spark.createDataFrame(rows, f"row_idx long, messages {MSGS}, bio string")


@pytest.mark.parametrize("role,sender", [
    ("user", "human"), (" User", "human"), ("HUMAN", "human"), ("assistant", "model"),
    ("gpt", "model"), ("Model ", "model"), ("system", "system"), ("tool", None),
    ("narrator", None), ("bot", None), ("", None), (None, None),
])
def test_normalize_sender(spark, role, sender):
    df = spark.createDataFrame([(role,)], "r string")
    assert df.select(M.normalize_sender("r").alias("s")).first().s == sender


TRANSCRIPTS = [
    ([("system", "S"), ("human", "H"), ("model", "M")], "S\nUser: H\nModel: M", "User: H", "M"),
    ([("model", "M"), ("human", "H")], "Model: M\nUser: H", "Model: M", "H"),
    ([("human", "H"), ("system", "S")], "User: H\nS", "User: H", "S"),
    ([("model", "M")], "Model: M", "", "M"),
]


def test_transcripts_and_bio_split(spark):
    df = chats(spark, [[{"sender": s, "text": t} for s, t in m] for m, *_ in TRANSCRIPTS], bio="B")
    out = records.split_last_reply(df.withColumn("full", M.render_transcript("messages", True)))
    got = sorted((r.row_idx, r.full, r.history, r.reply) for r in out.collect())
    assert got == [(i, f, h, r) for i, (_, f, h, r) in enumerate(TRANSCRIPTS)]


def test_empty_transcript(spark):
    df = chats(spark, [[]])
    assert df.select(M.render_transcript("messages", True).alias("t")).first().t == ""


def test_chat_validation(spark):
    # Made-up message lists for the test.
    lists = [
        [{"sender": "human", "text": "q"}, {"sender": "model", "text": "a"}],
        [],
        None,
        [{"sender": None, "text": "q"}, {"sender": "model", "text": "a"}],
        [{"sender": "human", "text": None}, {"sender": "model", "text": "a"}],
        [{"sender": "model", "text": "a"}, {"sender": "human", "text": "q"}],
        [{"sender": "human", "text": "q"}],
        [{"sender": "human", "text": ""}, {"sender": "model", "text": ""}],
    ]
    out = records.validate_chat(chats(spark, lists)).orderBy("row_idx").collect()
    assert [r.valid for r in out] == [True, False, False, False, False, False, False, True]
    assert all((r.reason is None) == r.valid for r in out)
    rp = records.validate_roleplay(chats(spark, lists, bio="B")).orderBy("row_idx").collect()
    assert [r.valid for r in rp] == [True, False, False, False, False, True, True, True]


def test_to_instruct(spark):
    # Made-up chats for the test.
    lists = [
        [{"sender": "human", "text": "q"}, {"sender": "model", "text": "a"},
         {"sender": "human", "text": "later"}],
        [{"sender": "system", "text": "S"}, {"sender": "human", "text": "q"},
         {"sender": "model", "text": "a1"}, {"sender": "human", "text": "q2"},
         {"sender": "model", "text": "a2"}],
        [{"sender": "system", "text": "S"}, {"sender": "model", "text": "a"}],
    ]
    out = records.to_instruct(chats(spark, lists)).orderBy("row_idx").collect()
    assert [(r.instruction, r.input, r.output) for r in out] == [
        ("q", None, "a"),
        ("S\nUser: q\nModel: a1\nUser: q2", None, "a2"),
        ("S", None, "a"),
    ]


def test_to_chat_merges_request_and_keeps_bad_records(spark):
    df = spark.createDataFrame([("Add.", "1 2", "3"), ("Hi", None, "Hello"), ("Ask", None, None)],
                               "instruction string, input string, output string")
    out = records.to_chat(df).collect()
    assert sorted([[tuple(m) for m in r.messages] for r in out], key=str) == sorted([
        [("human", "Add.\n\n1 2"), ("model", "3")],
        [("human", "Hi"), ("model", "Hello")],
        [("human", "Ask"), ("model", None)],
    ], key=str)


def test_group_turns_keeps_gaps_and_collapses_replays(spark):
    rows = [("d", "c1", 0, "user", "q"), ("d", "c1", 2, "assistant", "a"),
            ("d", "c1", 2, "assistant", "a"), ("d", "c1", 5, "tool", None)]
    df = spark.createDataFrame(rows, "dataset string, conv_ref string, turn_no int, speaker string, utterance string")
    out = records.group_turns(df.withColumn("sent_at", F.current_timestamp())).first()
    assert out.n_turns == 3
    assert [tuple(m) for m in out.messages] == [("human", "q"), ("model", "a"), (None, None)]


def test_turn_pairs(spark):
    # Made-up conversation rows for the test.
    rows = [(1, 0, "system", "sys"), (1, 1, "user", "u1"), (1, 2, "assistant", "a1"),
            (1, 3, "assistant", "a-no-user"), (1, 4, "user", "u2"), (1, 5, "assistant", "a2"),
            (2, 0, "user", "v"), (2, 1, "assistant", "w"), (2, 1, "assistant", "w")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = sorted(tuple(r) for r in records.turn_pairs(df).collect())
    assert out == [
        ("1:2", 1, 2, "u1", "sys", "a1"),
        ("1:5", 1, 5, "u2", "sys", "a2"),
        ("2:1", 2, 1, "v", None, "w"),
    ]


def test_turn_pairs_take_the_lowest_system_turn_and_a_null_turn_last(spark):
    rows = [(1, None, "system", "only one"), (2, None, "system", "late"), (2, 4, "system", "early"), (2, 9, "system", "x")]
    rows += [(c, t, role, role) for c in (1, 2) for t, role in enumerate(("user", "assistant"))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.input for r in records.turn_pairs(df).collect()} == {1: "only one", 2: "early"}
