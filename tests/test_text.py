"""Request merge, echo removal and score extraction on hand-written rows."""

import pytest
from pyspark.sql import functions as F

from gavel.functions.text import extract_score, merge_request, strip_echo

# Made-up judge replies and the score each must give: the first unanchored "Score: N" (N in 0..5, maybe
# ".5"), case-sensitive apart from the first letter, exactly one space.
SCORE_CASES = [
    ("ok\nScore: 4", 4.0),
    ("score: 3.5", 3.5),
    ("Score: 0", 0.0),
    ("Score: 5.5", 5.5),
    ("Score: 10", 1.0),
    ("Score: 4.75", 4.0),
    ("Score: 4.55", 4.5),
    ("Score: 4/5", 4.0),
    ("Score: 3,5", 3.0),
    ("Score: 2 then Score: 5", 2.0),
    ("Score: 7 then Score: 3", 3.0),
    ("underscore: 2", 2.0),
    ("Score: 6", None),
    ("Score: -1", None),
    ("SCORE: 4", None),
    ("Score:4", None),
    ("Score:  4", None),
    ("Score:\n4", None),
    ("**Score:** 4", None),
    ("Score: <rating>", None),
    ("", None),
    (None, None),
]


def test_extract_score(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(SCORE_CASES)], "k int, r string")
    got = {row.k: row.s for row in df.select("k", extract_score("r").alias("s")).collect()}
    assert [got[i] for i in range(len(SCORE_CASES))] == [s for _, s in SCORE_CASES]


@pytest.mark.parametrize("instruction,input_,want", [
    ("Add.", "1 2", "Add.\n\n1 2"),
    ("Add.", "", "Add."),
    ("Add.", None, "Add."),
    ("Add.", " ", "Add.\n\n "),
    ("Print {answer} %s", None, "Print {answer} %s"),
    (None, "x", None),
])
def test_merge_request(spark, instruction, input_, want):
    df = spark.createDataFrame([(instruction, input_)], "i string, n string")
    assert df.select(merge_request("i", "n").alias("r")).first().r == want


def test_strip_echo(spark):
    prompt = "Rate this.\nReasoning:"
    rows = [
        (prompt + " fine\nScore: 3\n", False, " fine\nScore: 3\n"),
        (prompt + " fine\nScore: 3\n", True, "fine\nScore: 3"),
        ("Rate this. \nReasoning: fine", False, "Rate this. \nReasoning: fine"),
        ("　 x\nScore: 3\n ", True, "x\nScore: 3"),
        (None, True, None),
    ]
    df = spark.createDataFrame([(r, t) for r, t, _ in rows], "raw string, t boolean")
    df = df.withColumn("prompt", F.lit(prompt))
    got = [r.x for r in df.select(strip_echo("raw", "prompt", F.col("t")).alias("x")).collect()]
    assert got == [w for _, _, w in rows]


def test_echo_with_planted_score(spark):
    # The prompt quotes a score; the reply echoes the prompt and then gives its own.
    prompt = "Example says Score: 5\nReasoning:"
    df = spark.createDataFrame([(prompt, prompt + " thin.\nScore: 2")], "prompt string, raw string")
    out = df.select(extract_score(strip_echo("raw", "prompt")).alias("s")).first().s
    assert out == 2.0
