"""Scores read again from saved replies by another rule."""

import pytest
from pyspark.sql import functions as F

from gavel.functions.text import extract_score, last_stated_score
from gavel.operators.outcomes import rescore
from gavel.plans.replies import classify_outcomes, rescore_replies
from gavel.sources.store import RatingStore

# Judge replies made up for the test, and the score that each states last.
STATED = {"**Score:** 4": 4.0, "SCORE: 4": 4.0, "Score:4": 4.0, "Score: 4.75": 4.75, "Score: 3 then Score: 1": 1.0,
          "Score: 10": None, "Score 4": None, "Score: 5 then Score: 10": None, "score : ** 2.": 2.0, "scoreScore: 0": 0.0,
          "Score:\n3": None, "Score: " + "9" * 400: None, "": None, None: None}


def test_last_stated_score(spark):
    rows = spark.createDataFrame([(t,) for t in STATED], "response string")
    assert {r.response: r.score for r in rows.withColumn("score", last_stated_score("response")).collect()} == STATED


def test_only_finished_replies_change(spark):
    rows = [("error", None, None), ("unfinished", None, "Score: 3"), ("no_score", None, "SCORE: 2"), ("ok", 1.0, "Score: 10")]
    df = spark.createDataFrame(rows, "status string, score double, response string")
    got = {r.old_status: (r.old_score, r.status, r.score) for r in rescore(df, last_stated_score).collect()}
    assert got == {"error": (None, "error", None), "unfinished": (None, "unfinished", None),
                   "no_score": (None, "ok", 2.0), "ok": (1.0, "no_score", None)}


@pytest.mark.parametrize("rule", [extract_score, last_stated_score])
def test_new_outcomes_are_stored_beside_the_old_ones(spark, odd, tmp_path, rule):
    store = RatingStore(spark, str(tmp_path / "store"))
    got = rescore_replies(spark, odd, rule, store, "again").collect()
    old = {r.reply_id: (r.scope, r.status, r.score) for r in classify_outcomes(spark, odd).collect()}
    assert {r.reply_id: (r.scope, r.old_status, r.old_score) for r in got} == old
    if rule is extract_score:
        assert {r.reply_id: (r.scope, r.status, r.score) for r in got} == old
    stored = {r.row_idx: (r.scope, r.status, r.score) for r in store.read().where(F.col("run_seq") == 1).collect()}
    assert stored == {r.reply_id: (f"{r.scope}/again", r.status, r.score) for r in got if r.id is not None}
