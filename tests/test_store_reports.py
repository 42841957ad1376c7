"""Reports over a small rating store, with the expected rows written out. All rows are made up."""

import datetime as dt
import os
import tempfile

import pytest

from gavel.plans import replies, selection, store_reports
from gavel.sources import schemas
from gavel.sources.store import RatingStore, write_log

T0 = dt.datetime(2026, 1, 1)


def row(ident, scope, run, status, score=None, response=None, error=None, row_idx=0, ms=0):
    return (ident, scope, row_idx, run, status, score, response, error, T0 + dt.timedelta(milliseconds=ms))


LOG = [
    row("x", "a", 1, "ok", 2.0, "early"),
    row("x", "a", 2, "ok", 4.0, "late"),
    row("x", "a", 3, "error", error="down"),           # a failure never replaces a rating
    row("y", "a", 1, "ok", 4.0, "same"),
    row("y", "a", 1, "ok", 4.0, "same"),               # an exact repeat
    row("z", "a", 1, "no_score", response="hm"),
    row("z", "a", 1, "no_score", response="hm?"),      # another reply, so another attempt
    row("z", "a", 2, "error", error="timeout"),
    row("x", "b", 1, "ok", 1.0, "b"),
    row("y", "b", 1, "unfinished", response="cut"),
    row("x", "c", 1, "ok", 5.0, "c"),
    row("y", "c", 1, "ok", 3.5, "c"),
]


def scope(name, dataset="demo", template="alpaca"):
    return (name, dataset, "train", [], "alpaca", "assistant", template, "m", "batched", 2,
            0.7, 0.1, 40, 300, T0)


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    examples = [("demo", "train", "demo/train-0.jsonl", i, ident, "q", None, answer, T0)
                for i, (ident, answer) in enumerate([("d", "1"), ("d", "2"), ("d", "2"), ("D", "1"),
                                                     ("e", "1"), (None, "1"), (None, "1")])]
    replies_ = [
        (1, "a", "x", "batched", "P", "P fine\nScore: 4", True, None, T0),
        (2, "a", "x", "batched", "P", "Score: 4", False, None, T0),
        (3, "a", "x", "rowwise", "P", "good", None, None, T0),
        (4, "a", "x", "batched", "P", None, None, "down", T0),
    ]
    tables = {
        "rating_log": LOG, "judge_replies": replies_, "instruct_examples": examples,
        "judge_scopes": [scope("a"), scope("b"), scope("c", "other", "vicuna"), scope("unused", "other", "none")],
        "prompt_tokens": [("alpaca", "bos", "<s>"), ("alpaca", "eos", None), ("vicuna", "bos", "<v>")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.BY_TABLE[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_current_ratings(spark, root):
    assert rows_of(store_reports.latest_ratings(spark, root)) == [
        ("a", "x", 4.0, "late", 2), ("a", "y", 4.0, "same", 1),
        ("b", "x", 1.0, "b", 1), ("c", "x", 5.0, "c", 1), ("c", "y", 3.5, "c", 1)]


def test_score_distribution(spark, root):
    assert rows_of(store_reports.score_distribution(spark, root)) == [
        ("a", 4.0, 2, 1.0), ("b", 1.0, 1, 1.0), ("c", 3.5, 1, 0.5), ("c", 5.0, 1, 0.5)]


def test_scope_progress(spark, root):
    got = store_reports.scope_progress(spark, root).select(
        "scope", "dataset", "rated_ids", "failed_ids", "attempts", "last_run")
    assert rows_of(got) == [("a", "demo", 2, 1, 7, 3), ("b", "demo", 1, 1, 2, 1),
                            ("c", "other", 2, 0, 2, 1), ("unused", "other", 0, 0, 0, None)]


def test_failures(spark, root):
    assert rows_of(store_reports.failure_summary(spark, root)) == [
        ("a", "error", 2, 2), ("a", "no_score", 2, 1), ("a", "ok", 3, 2), ("b", "ok", 1, 1),
        ("b", "unfinished", 1, 1), ("c", "ok", 2, 2)]
    assert rows_of(store_reports.rerun_candidates(spark, root)) == [
        ("a", "z", 3, "error", "timeout"), ("b", "y", 1, "unfinished", None)]


def test_compared_scopes(spark, root):
    assert rows_of(store_reports.compare_scopes(spark, root, "a", "b")) == [("x", 4.0, 1.0, -3.0)]
    both = [("x", 4.0, 5.0, 1.0), ("y", 4.0, 3.5, -0.5)]
    assert rows_of(store_reports.compare_scopes(spark, root)) == both  # a and c share the most ids


def test_compaction_keeps_the_deciding_rows(spark, root):
    kept = store_reports.compact_rating_log(spark, root).select("scope", "id", "run_seq", "status", "response")
    assert rows_of(kept) == [
        ("a", "x", 2, "ok", "late"), ("a", "y", 1, "ok", "same"), ("a", "z", 2, "error", None),
        ("b", "x", 1, "ok", "b"), ("b", "y", 1, "unfinished", "cut"),
        ("c", "x", 1, "ok", "c"), ("c", "y", 1, "ok", "c")]


def test_appended_runs_take_the_next_number_of_their_scope(spark):
    store = RatingStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "store"))
    write_log(spark.createDataFrame(LOG, schemas.RATING_LOG), store.path, "overwrite")
    new = [row("x", s, 0, "ok", 3.0, "new") for s in ("a", "b", "fresh")]
    store.append_runs(spark.createDataFrame(new, schemas.RATING_LOG))
    got = store.read().where("response = 'new'").select("scope", "id", "run_seq")
    assert rows_of(got) == [("a", "x", 4), ("b", "x", 2), ("fresh", "x", 1)]


def test_duplicate_ids(spark, root):
    assert rows_of(selection.duplicate_ids(spark, root, "demo")) == [("d", 3, 2)]


def test_classified_replies(spark, root):
    got = replies.classify_outcomes(spark, root).select("reply_id", "status", "score", "response", "error")
    assert rows_of(got) == [
        (1, "ok", 4.0, " fine\nScore: 4", None), (2, "unfinished", None, "Score: 4", None),
        (3, "no_score", None, "good", None), (4, "error", None, None, "down")]
