"""Whole rating runs over small made-up tables: resume, retries, chunks and reruns."""

import datetime as dt
import os
import tempfile

import pytest

from gavel.plans.rating import ScopeConfig, rate_scope, retry_failed, retry_until_settled
from gavel.sources import schemas
from gavel.sources.store import RatingStore, write_log
from gavel.sources.tables import TableSet
from judges import counting_factory

T0 = dt.datetime(2026, 1, 1)


def write_tables(spark, examples, log=()):
    """A folder with the tables a run reads; rows are made up for the test."""
    root = tempfile.mkdtemp(prefix="run-")
    ex = [("demo", "train", "demo/train-0.jsonl", i, ident, instr, None, out, T0)
          for i, (ident, instr, out) in enumerate(examples)]
    spark.createDataFrame(ex, schemas.INSTRUCT_EXAMPLES).write.parquet(
        os.path.join(root, "instruct_examples.parquet"))
    scope = [("sc", "demo", "train", [], "alpaca", "assistant", "alpaca", "m", "batched", 2,
              0.7, 0.1, 40, 300, T0)]
    spark.createDataFrame(scope, schemas.JUDGE_SCOPES).write.parquet(
        os.path.join(root, "judge_scopes.parquet"))
    spark.createDataFrame([("alpaca", "bos_token", "<s>")], schemas.PROMPT_TOKENS).write.parquet(
        os.path.join(root, "prompt_tokens.parquet"))
    store = RatingStore(spark, os.path.join(root, "store"))
    if log:
        write_log(spark.createDataFrame(list(log), schemas.RATING_LOG), store.path, "overwrite")
    return TableSet(spark, root), store


def ok_row(ident, run=1):
    return (ident, "sc", 0, run, "ok", 3.0, "fine", None, T0)


def test_resume_skips_rated_and_retries_failures(spark):
    t, store = write_tables(spark, [("a", "qa", "x"), ("b", "qb", "x"), ("c", "FAIL-ME", "x")],
                            log=[ok_row("a")])
    f = counting_factory(spark)
    first = rate_scope(spark, t, store, "sc", f).outcomes().collect()
    assert sorted((r.id, r.status) for r in first) == [("b", "ok"), ("c", "error")]
    again = rate_scope(spark, t, store, "sc", counting_factory(spark)).outcomes().collect()
    assert [(r.id, r.status) for r in again] == [("c", "error")]


def test_missing_store_means_everything_is_pending(spark):
    t, store = write_tables(spark, [("a", "q", "x"), ("b", "q", "y")])
    out = rate_scope(spark, t, store, "sc", counting_factory(spark)).outcomes()
    assert out.count() == 2


def test_bad_records_never_reach_the_model(spark):
    t, store = write_tables(spark, [("a", None, "x"), (None, "q", "x"), ("c", "q", None), ("d", "q", "")])
    f = counting_factory(spark)
    out = rate_scope(spark, t, store, "sc", f).outcomes().collect()
    assert sorted((r.row_idx, r.status) for r in out) == [
        (0, "bad_record"), (1, "bad_record"), (2, "bad_record"), (3, "ok")]
    assert all(r.error for r in out if r.status == "bad_record")
    assert f.prompts.value == 1


def test_interrupted_chunked_run_resumes(spark):
    examples = [(f"e{i}", f"q{i}", "x") for i in range(11)]
    t, store = write_tables(spark, examples)
    staging = os.path.join(tempfile.mkdtemp(prefix="run-"), "staging")
    f1 = counting_factory(spark, fail_marker=None)
    part = rate_scope(spark, t, store, "sc", f1, chunk_size=4, staging=staging, max_chunks=1)
    assert part.committed_now == [0] and f1.prompts.value == 4
    f2 = counting_factory(spark, fail_marker=None)
    done = rate_scope(spark, t, store, "sc", f2, chunk_size=4, staging=staging)
    assert done.committed_now == [1, 2] and f2.prompts.value == 7
    assert sorted(r.id for r in done.outcomes().collect()) == sorted(e[0] for e in examples)
    f3 = counting_factory(spark, fail_marker=None)
    rerun = rate_scope(spark, t, store, "sc", f3)
    assert rerun.outcomes().count() == 0 and f3.calls.value == 0


def test_shuffled_chunks_cover_every_row_once(spark):
    examples = [(f"e{i}", f"q{i}", "x") for i in range(9)]
    t, store = write_tables(spark, examples)
    out = rate_scope(spark, t, store, "sc", counting_factory(spark), chunk_size=2, shuffle=True)
    rows = out.outcomes().collect()
    assert sorted(r.row_idx for r in rows) == list(range(9))


def test_quick_chunks_share_commits_and_slow_ones_do_not(spark, monkeypatch):
    from gavel.plans import rating

    examples = [(f"e{i}", f"q{i}", "x") for i in range(30)]
    for seconds, size, commits in ((1e9, 1, 4), (0, 10, 3)):
        t, store = write_tables(spark, examples)
        monkeypatch.setattr(rating, "COMMIT_SECONDS", seconds)
        f = counting_factory(spark, fail_marker=None)
        run = rate_scope(spark, t, store, "sc", f, chunk_size=size, shuffle=True)
        assert run.committed_now == list(range(30 // size)) and f.prompts.value == 30
        assert sorted(r.row_idx for r in run.outcomes().collect()) == list(range(30))
        assert sum(map(len, store.commits.snapshot().commits.values())) == commits


def test_retries(spark):
    t, store = write_tables(spark, [("a", "q", "x"), ("b", "FAIL-ME", "x")])
    rate_scope(spark, t, store, "sc", counting_factory(spark))
    again = retry_failed(spark, t, store, "sc", counting_factory(spark)).outcomes().collect()
    assert [(r.id, r.status) for r in again] == [("b", "error")]
    settled = retry_until_settled(spark, t, store, "sc", counting_factory(spark), max_rounds=2)
    assert sorted(tuple(r) for r in settled.collect()) == [("b", "error", None, 2)]


def test_unknown_names_fail_before_any_model_call(spark):
    t, store = write_tables(spark, [("a", "q", "x")])
    f = counting_factory(spark)
    for bad in (dict(layout="sheets"), dict(rubric="poetry")):
        cfg = ScopeConfig(scope="sc", dataset="demo", **bad)
        with pytest.raises(ValueError):
            rate_scope(spark, t, store, cfg, f)
    assert f.calls.value == 0


def test_resuming_many_chunks_reads_few_folders_and_takes_few_commits(spark, monkeypatch):
    from gavel.plans import rating

    monkeypatch.setattr(rating, "COMMIT_SECONDS", 1e9)
    t, store = write_tables(spark, [(f"e{i}", f"q{i}", "x") for i in range(30)])
    staging = os.path.join(tempfile.mkdtemp(prefix="run-"), "staging")
    f = counting_factory(spark, fail_marker=None)
    rate_scope(spark, t, store, "sc", f, chunk_size=1, staging=staging, max_chunks=1)
    done = rate_scope(spark, t, store, "sc", f, chunk_size=1, staging=staging)
    assert done.committed_now == list(range(1, 30)) and f.prompts.value == 30
    assert sorted(r.row_idx for r in done.outcomes().collect()) == list(range(30))
    assert sum(map(len, store.commits.snapshot().commits.values())) == 5
    assert len([n for n in os.listdir(f"{staging}/pending") if "=" in n]) == 1


def test_run_that_dies_keeps_whole_chunks_and_resumes(spark):
    from judges import BrokenFactory

    examples = [(f"e{i}", f"q{i}", "x") for i in range(10)]
    t, store = write_tables(spark, examples)
    staging = os.path.join(tempfile.mkdtemp(prefix="run-"), "staging")
    rate_scope(spark, t, store, "sc", counting_factory(spark, fail_marker=None), chunk_size=4,
               staging=staging, max_chunks=1)
    with pytest.raises(Exception, match="weights not found"):
        rate_scope(spark, t, store, "sc", BrokenFactory(), chunk_size=4, staging=staging)
    assert store.read().count() == 4
    f = counting_factory(spark, fail_marker=None)
    done = rate_scope(spark, t, store, "sc", f, chunk_size=4, staging=staging)
    assert f.prompts.value == 6
    assert sorted(r.row_idx for r in done.outcomes().collect()) == list(range(10))


def test_resume_judges_what_a_cut_short_commit_left_out(spark):
    examples = [(f"e{i}", f"q{i}", "x") for i in range(8)]
    t, store = write_tables(spark, examples)
    staging = os.path.join(tempfile.mkdtemp(prefix="run-"), "staging")
    rate_scope(spark, t, store, "sc", counting_factory(spark, fail_marker=None), chunk_size=4,
               staging=staging, max_chunks=0)
    # One row of the second chunk reached the store before the run stopped.
    one = spark.createDataFrame([("e5", 5, "ok", 3.0, "Score: 3", None)],
                                "id string, row_idx long, status string, score double, response string, error string")
    store.append(one, "sc", 1)
    f = counting_factory(spark, fail_marker=None)
    done = rate_scope(spark, t, store, "sc", f, chunk_size=4, staging=staging)
    assert f.prompts.value == 7
    assert sorted(r.row_idx for r in done.outcomes().collect()) == list(range(8))


def test_bad_records_are_reported_under_every_rubric(spark):
    t, store = write_tables(spark, [("a", "q", "x"), ("b", None, "x"), ("c", "q", None)])
    for rubric in ("assistant", "rp"):
        cfg = ScopeConfig(scope=f"by-{rubric}", dataset="demo", rubric=rubric)
        out = rate_scope(spark, t, store, cfg, counting_factory(spark, fail_marker=None)).outcomes()
        assert sorted((r.id, r.status) for r in out.collect()) == [
            ("a", "ok"), ("b", "bad_record"), ("c", "bad_record")]


def test_retry_rounds_with_a_staging_folder_judge_again(spark):
    t, store = write_tables(spark, [("a", "q", "x"), ("b", "FAIL-ME", "x")])
    staging = os.path.join(tempfile.mkdtemp(prefix="run-"), "staging")
    settled = retry_until_settled(spark, t, store, "sc", counting_factory(spark), max_rounds=3,
                                  staging=staging)
    assert {r.id: (r.final_status, r.rounds) for r in settled.collect()} == {"a": ("ok", 1), "b": ("error", 3)}


def test_own_parser_rubric_template_and_files(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from gavel.sources.files import load_files

    t, store = write_tables(spark, [("a", "q", "x")])
    folder = tempfile.mkdtemp(prefix="run-")
    # Records made up for the test; the last one has no answer.
    with open(os.path.join(folder, "train-0.jsonl"), "w") as out:
        out.write('{"ask": "one {x}", "reply": "1"}\n{"ask": "two", "reply": "SCORE-FOUR"}\n{"ask": "three"}\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("ask", "reply")])
    cfg = ScopeConfig(
        scope="own", dataset="files", group_size=2,
        layout=lambda df: df.select("id", "row_idx", F.col("ask").alias("instruction"),
                                    F.lit(None).cast("string").alias("input"), F.col("reply").alias("output")),
        rubric=lambda df: df.withColumns({"input": F.concat("instruction", F.lit("|"), "output"),
                                          "instruction": F.lit("Rate it.")}),
        template=lambda instruction, text: F.concat(instruction, F.lit("\n"), text, F.lit("\n")))
    run = rate_scope(spark, t, store, cfg, counting_factory(spark),
                     examples=load_files(spark, [folder], "files", schema=schema, file_name_root=folder))
    assert sorted((r.id, r.status, r.score) for r in run.outcomes().collect()) == [
        ("files.0", "ok", 3.0), ("files.1", "ok", 4.0), ("files.2", "bad_record", None)]
    assert {r.row_idx: r.prompt for r in run.prompts().collect()} == {
        0: "Rate it.\none {x}|1\nReasoning:", 1: "Rate it.\ntwo|SCORE-FOUR\nReasoning:", 2: None}


def test_the_scopes_model_decides_the_judge(spark):
    from gavel.judges import judge_for
    from gavel.judges.engines import VllmFactory

    t, store = write_tables(spark, [("a", "q", "x")])
    right, wrong = counting_factory(spark), counting_factory(spark)
    rate_scope(spark, t, store, "sc", {"m": right, "other": wrong})
    assert (right.prompts.value, wrong.prompts.value) == (1, 0)
    for judges in ({"other": wrong}, VllmFactory("other")):
        with pytest.raises(ValueError):
            judge_for("m", judges)


def test_model_tasks_fill_their_groups():
    from gavel.plans.rating import model_tasks

    assert model_tasks(85, 128, 8) == 1
    assert model_tasks(1024, 128, 8) == 8
    assert model_tasks(5, 1, 8) == 5
    assert model_tasks(1_000_000, 128, 8) == 489
    assert model_tasks(0, 128, 8) == 1


def test_no_shuffle_between_the_model_and_the_store(spark):
    from gavel.judges.dryrun import DryRunFactory
    from gavel.plans.rating import judge_chunk

    rows = spark.createDataFrame([("a", 0, True, None, "p")],
                                 "id string, row_idx long, valid boolean, reason string, prompt string")
    plan = judge_chunk(rows, DryRunFactory(), ScopeConfig("sc", "demo"), 2) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("MapInPandas")] and "Exchange" in plan


def test_all_scopes_with_their_own_judges(spark):
    from gavel.judges.dryrun import DryRunFactory
    from gavel.plans.rating import rate_scopes

    t, store = write_tables(spark, [("a", "q", "x"), (None, "q", "x")])
    scopes = t.read("judge_scopes").collect()
    second = scopes[0].asDict() | {"scope": "sd", "model": "n"}
    spark.createDataFrame([tuple(second.values())], schemas.JUDGE_SCOPES).write.mode("append").parquet(
        os.path.join(t.root, "judge_scopes.parquet"))
    with pytest.raises(ValueError):
        rate_scopes(spark, t, store, {"m": DryRunFactory(model="m")})
    assert store.read().count() == 0
    out = rate_scopes(spark, t, store, {m: DryRunFactory(model=m) for m in "mn"}).collect()
    assert sorted((r.scope, r.model, r.row_idx, r.status) for r in out) == [
        ("sc", "m", 0, "ok"), ("sc", "m", 1, "bad_record"), ("sd", "n", 0, "ok"), ("sd", "n", 1, "bad_record")]
    assert all(r.response.startswith(r.model + "\n") for r in out if r.response)
