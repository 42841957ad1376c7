"""The model stage: every row judged once, group retries, row-wise errors, load failures."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gavel.judges import Generation, GenerationSettings
from gavel.operators import generation, outcomes
from judges import BrokenFactory, counting_factory


def prompts(spark, n, fail=()):
    rows = [(f"id{i}", ("FAIL-ME " if i in fail else "") + f"prompt {i}\nReasoning:") for i in range(n)]
    return spark.createDataFrame(rows, "id string, prompt string")


@pytest.mark.parametrize("n", [0, 127, 128, 129, 1000])
def test_every_row_is_judged_once(spark, n):
    f = counting_factory(spark, fail_marker=None)
    out = generation.generate(prompts(spark, n), f, generation.BATCHED,
                              GenerationSettings(group_size=128), num_partitions=3).collect()
    assert len(out) == n
    assert sorted(r.id for r in out) == sorted(f"id{i}" for i in range(n))
    assert all(r.error is None and r.finished for r in out)
    assert f.prompts.value == n


@pytest.mark.parametrize("stage, size, most", [(generation._batched_fn, 300, 300), (generation._batched_fn, 7, 128),
                                               (generation._rowwise_fn, 1, 128)])
def test_replies_of_a_batch_leave_in_parts(stage, size, most):
    class Echo:
        def generate(self, prompts, settings):
            return [Generation(p) for p in prompts]

    batches = [pd.DataFrame({"prompt": [f"{k}.{i}" for i in range(1000)]}) for k in range(2)]
    parts = list(stage(Echo, GenerationSettings(group_size=size))(iter(batches)))
    assert max(map(len, parts)) <= most
    out = pd.concat(parts)
    assert out["raw"].tolist() == out["prompt"].tolist() == [p for b in batches for p in b["prompt"]]


def test_failed_group_is_retried_row_by_row(spark):
    f = counting_factory(spark)
    out = generation.generate(prompts(spark, 300, fail={5, 250}), f, generation.BATCHED,
                              GenerationSettings(group_size=128), num_partitions=1).collect()
    errors = sorted(r.id for r in out if r.error is not None)
    assert errors == ["id250", "id5"]
    assert all(r.raw is None and r.finished is None for r in out if r.error)
    assert len(out) == 300


def test_rowwise_errors_and_finished(spark):
    f = counting_factory(spark)
    out = generation.generate(prompts(spark, 20, fail={3}), f, generation.ROWWISE,
                              GenerationSettings(group_size=1), num_partitions=2).collect()
    assert [r.id for r in out if r.error] == ["id3"]
    assert all(r.finished is None for r in out)
    assert f.calls.value == 20


def test_result_does_not_depend_on_partitions_or_group_size(spark):
    results = []
    for parts, size in [(1, 128), (4, 7), (7, 1)]:
        f = counting_factory(spark)
        out = generation.generate(prompts(spark, 50, fail={9}), f, generation.BATCHED,
                                  GenerationSettings(group_size=size), num_partitions=parts)
        results.append(sorted((r.id, r.raw, r.finished, r.error is None) for r in out.collect()))
    assert results[0] == results[1] == results[2]


def test_unloadable_model_fails_the_job(spark):
    with pytest.raises(Exception, match="weights not found"):
        generation.generate(prompts(spark, 3), BrokenFactory(), generation.BATCHED).collect()


def test_unknown_mode(spark):
    with pytest.raises(ValueError):
        generation.generate(prompts(spark, 1), BrokenFactory(), "streamed")


def test_classification(spark):
    rows = [
        ("p\nReasoning:", "p\nReasoning: ok\nScore: 4", True, None, "ok", 4.0),
        ("p\nReasoning:", " ok\nScore: 4", False, None, "unfinished", None),
        ("p\nReasoning:", " no verdict", True, None, "no_score", None),
        ("p\nReasoning:", None, None, "boom", "error", None),
        ("p\nReasoning:", " Score: 0", None, None, "ok", 0.0),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "prompt string, raw string, finished boolean, error string")
    out = outcomes.classify(df.withColumn("k", F.monotonically_increasing_id())).orderBy("k").collect()
    assert [(r.status, r.score) for r in out] == [(r[4], r[5]) for r in rows]
    assert out[0].response == " ok\nScore: 4"
    assert out[3].response is None
