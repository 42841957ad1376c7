"""Streaming jobs: results after restarts equal the batch answer; nothing is repeated."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from gavel.plans.rating import ScopeConfig
from gavel.sources import schemas
from gavel.sources.store import RatingStore
from gavel.streaming.arriving import rate_arriving_files
from gavel.streaming.store_streams import stream_failure_counts, stream_latest_ratings
from judges import counting_factory

T = dt.datetime(2026, 3, 1, 12)


def log_rows(k, late=False):
    """Made-up store rows; with ``late`` they carry old run numbers and write times."""
    run = 1 if late else 2
    when = T - dt.timedelta(days=3) if late else T
    return [
        (f"id{k}", "sc", k, run, "ok", 2.0 + run, f"r{run}", None, when),
        (f"id{k}", "sc", k, run, "no_score", None, "none", None, when),
        (f"id{k}", "sc", k, run, "no_score", None, "none", None, when),
    ]


def test_arriving_files_are_judged_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "instruct_examples.parquet")
    spark.createDataFrame([("alpaca", "bos_token", "<s>")], schemas.PROMPT_TOKENS).write.parquet(
        os.path.join(root, "prompt_tokens.parquet"))
    store = RatingStore(spark, os.path.join(root, "store"))
    cfg = ScopeConfig(scope="sc", dataset="demo", split="train", group_size=4)
    base = os.path.join(tempfile.mkdtemp(prefix="run-"), "stream")

    def arrive(rows):
        data = [("demo", "train", f, p, i, q, None, "a", T) for f, p, i, q in rows]
        spark.createDataFrame(data, schemas.INSTRUCT_EXAMPLES).write.mode("append").parquet(folder)

    arrive([("demo/train-0.jsonl", 0, "a", "q"), ("demo/train-0.jsonl", 1, "b", "q"),
            ("demo/train-0.jsonl", 2, None, "q")])
    f1 = counting_factory(spark, fail_marker=None)
    rate_arriving_files(spark, root, store, cfg, f1, base)
    # A repeated load of a row, a late row with an already rated id, and a new row.
    arrive([("demo/train-0.jsonl", 1, "b", "q"), ("demo/train-1.jsonl", 0, "a", "q"),
            ("demo/train-1.jsonl", 1, "c", "q")])
    f2 = counting_factory(spark, fail_marker=None)
    out = rate_arriving_files(spark, root, store, cfg, f2, base)
    got = sorted((r.file_name, r.file_pos, r.id, r.status) for r in out.collect())
    assert got == [("demo/train-0.jsonl", 0, "a", "ok"), ("demo/train-0.jsonl", 1, "b", "ok"),
                   ("demo/train-0.jsonl", 2, None, "bad_record"), ("demo/train-1.jsonl", 1, "c", "ok")]
    assert f1.prompts.value == 2 and f2.prompts.value == 1
    assert store.read().where(F.col("status") == "ok").count() == 3
