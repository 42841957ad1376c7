"""Scope keys and store names."""

import datetime as dt

from gavel.functions.keys import scope_key, store_name
from gavel.sources import schemas

T = dt.datetime(2026, 1, 1)


def scope(name, **changes):
    row = dict(scope=name, dataset="org/a", split="train", files=["f1", "f2"], layout="alpaca",
               rubric="assistant", template="alpaca", model="m@1", mode="batched", group_size=128,
               temperature=0.7, top_p=0.1, top_k=40, max_reply_tokens=300, created_at=T)
    row.update(changes)
    return tuple(row[f.name] for f in schemas.JUDGE_SCOPES.fields)


def test_scope_key_changes_with_every_rating_setting(spark):
    rows = [
        scope("base"),
        scope("same", created_at=T + dt.timedelta(days=3)),
        scope("files_order", files=["f2", "f1"]),
        scope("no_files", files=[]),
        scope("split_null", split=None),
        scope("split_null_2", split=None, created_at=T + dt.timedelta(days=1)),
        scope("temp", temperature=0.8),
        scope("model", model="m@2"),
        scope("mode", mode="rowwise"),
        scope("group", group_size=64),
        scope("tokens", max_reply_tokens=301),
    ]
    df = spark.createDataFrame(rows, schemas.JUDGE_SCOPES)
    keys = {r.scope: r.k for r in df.select("scope", scope_key().alias("k")).collect()}
    assert keys["base"] == keys["same"]
    assert keys["split_null"] == keys["split_null_2"]
    others = [k for name, k in keys.items() if name not in ("same", "split_null_2")]
    assert len(set(others)) == len(others)


def test_store_name(spark):
    df = spark.createDataFrame([("a/b",), ("a_b",), ("org/x:v2",), ("Org/X",)], "dataset string")
    got = [r.n for r in df.select(store_name("dataset").alias("n")).collect()]
    assert got == ["ratings_a_b", "ratings_a_b", "ratings_org_x_v2", "ratings_Org_X"]
