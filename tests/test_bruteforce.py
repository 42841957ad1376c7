"""Jobs without reference SQL, checked against plain-Python versions over the same rows."""

import re

import pytest

from compare import duckdb_rows
from gavel.functions import rubrics as R
from gavel.plans import conversion, selection

SENDERS = {"user": "human", "human": "human", "assistant": "model", "gpt": "model",
           "model": "model", "system": "system"}
PREFIX = {"human": "User: ", "model": "Model: ", "system": ""}


def selected(root, table, ids="native"):
    """The busiest dataset's selected rows with positions and ids, as plain dicts."""
    cte = conversion._TABLE_CTE.format(
        table=table, ids=conversion._NATIVE_IDS if ids == "native" else conversion._POSITION_IDS)
    con_rows = duckdb_rows(root, cte + " SELECT * FROM ids")
    cols = [c for c in duckdb_cols(root, cte + " SELECT * FROM ids")]
    return [dict(zip(cols, r)) for r in con_rows]


def duckdb_cols(root, sql):
    import os

    import duckdb

    con = duckdb.connect()
    for name in ("chat_examples", "roleplay_examples", "commit_examples", "instruct_examples"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return [d[0] for d in con.execute(sql).description]


def norm(messages):
    if messages is None:
        return None
    return [(SENDERS.get((m["role"] or "").strip().lower()), m["content"]) for m in messages]


def render(msgs, include_system=True):
    return "\n".join(PREFIX[s] + t for s, t in msgs if include_system or s != "system")


def fenced(label, body):
    return ("" if label is None else label + "\n") + "```\n" + body + "\n```"


def roleplay_expected(root):
    out = {}
    for r in selected(root, "roleplay_examples"):
        msgs = norm(r["messages"])
        bio = (r["model_char"] or {}).get("description") if r["model_char"] else None
        if r["id"] is None or not msgs or any(s is None for s, _ in msgs) or any(t is None for _, t in msgs):
            continue
        if bio is None:
            out[(r["id"], "log")] = R.RP_LOG_RUBRIC + "\n" + fenced(None, render(msgs))
        else:
            out[(r["id"], "bio")] = (R.RP_BIO_RUBRIC + "\n\n" + fenced("Character bio:", bio) + "\n"
                                     + fenced("Conversation so far:", render(msgs[:-1], False)) + "\n"
                                     + fenced("Reply to rate:", msgs[-1][1]) + "\n\n" + R.RP_BIO_REMINDER)
    return out


def test_approx_pending_within_five_percent(spark, sf001):
    exact = {r.scope: r.pending_ids for r in selection.pending_counts(spark, sf001).collect()}
    est = {r.scope: r.pending_estimate for r in selection.approx_pending_count(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    for scope, n in exact.items():
        assert (est[scope] == 0) if n == 0 else abs(est[scope] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_records(spark, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = set()
    for r in selected(root, "instruct_examples"):
        want.add((r["id"], r["row_idx"], "instruct", r["instruction"], r["input"], r["output"], None, None))
    for r in selected(root, "chat_examples"):
        msgs = norm(r["messages"])
        want.add((r["id"], r["row_idx"], "chat", None, None, None,
                  None if msgs is None else tuple(msgs), None))
    for r in selected(root, "roleplay_examples"):
        msgs = norm(r["messages"])
        char = r["model_char"]
        want.add((r["id"], r["row_idx"], "roleplay" if char is not None else "chat", None, None, None,
                  None if msgs is None else tuple(msgs), char["description"] if char else None))
    got = set()
    for r in conversion.parse_records(spark, root).collect():
        msgs = None if r.messages is None else tuple((m.sender, m.text) for m in r.messages)
        got.add((r.id, r.row_idx, r.kind, r.instruction, r.input, r.output, msgs, r.bio))
    assert got == want
