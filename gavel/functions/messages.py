"""Column builders for message lists: sender normalisation, transcripts and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.text import UNICODE_WHITESPACE

HUMAN, MODEL, SYSTEM = "human", "model", "system"

# Raw role names, compared after trimming and lower-casing, and the sender each one means.
ROLE_TO_SENDER = {
    "user": HUMAN,
    "human": HUMAN,
    "assistant": MODEL,
    "gpt": MODEL,
    "model": MODEL,
    "system": SYSTEM,
}

# Line prefix of each sender in a rendered transcript.
SENDER_PREFIX = {HUMAN: "User: ", MODEL: "Model: ", SYSTEM: ""}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_sender(role) -> Column:
    """human, model or system for a raw role; null for anything else, empty or null."""
    key = F.lower(F.btrim(_c(role), F.lit(UNICODE_WHITESPACE)))
    expr = None
    for raw, sender in ROLE_TO_SENDER.items():
        expr = (F.when(key == raw, F.lit(sender)) if expr is None
                else expr.when(key == raw, F.lit(sender)))
    return expr.otherwise(F.lit(None).cast("string"))


def normalize_messages(raw_messages) -> Column:
    """ARRAY<STRUCT<role, content>> -> ARRAY<STRUCT<sender, text>>, text unchanged."""
    return F.transform(
        _c(raw_messages),
        lambda m: F.struct(normalize_sender(m["role"]).alias("sender"), m["content"].alias("text")),
    )


def _prefix(sender: Column) -> Column:
    return (
        F.when(sender == HUMAN, F.lit(SENDER_PREFIX[HUMAN]))
        .when(sender == MODEL, F.lit(SENDER_PREFIX[MODEL]))
        .otherwise(F.lit(SENDER_PREFIX[SYSTEM]))
    )


def render_transcript(messages, include_system=True) -> Column:
    """Speaker-prefixed lines joined by one newline, in list order, with no trimming and no
    trailing newline. No kept messages gives the empty string. Expects validated messages
    (known senders, non-null text)."""
    msgs = _c(messages)
    if not include_system:
        msgs = F.filter(msgs, lambda m: m["sender"] != F.lit(SYSTEM))
    return F.array_join(F.transform(msgs, lambda m: F.concat(_prefix(m["sender"]), m["text"])), "\n")


def last_model_index(messages) -> Column:
    """0-based index of the last model message, null when there is none."""
    return F.array_max(
        F.transform(_c(messages), lambda m, i: F.when(m["sender"] == F.lit(MODEL), i))
    )


def has_unknown_sender(messages) -> Column:
    return F.exists(_c(messages), lambda m: m["sender"].isNull())


def has_null_text(messages) -> Column:
    return F.exists(_c(messages), lambda m: m["text"].isNull())


def all_but_last(messages) -> Column:
    msgs = _c(messages)
    return F.slice(msgs, 1, F.greatest(F.size(msgs) - 1, F.lit(0)))


def last_message(messages) -> Column:
    return F.try_element_at(_c(messages), F.lit(-1))
