"""Record operators: normalise layouts, validate, and convert between record kinds.

Every operator here is a projection, filter or keyed aggregate of built-in expressions; no
Python runs per row. Invalid records are not dropped silently: validation adds ``valid`` and
``reason`` so the rating job can keep them as ``bad_record`` outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions import messages as M
from gavel.functions.text import merge_request

INSTRUCT, CHAT, ROLEPLAY = "instruct", "chat", "roleplay"


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def with_validity(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    reason = _first_failure(checks)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


# ---------------------------------------------------------------- instruction records

def instruct_checks(id_required: Column | bool = True) -> list[tuple[Column, str]]:
    """Checks in order: a null id (in a dataset that has ids), a null instruction, a null
    output. Empty or white-space strings and a null input are valid."""
    id_check = F.col("id").isNull()
    if not isinstance(id_required, bool):
        id_check = id_check & id_required
    elif not id_required:
        id_check = F.lit(False)
    return [
        (id_check, "null id"),
        (F.col("instruction").isNull(), "null instruction"),
        (F.col("output").isNull(), "null output"),
    ]


def validate_instruct(df: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` to instruction records."""
    return with_validity(df, instruct_checks())


def commit_to_instruct(df: DataFrame) -> DataFrame:
    """Code-change rows as instruction records: message as request, old code as input (an
    empty old file is an empty input, which the request merge skips), new code as answer."""
    return df.withColumn("instruction", F.col("message")).withColumn(
        "input", F.col("old_contents")
    ).withColumn("output", F.col("new_contents"))


def validate_commit(df: DataFrame) -> DataFrame:
    """A code-change record needs a message and new code; empty strings are allowed."""
    return with_validity(df, [
        (F.col("instruction").isNull(), "null message"),
        (F.col("output").isNull(), "null new code"),
    ])


def to_chat(df: DataFrame) -> DataFrame:
    """Instruction records as two-message chats: the human request (instruction and input
    merged), then the model answer. Every record is kept, so that a bad one can be reported."""
    return df.withColumn(
        "messages",
        F.array(
            F.struct(F.lit(M.HUMAN).alias("sender"),
                     merge_request("instruction", "input").alias("text")),
            F.struct(F.lit(M.MODEL).alias("sender"), F.col("output").alias("text")),
        ),
    )


# ---------------------------------------------------------------- chat and roleplay records

def normalize(df: DataFrame, raw_col: str = "messages") -> DataFrame:
    """Replace raw ``{role, content}`` messages with ``{sender, text}``."""
    return df.withColumn("messages", M.normalize_messages(raw_col))


def chat_checks(messages: Column, need_model_reply: Column | bool = True,
                need_messages: Column | bool = True) -> list[tuple[Column, str]]:
    """Checks in order: no messages, an unknown sender, a null text, and (when required) no
    model message that has a message before it."""
    empty = messages.isNull() | (F.size(messages) == 0)
    no_reply = F.coalesce(M.last_model_index(messages) < 1, F.lit(True))
    if isinstance(need_model_reply, bool):
        no_reply = no_reply if need_model_reply else F.lit(False)
    else:
        no_reply = no_reply & need_model_reply
    return [
        (empty, "no messages"),
        (M.has_unknown_sender(messages), "unknown sender"),
        (M.has_null_text(messages), "null message text"),
        (no_reply, "no model reply after a message"),
    ]


def validate_chat(df: DataFrame) -> DataFrame:
    """Validate normalised chat records."""
    return with_validity(df, chat_checks(F.col("messages")))


def validate_roleplay(df: DataFrame) -> DataFrame:
    """Validate normalised roleplay records (``bio`` column): a record with a bio needs at
    least one message; one without follows the chat rules but needs no model message."""
    return with_validity(df, chat_checks(F.col("messages"), need_model_reply=False))


def to_instruct(df: DataFrame) -> DataFrame:
    """Chats as instruction records. The answer is the last model message and later messages
    are dropped; the instruction is the single human message before it, or else the transcript
    (system messages included) of everything before it. Input is null.
    Expects valid chats (see :func:`validate_chat`)."""
    last = M.last_model_index("messages")
    out = df.withColumn("_last", last)
    before = F.slice("messages", 1, F.col("_last"))
    first = F.try_element_at("messages", F.lit(1))
    single_human = (F.col("_last") == 1) & (first["sender"] == F.lit(M.HUMAN))
    instruction = F.when(single_human, first["text"]).otherwise(
        M.render_transcript(before, include_system=True)
    )
    return (
        out.withColumn("instruction", instruction)
        .withColumn("input", F.lit(None).cast("string"))
        .withColumn("output", F.try_element_at("messages", F.col("_last") + 1)["text"])
        .drop("_last")
    )


def split_last_reply(df: DataFrame) -> DataFrame:
    """Roleplay records as bio-rubric parts: ``reply`` is the last message's text whoever
    sent it, ``history`` the transcript of the rest without system messages."""
    return df.withColumn("reply", M.last_message("messages")["text"]).withColumn(
        "history", M.render_transcript(M.all_but_last("messages"), include_system=False)
    )


# ---------------------------------------------------------------- turn-per-row conversations

def group_turns(turns: DataFrame) -> DataFrame:
    """One ordered message list per ``(dataset, conv_ref)`` from one-turn-per-row data.

    Replayed turns (same dataset, conversation and turn number) count once; turn-number gaps
    are kept as they are. The list is one output row, so it is bounded by the conversation's
    length, not by the table."""
    once = turns.dropDuplicates(["dataset", "conv_ref", "turn_no"])
    grouped = once.groupBy("dataset", "conv_ref").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("turn_no"),
                    M.normalize_sender("speaker").alias("sender"),
                    F.col("utterance").alias("text"),
                )
            )
        ).alias("_turns")
    )
    msgs = F.transform("_turns", lambda t: F.struct(t["sender"].alias("sender"), t["text"].alias("text")))
    return grouped.select(
        "dataset", "conv_ref", msgs.alias("messages"), F.size("_turns").alias("n_turns")
    )


def turn_pairs(conversations: DataFrame) -> DataFrame:
    """Each assistant turn answering the user turn just before it, as an instruction record.

    id is ``<conv_id>:<turn>``; instruction is the user text, output the assistant text and
    input the conversation's system text (its lowest system turn, a null turn last), else null. Two equi-joins:
    on ``(conv_id, turn - 1)`` for the user turn and on ``conv_id`` with one aggregated system
    row per conversation."""
    # One row per (conv_id, turn, role): exact copies collapse, and conflicting copies keep
    # the greatest text, so every id is produced once.
    c = conversations.groupBy("conv_id", "turn", "role").agg(F.max("text").alias("text"))
    answers = c.where(F.col("role") == "assistant").select(
        "conv_id", "turn", F.col("text").alias("output")
    )
    users = c.where(F.col("role") == "user").select(
        "conv_id", (F.col("turn") + 1).alias("turn"), F.col("text").alias("instruction")
    )
    systems = c.where(F.col("role") == "system").groupBy("conv_id").agg(
        F.min_by("text", F.struct(F.col("turn").isNull(), "turn")).alias("input")
    )
    pairs = answers.join(users, ["conv_id", "turn"]).join(systems, "conv_id", "left")
    return pairs.select(
        F.concat(F.col("conv_id").cast("string"), F.lit(":"), F.col("turn").cast("string")).alias("id"),
        "conv_id", "turn", "instruction", "input", "output",
    )
