"""Judge prompts: project records to the judge table ``id, instruction, input, output`` and wrap
them in a model template.

The rubric is chosen once per job, by name, at plan time; each builder is a ``withColumns`` of
string expressions, so prompt building runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import rubrics as R
from gavel.functions import templates
from gavel.functions.text import merge_request
from gavel.operators import records

JUDGE_COLUMNS = ("id", "instruction", "input", "output")
def _null():
    return F.lit(None).cast("string")


def prompt_assistant(df: DataFrame) -> DataFrame:
    """Instruction records -> the assistant-rubric judge row."""
    return df.withColumns({
        "input": R.assistant_input(merge_request("instruction", "input"), F.col("output")),
        "instruction": F.lit(R.ASSISTANT_RUBRIC),
        "output": _null(),
    })


def prompt_commit(df: DataFrame) -> DataFrame:
    """Code-change instruction records -> the code-change judge row."""
    return df.withColumns({
        "input": R.commit_input(merge_request("instruction", "input"), F.col("output")),
        "instruction": F.lit(R.COMMIT_RUBRIC),
        "output": _null(),
    })


def prompt_rp_log(df: DataFrame) -> DataFrame:
    """Chat records -> the roleplay judge row over the whole transcript, system messages
    included."""
    from gavel.functions.messages import render_transcript

    return df.withColumns({
        "instruction": R.rp_log_instruction(render_transcript("messages", include_system=True)),
        "input": _null(),
        "output": _null(),
    })


def prompt_rp_bio(df: DataFrame) -> DataFrame:
    """Roleplay records with a bio -> the judge row rating only the last message."""
    parts = records.split_last_reply(df)
    return parts.withColumns({
        "instruction": R.rp_bio_instruction(F.col("bio"), F.col("history"), F.col("reply")),
        "input": _null(),
        "output": _null(),
    }).drop("history", "reply")


def prompt_rp(df: DataFrame) -> DataFrame:
    """Roleplay rubric per row: the bio variant where ``bio`` is non-null, else the log
    variant. Both are computed as expressions and picked with ``when``; no split and union."""
    from gavel.functions.messages import all_but_last, last_message, render_transcript

    bio_variant = R.rp_bio_instruction(
        F.col("bio"),
        render_transcript(all_but_last("messages"), include_system=False),
        last_message("messages")["text"],
    )
    log_variant = R.rp_log_instruction(render_transcript("messages", include_system=True))
    return df.withColumns({
        "instruction": F.when(F.col("bio").isNotNull(), bio_variant).otherwise(log_variant),
        "input": _null(),
        "output": _null(),
    })


def check_rubric(rubric: str) -> str:
    if not callable(rubric) and rubric not in R.RUBRICS:
        raise ValueError(f"unknown rubric {rubric!r}; known: {', '.join(R.RUBRICS)}")
    return rubric


def judge_rows(df: DataFrame, rubric: str, kind: str) -> DataFrame:
    """Judge-table columns for valid records of one kind (``instruct``, ``commit``, ``chat``,
    ``roleplay``) under a rubric, built in or the caller's function; other columns are kept."""
    if callable(check_rubric(rubric)):
        return rubric(df)
    if rubric == "assistant":
        if kind in (records.CHAT, records.ROLEPLAY):
            df = records.to_instruct(df)
        return prompt_assistant(df)
    if rubric == "commitpack":
        if kind in (records.CHAT, records.ROLEPLAY):
            df = records.to_instruct(df)
        return prompt_commit(df)
    if kind in (records.INSTRUCT, "commit"):
        df = records.to_chat(df)
    if "bio" not in df.columns:
        df = df.withColumn("bio", _null())
    return prompt_rp(df)


def format_model_prompt(df: DataFrame, template: str, tokens: dict) -> DataFrame:
    """Add ``prompt``: the judge row wrapped in a model template, ending with ``Reasoning:``."""
    return df.withColumn(
        "prompt", templates.model_prompt(template, tokens, F.col("instruction"), F.col("input"))
    )


def template_tokens(prompt_tokens: DataFrame, template: str, limit: int = 10_000) -> dict:
    """Special tokens of one template as a plan-time dict (null text as empty).

    The prompt-token table is configuration of fixed size; the ``limit`` guard refuses to pull
    an unexpectedly large table to the driver."""
    rows = (
        prompt_tokens.where(F.col("template") == F.lit(template))
        .select("token_name", F.coalesce("token_text", F.lit("")).alias("token_text"))
        .dropDuplicates(["token_name"])
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"template {template!r} has more than {limit} special tokens")
    return {r["token_name"]: r["token_text"] for r in rows}
