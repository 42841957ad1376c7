"""Outcome classification of generated replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.text import extract_score, strip_echo

OK, ERROR, UNFINISHED, NO_SCORE, BAD_RECORD = "ok", "error", "unfinished", "no_score", "bad_record"
FAILURES = (BAD_RECORD, ERROR, UNFINISHED, NO_SCORE)


def classify(df: DataFrame, trim: Column | bool = False) -> DataFrame:
    """Add ``status``, ``score`` and ``response`` from ``raw``, ``prompt``, ``finished``,
    ``error``.

    status is the first that applies: error (an error or no reply), unfinished (finished is
    false; null means not checked), no_score, ok. response is the reply with any echo of the
    prompt removed (trimmed when ``trim``), null for errors; score is set for ok rows only."""
    response = strip_echo("raw", "prompt", trim)
    failed = F.col("error").isNotNull() | F.col("raw").isNull()
    out = df.withColumn("_response", F.when(~failed, response)).withColumn(
        "_score", extract_score("_response")
    )
    status = (
        F.when(failed, F.lit(ERROR))
        .when(F.col("finished") == F.lit(False), F.lit(UNFINISHED))
        .when(F.col("_score").isNull(), F.lit(NO_SCORE))
        .otherwise(F.lit(OK))
    )
    out = out.withColumn("status", status)
    return (
        out.withColumn("score", F.when(F.col("status") == OK, F.col("_score")))
        .withColumn("response", F.col("_response"))
        .drop("_response", "_score")
    )


def rescore(outcomes: DataFrame, rule: Callable[[str], Column]) -> DataFrame:
    """Read scores again from the responses of classified outcomes: ``rule`` takes the response
    column's name and gives a score, or null for none. The earlier ``status`` and ``score`` become
    ``old_status`` and ``old_score``. Only outcomes with a finished reply can change."""
    read = F.col("old_status").isin(OK, NO_SCORE)
    return outcomes.withColumnsRenamed({"status": "old_status", "score": "old_score"}).withColumn(
        "score", F.when(read, rule("response")).cast("double")).withColumn(
        "status", F.when(~read, F.col("old_status")).when(F.col("score").isNull(), F.lit(NO_SCORE)).otherwise(F.lit(OK)))


def accepted(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") == OK)


def failed(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("status") != OK)


def trim_for_mode(mode_col: str = "mode") -> Column:
    """Row-wise replies are trimmed, batched ones are not."""
    return F.coalesce(F.col(mode_col) == F.lit("rowwise"), F.lit(False))
