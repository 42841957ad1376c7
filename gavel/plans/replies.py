"""Reply jobs: the model stage in both modes, echo removal, score extraction, outcome
classification, and the conversation-answer rating job.

Every job takes ``(spark, root)``. The model stage is the only Python stage: a
``mapInPandas`` over Arrow batches with the backend loaded once per Python worker. Jobs that
need a backend take a picklable ``factory``; the default is the deterministic dry-run judge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions import templates
from gavel.functions.text import STATED_SCORE_PATTERN, last_stated_score
from gavel.functions.text import extract_score as score_of
from gavel.functions.text import strip_echo as strip_echo_col
from gavel.judges import GenerationSettings, JudgeFactory
from gavel.judges.dryrun import DryRunFactory
from gavel.operators import generation, outcomes, prompts, records
from gavel.plans.prompting import tokens_for
from gavel.plans.store_reports import work_root
from gavel.sources.store import RatingStore
from gavel.sources.tables import TableSet

GENERATED = ["id", "prompt", "raw", "finished", "error"]


def _prompts_of(t: TableSet, mode: str) -> DataFrame:
    return t.read("judge_replies").where(F.col("mode") == F.lit(mode)).select(
        "reply_id", "id", "prompt")


def _spread(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def judge_batched(spark: SparkSession, root: str, factory: JudgeFactory | None = None,
                  group_size: int = 128) -> DataFrame:
    """One reply per prompt of the batched replies, prompts sent in groups of ``group_size``
    (the last partial group included); a failed group is retried row by row. The default
    backend is the dry-run judge with its faults on, so errors, unfinished replies and echoes
    all occur."""
    factory = factory or DryRunFactory(faults=True)
    rows = _prompts_of(TableSet(spark, root), generation.BATCHED)
    settings = GenerationSettings(group_size=group_size)
    out = generation.generate(rows, factory, generation.BATCHED, settings, _spread(spark), "reply_id")
    return out.select(*GENERATED)


def judge_rowwise(spark: SparkSession, root: str, factory: JudgeFactory | None = None) -> DataFrame:
    """One reply per prompt of the row-wise replies, one prompt per call; an error fails only
    its row and ``finished`` is not checked (null)."""
    factory = factory or DryRunFactory(faults=True)
    rows = _prompts_of(TableSet(spark, root), generation.ROWWISE)
    out = generation.generate(rows, factory, generation.ROWWISE, GenerationSettings(group_size=1),
                              _spread(spark), "reply_id")
    return out.select(*GENERATED)


def _classified(t: TableSet) -> DataFrame:
    replies = t.read("judge_replies")
    return outcomes.classify(replies, trim=outcomes.trim_for_mode("mode"))


def strip_echo(spark: SparkSession, root: str) -> DataFrame:
    """Each stored reply without an exact copy of its prompt in front (trimmed in row-wise
    mode)."""
    replies = TableSet(spark, root).read("judge_replies")
    response = strip_echo_col("raw", "prompt", outcomes.trim_for_mode("mode"))
    return replies.select("reply_id", "id", response.alias("response"))


def extract_score(spark: SparkSession, root: str) -> DataFrame:
    """The first ``Score: N`` of each reply after echo removal."""
    echo = strip_echo(spark, root)
    return echo.select("reply_id", "id", score_of("response").alias("score"))


def classify_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Status, score and cleaned response of every stored reply."""
    return _classified(TableSet(spark, root)).select(
        "reply_id", "scope", "id", "status", "score", "response", "error")


def accept_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The replies that became ratings."""
    return outcomes.accepted(_classified(TableSet(spark, root))).select(
        "reply_id", "scope", "id", "score", "response")


def misread_scores(spark: SparkSession, root: str) -> DataFrame:
    """Ratings whose score is not the last number that the judge stated, such as a 10 read as 1 or
    a score quoted from the text under review."""
    stated = F.regexp_extract("response", r"(?s).*[sS]core: ([0-9]+(?:\.[0-9]+)?)", 1).cast("double")
    return accept_ratings(spark, root).withColumn("stated", stated).where("stated <> score").select(
        "reply_id", "scope", "id", "score", "stated")


def rescore_replies(spark: SparkSession, root: str, rule: Callable[[str], Column] = last_stated_score,
                    store: RatingStore | None = None, label: str = "rescored") -> DataFrame:
    """Status and score of every stored reply by another score rule, beside the old ones, without a
    model call. The new outcomes are appended to ``store`` (default: a new one in the work folder)
    under scopes of their own, ``<scope>/<label>``, so ratings by the old rule stay as they are. A
    retried id keeps an outcome for each reply; ``row_idx`` in the store is the reply's id."""
    store = store or RatingStore(spark, f"{work_root(spark)}/gavel-rescored/{uuid.uuid4().hex}")
    rows = outcomes.rescore(_classified(TableSet(spark, root)), rule)
    store.append_runs(rows.withColumns({
        "scope": F.concat("scope", F.lit(f"/{label}")), "row_idx": F.col("reply_id")}))
    return rows.select("reply_id", "scope", "id", "old_status", "old_score", "status", "score")


def report_failures(spark: SparkSession, root: str) -> DataFrame:
    """The replies that did not become ratings, with the reason."""
    return outcomes.failed(_classified(TableSet(spark, root))).select(
        "reply_id", "scope", "id", "status", "error", "response")


def rate_conversation_answers(spark: SparkSession, root: str, factory: JudgeFactory | None = None,
                              template: str = templates.DEFAULT_TEMPLATE) -> DataFrame:
    """Rate every assistant turn of the conversation table as the answer to the user turn
    before it, with the assistant rubric and the default template; keep the accepted
    ratings (id, score, response)."""
    factory = factory or DryRunFactory()
    t = TableSet(spark, root)
    pairs = records.validate_instruct(records.turn_pairs(t.read("conversations")))
    judged = prompts.prompt_assistant(pairs.where(F.col("valid")))
    rows = prompts.format_model_prompt(judged, template, tokens_for(t, template)).select("id", "prompt")
    gen = generation.generate(rows, factory, generation.BATCHED, GenerationSettings(),
                              _spread(spark), "id")
    return outcomes.accepted(outcomes.classify(gen)).select("id", "score", "response")


# ------------------------------------------------------------------ reference SQL

# Python's white-space set (str.isspace), for trimming row-wise replies.
_WS = " || ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
    8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288))

STRIP_ECHO_SQL = """
WITH cut AS (
  SELECT reply_id, id, mode,
         CASE WHEN starts_with(raw, prompt) THEN substr(raw, length(prompt) + 1) ELSE raw END AS r
  FROM judge_replies
)
SELECT reply_id, id, CASE WHEN mode = 'rowwise' THEN trim(r, """ + _WS + """) ELSE r END AS response
FROM cut
"""

EXTRACT_SCORE_SQL = """
WITH cut AS (
  SELECT reply_id, id, mode,
         CASE WHEN starts_with(raw, prompt) THEN substr(raw, length(prompt) + 1) ELSE raw END AS r
  FROM judge_replies
),
resp AS (
  SELECT reply_id, id,
         CASE WHEN mode = 'rowwise' THEN trim(r, """ + _WS + """) ELSE r END AS response
  FROM cut
)
SELECT reply_id, id,
       TRY_CAST(NULLIF(regexp_extract(response, '[sS]core: ([0-5](\\.5)?)', 1), '') AS DOUBLE) AS score
FROM resp
"""

CLASSIFY_OUTCOMES_SQL = """
WITH cut AS (
  SELECT *,
         CASE WHEN starts_with(raw, prompt) THEN substr(raw, length(prompt) + 1) ELSE raw END AS r
  FROM judge_replies
),
resp AS (
  SELECT *, CASE WHEN error IS NOT NULL OR raw IS NULL THEN NULL
                 WHEN mode = 'rowwise' THEN trim(r, """ + _WS + """) ELSE r END AS response
  FROM cut
),
sc AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(response, '[sS]core: ([0-5](\\.5)?)', 1), '') AS DOUBLE) AS s
  FROM resp
),
st AS (
  SELECT *, CASE WHEN error IS NOT NULL OR raw IS NULL THEN 'error'
                 WHEN finished = false THEN 'unfinished'
                 WHEN s IS NULL THEN 'no_score' ELSE 'ok' END AS status
  FROM sc
)
SELECT reply_id, scope, id, status, CASE WHEN status = 'ok' THEN s END AS score, response, error
FROM st
"""

ACCEPT_RATINGS_SQL = """
WITH c AS (""" + CLASSIFY_OUTCOMES_SQL + """)
SELECT reply_id, scope, id, score, response FROM c WHERE status = 'ok'
"""

MISREAD_SCORES_SQL = """
WITH c AS (""" + CLASSIFY_OUTCOMES_SQL + """),
s AS (SELECT *, CAST(regexp_extract(response, '(?s).*[sS]core: ([0-9]+(?:\\.[0-9]+)?)', 1) AS DOUBLE) AS stated
      FROM c WHERE status = 'ok')
SELECT reply_id, scope, id, score, stated FROM s WHERE stated <> score
"""

RESCORE_REPLIES_SQL = """
WITH c AS (""" + CLASSIFY_OUTCOMES_SQL + """),
n AS (SELECT *, TRY_CAST(regexp_extract_all(response, '""" + STATED_SCORE_PATTERN + """', 1)[-1] AS DOUBLE) AS stated
      FROM c),
s AS (SELECT *, CASE WHEN status IN ('ok', 'no_score') AND stated <= 5.5 THEN stated END AS again FROM n)
SELECT reply_id, scope, id, status AS old_status, score AS old_score,
       CASE WHEN status IN ('error', 'unfinished') THEN status
            WHEN again IS NULL THEN 'no_score' ELSE 'ok' END AS status, again AS score
FROM s
"""

REPORT_FAILURES_SQL = """
WITH c AS (""" + CLASSIFY_OUTCOMES_SQL + """)
SELECT reply_id, scope, id, status, error, response FROM c WHERE status <> 'ok'
"""

# What the dry-run judge (faults on) gives each prompt, from h = the first 8 hex digits of
# the prompt's MD5: an error, an unfinished reply, no verdict, an echo, or a normal reply.
_DRY_RUN_REPLIES = """
WITH p AS (
  SELECT id, prompt, ('0x' || substr(md5(prompt), 1, 8))::BIGINT AS h
  FROM judge_replies WHERE mode = '{mode}'
),
r AS (
  SELECT id, prompt, h % 20 AS k,
         ' Checked.' || chr(10) || 'Score: ' ||
         CASE WHEN (2 + (h // 20) % 9) % 2 = 0 THEN CAST((2 + (h // 20) % 9) // 2 AS VARCHAR)
              ELSE CAST((2 + (h // 20) % 9) // 2 AS VARCHAR) || '.5' END AS normal
  FROM p
)
SELECT id, prompt,
       CASE k WHEN 0 THEN NULL WHEN 2 THEN ' No verdict.' WHEN 3 THEN prompt || normal
              ELSE normal END AS raw,
       CASE WHEN k = 0 THEN NULL WHEN {rowwise} THEN NULL WHEN k = 1 THEN false ELSE true END
         AS finished,
       CASE WHEN k = 0 THEN 'DryRunError: dry-run judge failed on purpose' END AS error
FROM r
"""

JUDGE_BATCHED_SQL = _DRY_RUN_REPLIES.replace("{mode}", "batched").replace("{rowwise}", "false")
JUDGE_ROWWISE_SQL = _DRY_RUN_REPLIES.replace("{mode}", "rowwise").replace("{rowwise}", "true")


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _conversation_answers_sql() -> str:
    from gavel.functions import rubrics as R

    t = templates.TEMPLATES[templates.DEFAULT_TEMPLATE]
    tok = "(SELECT coalesce(max(token_text), '') FROM prompt_tokens WHERE template = 'alpaca' AND token_name = 'bos_token')"
    head = f"replace({_sql_text(t.head)}, '{{bos_token}}', {tok})"
    return """
WITH c AS (SELECT conv_id, turn, role, max(text) AS text FROM conversations GROUP BY ALL),
sys AS (SELECT conv_id, first(text ORDER BY turn IS NULL, turn) AS input FROM c WHERE role = 'system' GROUP BY conv_id),
pairs AS (
  SELECT CAST(a.conv_id AS VARCHAR) || ':' || CAST(a.turn AS VARCHAR) AS id,
         u.text AS instruction, s.input, a.text AS output
  FROM c a
  JOIN c u ON u.conv_id = a.conv_id AND u.turn = a.turn - 1 AND u.role = 'user'
  LEFT JOIN sys s ON s.conv_id = a.conv_id
  WHERE a.role = 'assistant' AND u.text IS NOT NULL AND a.text IS NOT NULL
),
judge AS (
  SELECT id,
         chr(10) || 'Request:' || chr(10) || '```' || chr(10)
         || CASE WHEN input IS NULL OR input = '' THEN instruction
                 ELSE instruction || chr(10) || chr(10) || input END
         || chr(10) || '```' || chr(10) || 'Candidate Response:' || chr(10) || '```' || chr(10)
         || output || chr(10) || '```' AS judge_input
  FROM pairs
),
p AS (
  SELECT id, """ + head + " || " + _sql_text(R.ASSISTANT_RUBRIC) + """
         || """ + _sql_text(t.input_sep) + """ || judge_input
         || """ + _sql_text(t.tail + templates.CUE) + """ AS prompt
  FROM judge
),
h AS (SELECT id, ('0x' || substr(md5(prompt), 1, 8))::BIGINT AS h FROM p),
n AS (SELECT id, 2 + (h // 20) % 9 AS n FROM h)
SELECT id, n / 2.0 AS score,
       ' Checked.' || chr(10) || 'Score: ' ||
       CASE WHEN n % 2 = 0 THEN CAST(n // 2 AS VARCHAR) ELSE CAST(n // 2 AS VARCHAR) || '.5' END
         AS response
FROM n
"""


# Accepted ratings of every conversation answer under the dry-run judge (faults off).
RATE_CONVERSATION_ANSWERS_SQL = _conversation_answers_sql()
