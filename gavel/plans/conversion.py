"""Record jobs: normalise senders, validate, convert between record kinds, group turns.

Every job takes ``(spark, root)`` and keyword parameters; jobs on one dataset default to the
busiest dataset of their table. Chat and roleplay examples get positions and ids exactly as
instruction examples do (file order within the train split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions import messages as M
from gavel.operators import positions, records
from gavel.plans import defaults
from gavel.plans.selection import selected_examples
from gavel.sources.examples import FILE_KEY, select_split
from gavel.sources.tables import TableSet

def _null():
    return F.lit(None).cast("string")


def table_examples(t: TableSet, table: str, dataset: str | None = None) -> DataFrame:
    """assign_ids over one dataset of any file-based example table (busiest by default)."""
    raw = t.read(table)
    dataset = dataset or defaults.busiest_dataset(raw)
    return positions.with_records(raw, positions.numbered_keys(raw, dataset), dataset)


def every_example(t: TableSet, table: str) -> DataFrame:
    """assign_ids over all datasets of a file-based example table, each by itself."""
    raw, place = t.read(table), ["dataset", *FILE_KEY]
    keys = raw.select(*place, "split", "id")
    selected = select_split(keys.dropDuplicates(place), keep_flags=True, flags_from=keys)
    numbered = positions.assign_ids(selected).drop("split")
    return raw.drop("split", "id", "loaded_at").join(numbered, place).dropDuplicates(place)


def chat_records(t: TableSet, dataset: str | None = None) -> DataFrame:
    """Chat examples with normalised senders, validated by the chat rules."""
    df = records.normalize(table_examples(t, "chat_examples", dataset))
    return records.validate_chat(df)


def roleplay_records(t: TableSet, dataset: str | None = None) -> DataFrame:
    """Roleplay examples with normalised senders and ``bio``, validated by the roleplay rules
    (a record with a bio needs one message; without, the chat rules minus the model reply)."""
    df = records.normalize(table_examples(t, "roleplay_examples", dataset))
    df = df.withColumn("bio", F.col("model_char.description"))
    return records.validate_roleplay(df)


def commit_rows(t: TableSet, dataset: str | None = None) -> DataFrame:
    """Code-change examples as instruction records (ids are dataset.row_idx), validated."""
    df = records.commit_to_instruct(table_examples(t, "commit_examples", dataset))
    return records.validate_commit(df)


# ------------------------------------------------------------------ jobs

def normalize_senders(spark: SparkSession, root: str) -> DataFrame:
    """One row per message of every chat example, with its raw role and normalised sender."""
    t = TableSet(spark, root)
    chats = t.read("chat_examples").select("file_name", "file_pos", "messages")
    once = chats.dropDuplicates(["file_name", "file_pos"])
    exploded = once.select("file_name", "file_pos", F.posexplode("messages").alias("msg_no", "m"))
    return exploded.select(
        "file_name", "file_pos", F.col("msg_no").cast("int").alias("msg_no"),
        F.col("m.role").alias("role"), M.normalize_sender(F.col("m.role")).alias("sender"))


def validate_instruct_records(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Validity of every selected instruction example, with the first failing check."""
    t = TableSet(spark, root)
    rows = selected_examples(t, dataset or defaults.busiest_dataset(t.read("instruct_examples")))
    return records.validate_instruct(rows).select("id", "row_idx", "valid", "reason")


def validate_chat_records(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Validity of every selected chat example."""
    return chat_records(TableSet(spark, root), dataset).select("id", "row_idx", "valid", "reason")


def validate_roleplay_records(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Validity of every selected roleplay example."""
    return roleplay_records(TableSet(spark, root), dataset).select("id", "row_idx", "valid", "reason")


def to_instruct(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Valid chats as instruction records answered by their last model message."""
    valid = chat_records(TableSet(spark, root), dataset).where(F.col("valid"))
    return records.to_instruct(valid).select("id", "row_idx", "instruction", "input", "output")


def to_chat(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Instruction records as two-message chats."""
    t = TableSet(spark, root)
    rows = selected_examples(t, dataset or defaults.busiest_dataset(t.read("instruct_examples")))
    whole = rows.where(F.col("instruction").isNotNull() & F.col("output").isNotNull())
    return records.to_chat(whole).select("id", "row_idx", "messages")


def render_transcript(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Every valid chat rendered with and without system messages."""
    valid = chat_records(TableSet(spark, root), dataset).where(F.col("valid"))
    both = valid.select("id", "row_idx", "messages",
                        F.explode(F.array(F.lit(True), F.lit(False))).alias("include_system"))
    transcript = F.when(F.col("include_system"), M.render_transcript("messages", True)).otherwise(
        M.render_transcript("messages", False))
    return both.select("id", "row_idx", "include_system", transcript.alias("transcript"))


def split_last_reply(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Valid roleplay records with a bio, split into history and final reply."""
    rp = roleplay_records(TableSet(spark, root), dataset)
    rows = rp.where(F.col("valid") & F.col("bio").isNotNull())
    return records.split_last_reply(rows).select("id", "row_idx", "bio", "history", "reply")


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    """Instruction, chat and roleplay examples (the busiest dataset of each table) as one
    record table with a ``kind`` column. Roleplay rows without a character are chats."""
    t = TableSet(spark, root)
    inst = selected_examples(t, defaults.busiest_dataset(t.read("instruct_examples"))).select(
        "id", "row_idx", F.lit(records.INSTRUCT).alias("kind"), "instruction", "input", "output",
        F.lit(None).cast("array<struct<sender:string,text:string>>").alias("messages"),
        _null().alias("bio"))
    chat = records.normalize(table_examples(t, "chat_examples")).select(
        "id", "row_idx", F.lit(records.CHAT).alias("kind"), _null().alias("instruction"),
        _null().alias("input"), _null().alias("output"), "messages", _null().alias("bio"))
    rp = records.normalize(table_examples(t, "roleplay_examples")).select(
        "id", "row_idx",
        F.when(F.col("model_char").isNotNull(), F.lit(records.ROLEPLAY))
        .otherwise(F.lit(records.CHAT)).alias("kind"),
        _null().alias("instruction"), _null().alias("input"), _null().alias("output"), "messages",
        F.when(F.col("model_char").isNotNull(), F.col("model_char.description")).alias("bio"))
    return inst.unionByName(chat).unionByName(rp)


def commit_records(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Code-change examples as instruction records with a validity flag."""
    return commit_rows(TableSet(spark, root), dataset).select(
        "id", "row_idx", "instruction", "input", "output", "valid")


def group_turns(spark: SparkSession, root: str) -> DataFrame:
    """One ordered message list per conversation of the turn-per-row table."""
    return records.group_turns(TableSet(spark, root).read("turn_rows"))


def turn_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every assistant turn of the shared conversations, paired with the user turn before it."""
    return records.turn_pairs(TableSet(spark, root).read("conversations"))


# ------------------------------------------------------------------ reference SQL

# The busiest dataset of a table (copies collapsed), its train split and positions and ids.
_TABLE_CTE = """
WITH counts AS (
  SELECT dataset, count(*) AS n
  FROM (SELECT DISTINCT dataset, file_name, file_pos FROM {table})
  GROUP BY dataset
),
ds AS (SELECT dataset FROM counts ORDER BY n DESC, dataset LIMIT 1),
scan AS (
  SELECT DISTINCT ON (file_name, file_pos) * EXCLUDE (loaded_at)
  FROM {table} WHERE dataset = (SELECT dataset FROM ds)
),
sel AS (
  SELECT * FROM scan
  WHERE (split = 'train' AND (SELECT count(*) FROM scan WHERE split = 'train') > 0)
     OR (SELECT count(split) FROM scan) = 0
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY file_name, file_pos) - 1 AS row_idx FROM sel
),
ids AS ({ids})
"""

# Ids of tables that carry them (kept when the dataset has any) and of tables that do not.
_NATIVE_IDS = """
  SELECT * REPLACE (
    CASE WHEN (SELECT count(id) FROM scan) > 0 THEN id
         ELSE dataset || '.' || CAST(row_idx AS VARCHAR) END AS id)
  FROM ranked
"""
_POSITION_IDS = """
  SELECT *, dataset || '.' || CAST(row_idx AS VARCHAR) AS id FROM ranked
"""

# Sender of a raw role: trimmed, case folded, mapped to human, model or system.
_SENDER = """CASE lower(trim({r}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))
  WHEN 'user' THEN 'human' WHEN 'human' THEN 'human'
  WHEN 'assistant' THEN 'model' WHEN 'gpt' THEN 'model' WHEN 'model' THEN 'model'
  WHEN 'system' THEN 'system' END"""

NORMALIZE_SENDERS_SQL = """
WITH once AS (SELECT DISTINCT ON (file_name, file_pos) file_name, file_pos, messages FROM chat_examples),
msgs AS (
  SELECT file_name, file_pos, CAST(generate_subscripts(messages, 1) - 1 AS INTEGER) AS msg_no,
         unnest(messages) AS m
  FROM once
)
SELECT file_name, file_pos, msg_no, m.role AS role, """ + _SENDER.format(r="m.role") + """ AS sender
FROM msgs
"""

VALIDATE_INSTRUCT_RECORDS_SQL = _TABLE_CTE.format(table="instruct_examples", ids=_NATIVE_IDS) + """
SELECT id, row_idx,
       id IS NOT NULL AND instruction IS NOT NULL AND output IS NOT NULL AS valid,
       CASE WHEN id IS NULL THEN 'null id' WHEN instruction IS NULL THEN 'null instruction'
            WHEN output IS NULL THEN 'null output' END AS reason
FROM ids
"""

# Chats of the busiest chat dataset, senders normalised, with the checks of the chat rules.
_CHAT_CTE = _TABLE_CTE.format(table="chat_examples", ids=_NATIVE_IDS) + """,
norm AS (
  SELECT id, row_idx,
         list_transform(messages, lambda m: {'sender': """ + _SENDER.format(r="m.role") + """, 'text': m.content}) AS msgs
  FROM ids
),
checked AS (
  SELECT *,
    CASE WHEN msgs IS NULL OR len(msgs) = 0 THEN 'no messages'
         WHEN len(list_filter(msgs, lambda m: m.sender IS NULL)) > 0 THEN 'unknown sender'
         WHEN len(list_filter(msgs, lambda m: m.text IS NULL)) > 0 THEN 'null message text'
         WHEN coalesce(list_max(list_transform(list_zip(msgs, range(len(msgs))),
                 lambda p: CASE WHEN p[1].sender = 'model' THEN p[2] END)), -1) < 1
              THEN 'no model reply after a message'
    END AS reason
  FROM norm
)
"""

VALIDATE_CHAT_RECORDS_SQL = _CHAT_CTE + """
SELECT id, row_idx, reason IS NULL AS valid, reason FROM checked
"""

# Transcript line of a message.
_LINE = "(CASE m.sender WHEN 'human' THEN 'User: ' WHEN 'model' THEN 'Model: ' ELSE '' END || m.text)"

RENDER_TRANSCRIPT_SQL = _CHAT_CTE + """
SELECT id, row_idx, true AS include_system,
       coalesce(array_to_string(list_transform(msgs, lambda m: """ + _LINE + """), chr(10)), '') AS transcript
FROM checked WHERE reason IS NULL
UNION ALL
SELECT id, row_idx, false AS include_system,
       coalesce(array_to_string(list_transform(list_filter(msgs, lambda m: m.sender <> 'system'),
                lambda m: """ + _LINE + """), chr(10)), '') AS transcript
FROM checked WHERE reason IS NULL
"""

TO_INSTRUCT_SQL = _CHAT_CTE + """,
lastm AS (
  SELECT *, list_max(list_transform(list_zip(msgs, range(len(msgs))),
              lambda p: CASE WHEN p[1].sender = 'model' THEN p[2] END)) AS k
  FROM checked WHERE reason IS NULL
)
SELECT id, row_idx,
       CASE WHEN k = 1 AND msgs[1].sender = 'human' THEN msgs[1].text
            ELSE array_to_string(list_transform(msgs[1:k], lambda m: """ + _LINE + """), chr(10)) END
         AS instruction,
       CAST(NULL AS VARCHAR) AS input,
       msgs[k + 1].text AS output
FROM lastm
"""

TO_CHAT_SQL = _TABLE_CTE.format(table="instruct_examples", ids=_NATIVE_IDS) + """
SELECT id, row_idx,
       [{'sender': 'human',
         'text': CASE WHEN input IS NULL OR input = '' THEN instruction
                      ELSE instruction || chr(10) || chr(10) || input END},
        {'sender': 'model', 'text': output}] AS messages
FROM ids WHERE instruction IS NOT NULL AND output IS NOT NULL
"""

COMMIT_RECORDS_SQL = _TABLE_CTE.format(table="commit_examples", ids=_POSITION_IDS) + """
SELECT id, row_idx, message AS instruction, old_contents AS input, new_contents AS output,
       message IS NOT NULL AND new_contents IS NOT NULL AS valid
FROM ids
"""

GROUP_TURNS_SQL = """
WITH once AS (SELECT DISTINCT ON (dataset, conv_ref, turn_no) * FROM turn_rows)
SELECT dataset, conv_ref,
       list({'sender': """ + _SENDER.format(r="speaker") + """, 'text': utterance} ORDER BY turn_no) AS messages,
       CAST(count(*) AS INTEGER) AS n_turns
FROM once GROUP BY dataset, conv_ref
"""

TURN_PAIRS_SQL = """
WITH c AS (SELECT conv_id, turn, role, max(text) AS text FROM conversations GROUP BY ALL),
sys AS (SELECT conv_id, first(text ORDER BY turn IS NULL, turn) AS input FROM c WHERE role = 'system' GROUP BY conv_id)
SELECT CAST(a.conv_id AS VARCHAR) || ':' || CAST(a.turn AS VARCHAR) AS id, a.conv_id, a.turn,
       u.text AS instruction, s.input, a.text AS output
FROM c a
JOIN c u ON u.conv_id = a.conv_id AND u.turn = a.turn - 1 AND u.role = 'user'
LEFT JOIN sys s ON s.conv_id = a.conv_id
WHERE a.role = 'assistant'
"""

_ROLEPLAY_CHECKS = """
norm AS (
  SELECT id, row_idx, model_char.description AS bio,
         list_transform(messages, lambda m: {'sender': """ + _SENDER.format(r="m.role") + """, 'text': m.content}) AS msgs
  FROM ids
),
checked AS (
  SELECT *,
    CASE WHEN msgs IS NULL OR len(msgs) = 0 THEN 'no messages'
         WHEN len(list_filter(msgs, lambda m: m.sender IS NULL)) > 0 THEN 'unknown sender'
         WHEN len(list_filter(msgs, lambda m: m.text IS NULL)) > 0 THEN 'null message text'
    END AS reason
  FROM norm
)
"""

# Roleplay records of the busiest roleplay dataset, senders normalised, with the bio and the
# first failing check of the roleplay rules (no model reply required).
_ROLEPLAY_CTE = _TABLE_CTE.format(table="roleplay_examples", ids=_NATIVE_IDS) + "," + _ROLEPLAY_CHECKS

# The same for the chats and roleplay records of all datasets.
_ALL_CHATS_CTE = """
WITH loaded AS (
  SELECT 'chat' AS kind, dataset, split, file_name, file_pos, id, messages, NULL AS model_char FROM chat_examples
  UNION ALL SELECT 'rp', dataset, split, file_name, file_pos, id, messages, model_char FROM roleplay_examples
),
scan AS (SELECT DISTINCT ON (kind, dataset, file_name, file_pos) * FROM loaded),
flags AS (
  SELECT kind, dataset, count(*) FILTER (WHERE split = 'train') AS n_train, count(split) AS n_split, count(id) AS n_id
  FROM scan GROUP BY kind, dataset
),
sel AS (
  SELECT scan.*, n_id, row_number() OVER (PARTITION BY kind, dataset ORDER BY file_name, file_pos) - 1 AS row_idx
  FROM scan JOIN flags USING (kind, dataset) WHERE (split = 'train' AND n_train > 0) OR n_split = 0
),
ids AS (SELECT * REPLACE (CASE WHEN n_id > 0 THEN id ELSE dataset || '.' || row_idx END AS id) FROM sel),
""" + _ROLEPLAY_CHECKS.replace("SELECT id,", "SELECT kind, id,")

# Transcript of all messages, and of all but the last without system messages.
_FULL_TRANSCRIPT = "coalesce(array_to_string(list_transform(msgs, lambda m: " + _LINE + "), chr(10)), '')"
_BIO_HISTORY = ("coalesce(array_to_string(list_transform(list_filter(msgs[1:len(msgs) - 1], "
                "lambda m: m.sender <> 'system'), lambda m: " + _LINE + "), chr(10)), '')")

VALIDATE_ROLEPLAY_RECORDS_SQL = _ROLEPLAY_CTE + """
SELECT id, row_idx, reason IS NULL AS valid, reason FROM checked
"""

SPLIT_LAST_REPLY_SQL = _ROLEPLAY_CTE + """
SELECT id, row_idx, bio, """ + _BIO_HISTORY + """ AS history, msgs[len(msgs)].text AS reply
FROM checked WHERE reason IS NULL AND bio IS NOT NULL
"""

_NO_MESSAGES = "CAST(NULL AS STRUCT(sender VARCHAR, text VARCHAR)[])"
_NORMALISED = "list_transform(messages, lambda m: {'sender': " + _SENDER.format(r="m.role") + ", 'text': m.content})"

PARSE_RECORDS_SQL = (
    "SELECT * FROM (" + _TABLE_CTE.format(table="instruct_examples", ids=_NATIVE_IDS) + """
SELECT id, row_idx, 'instruct' AS kind, instruction, input, output, """ + _NO_MESSAGES + """ AS messages,
       CAST(NULL AS VARCHAR) AS bio
FROM ids)
UNION ALL
SELECT * FROM (""" + _TABLE_CTE.format(table="chat_examples", ids=_NATIVE_IDS) + """
SELECT id, row_idx, 'chat', NULL, NULL, NULL, """ + _NORMALISED + """, NULL FROM ids)
UNION ALL
SELECT * FROM (""" + _TABLE_CTE.format(table="roleplay_examples", ids=_NATIVE_IDS) + """
SELECT id, row_idx, CASE WHEN model_char IS NOT NULL THEN 'roleplay' ELSE 'chat' END, NULL, NULL,
       NULL, """ + _NORMALISED + """,
       CASE WHEN model_char IS NOT NULL THEN model_char.description END
FROM ids)
""")
