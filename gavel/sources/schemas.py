"""Fixed schemas of every table the library reads or writes.

Reading with a fixed schema means no inference pass over the files, the same column types for
every file of a dataset, and a clear error instead of a silent type change when a file drifts.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


RAW_MESSAGE = T.StructType([_f("role", S), _f("content", S)])
MESSAGE = T.StructType([_f("sender", S), _f("text", S)])
MESSAGES = T.ArrayType(MESSAGE, True)

_FILE_COLUMNS = [_f("dataset", S), _f("split", S), _f("file_name", S), _f("file_pos", L)]

INSTRUCT_EXAMPLES = T.StructType(
    _FILE_COLUMNS
    + [_f("id", S), _f("instruction", S), _f("input", S), _f("output", S), _f("loaded_at", TS)]
)

CHAT_EXAMPLES = T.StructType(
    _FILE_COLUMNS
    + [_f("id", S), _f("messages", T.ArrayType(RAW_MESSAGE, True)), _f("loaded_at", TS)]
)

ROLEPLAY_EXAMPLES = T.StructType(
    _FILE_COLUMNS
    + [
        _f("id", S),
        _f("messages", T.ArrayType(RAW_MESSAGE, True)),
        _f("model_char", T.StructType([_f("name", S), _f("description", S)])),
        _f("loaded_at", TS),
    ]
)

COMMIT_EXAMPLES = T.StructType(
    _FILE_COLUMNS
    + [
        _f("commit_sha", S),
        _f("subject", S),
        _f("message", S),
        _f("old_file", S),
        _f("new_file", S),
        _f("old_contents", S),
        _f("new_contents", S),
        _f("lang", S),
        _f("license", S),
        _f("repos", S),
        _f("loaded_at", TS),
    ]
)

TURN_ROWS = T.StructType(
    [
        _f("dataset", S),
        _f("conv_ref", S),
        _f("turn_no", I),
        _f("speaker", S),
        _f("utterance", S),
        _f("sent_at", TS),
    ]
)

CONVERSATIONS = T.StructType([_f("conv_id", L), _f("turn", L), _f("role", S), _f("text", S)])

JUDGE_REPLIES = T.StructType(
    [
        _f("reply_id", L),
        _f("scope", S),
        _f("id", S),
        _f("mode", S),
        _f("prompt", S),
        _f("raw", S),
        _f("finished", B),
        _f("error", S),
        _f("generated_at", TS),
    ]
)

# The rating store: one row per outcome of one example in one run.
RATING_LOG = T.StructType(
    [
        _f("id", S),
        _f("scope", S),
        _f("row_idx", L),
        _f("run_seq", L),
        _f("status", S),
        _f("score", D),
        _f("response", S),
        _f("error", S),
        _f("written_at", TS),
    ]
)

JUDGE_SCOPES = T.StructType(
    [
        _f("scope", S),
        _f("dataset", S),
        _f("split", S),
        _f("files", T.ArrayType(S, True)),
        _f("layout", S),
        _f("rubric", S),
        _f("template", S),
        _f("model", S),
        _f("mode", S),
        _f("group_size", I),
        _f("temperature", D),
        _f("top_p", D),
        _f("top_k", I),
        _f("max_reply_tokens", I),
        _f("created_at", TS),
    ]
)

PROMPT_TOKENS = T.StructType([_f("template", S), _f("token_name", S), _f("token_text", S)])

# Output of the generation stage.
GENERATION = T.StructType(
    [_f("id", S), _f("prompt", S), _f("raw", S), _f("finished", B), _f("error", S)]
)

# Outcome of one judged (or quarantined) example, before it is stamped with scope and run.
OUTCOME = T.StructType(
    [
        _f("id", S),
        _f("row_idx", L),
        _f("status", S),
        _f("score", D),
        _f("response", S),
        _f("error", S),
    ]
)

BY_TABLE = {
    "instruct_examples": INSTRUCT_EXAMPLES,
    "chat_examples": CHAT_EXAMPLES,
    "roleplay_examples": ROLEPLAY_EXAMPLES,
    "commit_examples": COMMIT_EXAMPLES,
    "turn_rows": TURN_ROWS,
    "conversations": CONVERSATIONS,
    "judge_replies": JUDGE_REPLIES,
    "rating_log": RATING_LOG,
    "judge_scopes": JUDGE_SCOPES,
    "prompt_tokens": PROMPT_TOKENS,
}
