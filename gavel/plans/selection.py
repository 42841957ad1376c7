"""Selection jobs over the instruction-example table: scan, split, positions and ids, slice,
shuffle, duplicates, the resume filter, pending counts and commit chunks.

Every job takes ``(spark, root)``, where ``root`` is the folder of tables, plus keyword
parameters. Jobs on one dataset default to the busiest one, jobs on one scope to its first
scope (see :mod:`gavel.plans.defaults`).

The ``*_SQL`` constants state the same results in plain SQL over the tables registered as
views under their names; tests compare the jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.text import merge_request as merge_request_col
from gavel.operators import positions
from gavel.plans import defaults
from gavel.sources.examples import scan_dataset as scan_rows
from gavel.sources.examples import scan_for_scopes
from gavel.sources.examples import select_split as split_rows
from gavel.sources.store import scan_ratings as ok_ids
from gavel.sources.tables import TableSet

SCAN_COLUMNS = ["dataset", "split", "file_name", "file_pos", "id", "instruction", "input", "output"]


def _tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def _dataset(t: TableSet, dataset: str | None) -> str:
    return dataset or defaults.busiest_dataset(t.read("instruct_examples"))


def _scope(t: TableSet, scope: str | None) -> str:
    if scope:
        return scope
    return defaults.first_scope(t.read("judge_scopes"), t.read("instruct_examples"),
                                layout="alpaca", rubric="assistant")


def selected_examples(t: TableSet, dataset: str, files: Sequence[str] = ()) -> DataFrame:
    """assign_ids over the train split (or the whole unsplit dataset) of one dataset, with
    every value column."""
    raw = t.read("instruct_examples")
    return positions.with_records(raw, positions.numbered_keys(raw, dataset, files), dataset, files)


def scope_examples(t: TableSet, scope: str) -> DataFrame:
    """Keys of the selected examples of a scope's dataset, limited to the scope's file list."""
    cfg = t.read("judge_scopes").where(F.col("scope") == F.lit(scope)).select("dataset", "files")
    rows = cfg.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"scope {scope!r} is {'unknown' if not rows else 'not unique'}")
    return positions.numbered_keys(t.read("instruct_examples"), rows[0]["dataset"],
                                   tuple(rows[0]["files"] or ()))


# ------------------------------------------------------------------ jobs

def scan_dataset(spark: SparkSession, root: str, dataset: str | None = None,
                 files: Sequence[str] = ()) -> DataFrame:
    """Rows of one dataset (only the listed files when given), one per record, load time
    dropped."""
    t = _tables(spark, root)
    return scan_rows(t.read("instruct_examples"), _dataset(t, dataset), files).select(*SCAN_COLUMNS)


def select_split(spark: SparkSession, root: str, dataset: str | None = None,
                 files: Sequence[str] = ()) -> DataFrame:
    """The train split of a dataset, or all of an unsplit one."""
    return split_rows(scan_dataset(spark, root, dataset, files)).select(*SCAN_COLUMNS)


def assign_ids(spark: SparkSession, root: str, dataset: str | None = None,
               files: Sequence[str] = ()) -> DataFrame:
    """Dense 0-based positions by (file_name, file_pos) and string ids."""
    t = _tables(spark, root)
    return positions.numbered_keys(t.read("instruct_examples"), _dataset(t, dataset), files).select(
        "dataset", "file_name", "file_pos", "row_idx", "id")


def slice_rows(spark: SparkSession, root: str, dataset: str | None = None, offset: int = -1,
               last_index: int = -1) -> DataFrame:
    """Positions in [offset, last_index); negative bounds are open."""
    ids = assign_ids(spark, root, dataset)
    return positions.slice_rows(ids, offset, last_index)


def shuffle_rows(spark: SparkSession, root: str, dataset: str | None = None, offset: int = -1,
                 last_index: int = -1, seed: int = positions.DEFAULT_SEED) -> DataFrame:
    """A repeatable permutation of the selected rows."""
    rows = positions.slice_rows(assign_ids(spark, root, dataset), offset, last_index)
    return positions.shuffle_rows(rows.select("id", "row_idx"), seed).select(
        "id", "row_idx", "shuffle_pos")


def merge_request(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """The request text of every selected example."""
    t = _tables(spark, root)
    rows = selected_examples(t, _dataset(t, dataset))
    return rows.select("id", "row_idx", merge_request_col("instruction", "input").alias("request"))


def duplicate_ids(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Ids carried by more than one record, with how many versions of the content they have.

    Versions are counted by a SHA-256 digest of the (instruction, input, output) triple (nulls
    written as JSON nulls, so a null and the text 'null' differ), so long texts are not
    shuffled; the count is partial-aggregated per id before the exchange."""
    t = _tables(spark, root)
    rows = selected_examples(t, _dataset(t, dataset)).where(F.col("id").isNotNull())
    digest = F.sha2(F.to_json(F.array(F.col("instruction"), F.col("input"), F.col("output"))), 256)
    per_version = rows.groupBy("id", digest.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    out = per_version.groupBy("id").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return out.where(F.col("n_rows") > 1).select(
        "id", F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_versions").cast("long").alias("n_versions"))


def skip_rated(spark: SparkSession, root: str, scope: str | None = None, offset: int = -1,
               last_index: int = -1) -> DataFrame:
    """Selected rows of the scope's dataset whose id has no accepted rating in the scope."""
    t = _tables(spark, root)
    scope = _scope(t, scope)
    rows = positions.slice_rows(scope_examples(t, scope), offset, last_index)
    rated = ok_ids(t.read("rating_log"), scope)
    return rows.join(rated, "id", "left_anti").select("id", "row_idx")


def chunk_pending(spark: SparkSession, root: str, scope: str | None = None, chunk_size: int = 16,
                  shuffle: bool = False, seed: int = positions.DEFAULT_SEED) -> DataFrame:
    """Commit chunks of the pending rows: rank (by position or shuffled position) div
    chunk_size."""
    pending = skip_rated(spark, root, scope)
    by = "row_idx"
    if shuffle:
        pending, by = positions.shuffle_rows(pending, seed), "shuffle_pos"
    return positions.chunk_rows(pending, chunk_size, by).select("id", "row_idx", "chunk")


def _with_run_ids(t: TableSet, scope: str) -> DataFrame:
    """Every selected example of the scope's dataset, with the id that a run of the scope gives it
    (``run_id``). A run numbers the examples of the scope's listed files only, so where a dataset
    has no ids of its own, those numbers differ from positions in the whole dataset."""
    row = t.read("judge_scopes").where(F.col("scope") == F.lit(scope)).select("dataset", "files").first()
    rows = selected_examples(t, row["dataset"])
    if not row["files"]:
        return rows.withColumn("run_id", F.col("id"))
    ran = positions.numbered_keys(t.read("instruct_examples"), row["dataset"], row["files"]).select(
        "file_name", "file_pos", F.col("id").alias("run_id"))
    return rows.join(ran, ["file_name", "file_pos"], "left")


def stale_ratings(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Current ratings of a scope whose id names no example that the scope selects."""
    from gavel.operators.store_views import latest_ratings

    t = _tables(spark, root)
    scope = _scope(t, scope)
    ids = _with_run_ids(t, scope).select(F.col("run_id").alias("id")).where("id is not null").distinct()
    current = latest_ratings(t.read("rating_log").where(F.col("scope") == F.lit(scope)))
    return current.join(ids, "id", "left_anti").select("scope", "id", "score")


def ratings_with_examples(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Every selected example of the scope's dataset with its current rating, if any."""
    from gavel.operators.store_views import latest_ratings

    t = _tables(spark, root)
    scope = _scope(t, scope)
    current = latest_ratings(t.read("rating_log").where(F.col("scope") == F.lit(scope)))
    current = current.select(F.col("id").alias("run_id"), "score", "response")
    return _with_run_ids(t, scope).join(current, "run_id", "left").select(
        "id", "row_idx", "instruction", "input", "output", "score", "response")


def _per_scope_selection(t: TableSet) -> tuple[DataFrame, DataFrame]:
    """(scopes whose dataset has instruction rows, their selected rows with id and row_idx).

    All scopes are handled in one pass: each example row meets the (broadcast, fixed-size)
    configurations of its own dataset, and positions are ranked per scope."""
    examples = t.read("instruct_examples").select("dataset", "split", "file_name", "file_pos", "id")
    scopes = t.read("judge_scopes").select("scope", "dataset", "files")
    present = examples.select("dataset").distinct()
    wanted = scopes.join(present, "dataset", "left_semi").select("scope", "dataset")
    scanned = scan_for_scopes(examples, scopes)
    loaded = scan_for_scopes(examples, scopes, collapse=False)
    selected = positions.assign_ids(
        split_rows(scanned, group="scope", keep_flags=True, flags_from=loaded), group="scope")
    return wanted, selected.select("scope", "id", "row_idx")


def _pending(t: TableSet, selected: DataFrame) -> DataFrame:
    rated = t.read("rating_log").where(F.col("status") == F.lit("ok")).select("scope", "id").distinct()
    return rated, selected.join(rated, ["scope", "id"], "left_anti")


def pending_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per scope: selected rows, rows a run would still judge, their distinct ids, and the
    rated ids that still name a selected row."""
    t = _tables(spark, root)
    wanted, selected = _per_scope_selection(t)
    rated, pending = _pending(t, selected)
    sel = selected.groupBy("scope").agg(F.count(F.lit(1)).alias("selected"))
    pend = pending.groupBy("scope").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.countDistinct("id").alias("pending_ids"))
    named = rated.join(selected.select("scope", "id").distinct(), ["scope", "id"], "left_semi")
    rated_n = named.groupBy("scope").agg(F.count(F.lit(1)).alias("rated_ids"))
    out = wanted.join(sel, "scope", "left").join(pend, "scope", "left").join(rated_n, "scope", "left")
    return out.select("scope", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("selected", "pending_rows", "pending_ids", "rated_ids")])


def approx_pending_count(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per scope, an estimate of the distinct pending ids from a HyperLogLog++ sketch over
    the whole input: partial sketches merge across tasks, so no id set is ever gathered."""
    t = _tables(spark, root)
    wanted, selected = _per_scope_selection(t)
    _, pending = _pending(t, selected)
    est = pending.groupBy("scope").agg(F.approx_count_distinct("id", rsd).alias("_e"))
    return wanted.join(est, "scope", "left").select(
        "scope", F.coalesce(F.col("_e"), F.lit(0)).cast("double").alias("pending_estimate"))


# ------------------------------------------------------------------ reference SQL

# The busiest instruction dataset, its records (copies collapsed), its train split and the
# positions and ids of the selected rows.
SELECTED_CTE = """
WITH counts AS (
  SELECT dataset, count(*) AS n
  FROM (SELECT DISTINCT dataset, file_name, file_pos FROM instruct_examples)
  GROUP BY dataset
),
ds AS (SELECT dataset FROM counts ORDER BY n DESC, dataset LIMIT 1),
scan AS (
  SELECT DISTINCT ON (file_name, file_pos)
         dataset, split, file_name, file_pos, id, instruction, input, output
  FROM instruct_examples WHERE dataset = (SELECT dataset FROM ds)
),
sel AS (
  SELECT * FROM scan
  WHERE (split = 'train' AND (SELECT count(*) FROM scan WHERE split = 'train') > 0)
     OR (SELECT count(split) FROM scan) = 0
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY file_name, file_pos) - 1 AS row_idx FROM sel
),
ids AS (
  SELECT dataset, split, file_name, file_pos, row_idx, instruction, input, output,
         CASE WHEN (SELECT count(id) FROM scan) > 0 THEN id
              ELSE dataset || '.' || CAST(row_idx AS VARCHAR) END AS id
  FROM ranked
)
"""

SCAN_DATASET_SQL = SELECTED_CTE + """
SELECT dataset, split, file_name, file_pos, id, instruction, input, output FROM scan
"""

SELECT_SPLIT_SQL = SELECTED_CTE + """
SELECT dataset, split, file_name, file_pos, id, instruction, input, output FROM sel
"""

ASSIGN_IDS_SQL = SELECTED_CTE + """
SELECT dataset, file_name, file_pos, row_idx, id FROM ids
"""

SLICE_ROWS_SQL = SELECTED_CTE + """
SELECT dataset, file_name, file_pos, row_idx, id FROM ids
"""

MERGE_REQUEST_SQL = SELECTED_CTE + """
SELECT id, row_idx,
       CASE WHEN input IS NULL OR input = '' THEN instruction
            ELSE instruction || chr(10) || chr(10) || input END AS request
FROM ids
"""

DUPLICATE_IDS_SQL = SELECTED_CTE + """
SELECT id, count(*) AS n_rows,
       count(DISTINCT [instruction, input, output]) AS n_versions
FROM ids WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""

# The first alpaca/assistant scope (by name) of the busiest dataset among those such scopes
# name, and that dataset's selected rows (limited to the scope's files in SCOPE_CTE, all of
# the dataset in SCOPE_DATASET_CTE).
_SCOPE_CTE_TEXT = """
WITH cand AS (
  SELECT * FROM judge_scopes WHERE layout = 'alpaca' AND rubric = 'assistant'
),
counts AS (
  SELECT dataset, count(*) AS n
  FROM (SELECT DISTINCT dataset, file_name, file_pos FROM instruct_examples
        WHERE dataset IN (SELECT dataset FROM cand))
  GROUP BY dataset
),
ds AS (SELECT dataset FROM counts ORDER BY n DESC, dataset LIMIT 1),
sc AS (SELECT * FROM cand WHERE dataset = (SELECT dataset FROM ds) ORDER BY scope LIMIT 1),
scan AS (
  SELECT DISTINCT ON (file_name, file_pos)
         dataset, split, file_name, file_pos, id, instruction, input, output
  FROM instruct_examples
  WHERE dataset = (SELECT dataset FROM sc)
    AND (len((SELECT files FROM sc)) = 0 OR list_contains((SELECT files FROM sc), file_name)
         OR {all_files})
),
sel AS (
  SELECT * FROM scan
  WHERE (split = 'train' AND (SELECT count(*) FROM scan WHERE split = 'train') > 0)
     OR (SELECT count(split) FROM scan) = 0
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY file_name, file_pos) - 1 AS row_idx FROM sel
),
ids AS (
  SELECT dataset, file_name, file_pos, row_idx, instruction, input, output,
         CASE WHEN (SELECT count(id) FROM scan) > 0 THEN id
              ELSE dataset || '.' || CAST(row_idx AS VARCHAR) END AS id
  FROM ranked
),
rated AS (
  SELECT DISTINCT id FROM rating_log
  WHERE scope = (SELECT scope FROM sc) AND status = 'ok'
),
pending AS (
  SELECT * FROM ids WHERE id IS NULL OR id NOT IN (SELECT id FROM rated)
)
"""
SCOPE_CTE = _SCOPE_CTE_TEXT.replace("{all_files}", "false")
SCOPE_DATASET_CTE = _SCOPE_CTE_TEXT.replace("{all_files}", "true")

SKIP_RATED_SQL = SCOPE_CTE + """
SELECT id, row_idx FROM pending
"""

CHUNK_PENDING_SQL = SCOPE_CTE + """
SELECT id, row_idx, (row_number() OVER (ORDER BY row_idx) - 1) // 16 AS chunk FROM pending
"""

_LATEST_CTE = """,
ok_rows AS (SELECT DISTINCT * FROM rating_log WHERE status = 'ok'),
latest AS (
  SELECT scope, id, score, response, run_seq FROM (
    SELECT *, row_number() OVER (
      PARTITION BY scope, id
      ORDER BY run_seq DESC, row_idx DESC, written_at DESC, response DESC NULLS LAST,
               score DESC NULLS LAST) AS rn
    FROM ok_rows) WHERE rn = 1
)
"""

STALE_RATINGS_SQL = SCOPE_DATASET_CTE + _LATEST_CTE + """
SELECT scope, id, score FROM latest
WHERE scope = (SELECT scope FROM sc)
  AND id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
"""

RATINGS_WITH_EXAMPLES_SQL = SCOPE_DATASET_CTE + _LATEST_CTE + """
SELECT i.id, i.row_idx, i.instruction, i.input, i.output, l.score, l.response
FROM ids i LEFT JOIN (SELECT * FROM latest WHERE scope = (SELECT scope FROM sc)) l ON i.id = l.id
"""

PENDING_COUNTS_SQL = """
WITH present AS (SELECT DISTINCT dataset FROM instruct_examples),
sc AS (SELECT scope, dataset, files FROM judge_scopes WHERE dataset IN (SELECT dataset FROM present)),
scan AS (
  SELECT DISTINCT ON (s.scope, e.file_name, e.file_pos)
         s.scope, e.dataset, e.split, e.file_name, e.file_pos, e.id
  FROM sc s JOIN instruct_examples e ON e.dataset = s.dataset
  WHERE len(s.files) = 0 OR list_contains(s.files, e.file_name)
),
flags AS (
  SELECT scope, count(*) FILTER (WHERE split = 'train') AS n_train, count(split) AS n_split,
         count(id) AS n_id
  FROM scan GROUP BY scope
),
sel AS (
  SELECT s.*, f.n_id FROM scan s JOIN flags f USING (scope)
  WHERE (s.split = 'train' AND f.n_train > 0) OR f.n_split = 0
),
ids AS (
  SELECT scope,
         CASE WHEN n_id > 0 THEN id
              ELSE dataset || '.' || CAST(row_number() OVER (PARTITION BY scope ORDER BY file_name, file_pos) - 1 AS VARCHAR)
         END AS id
  FROM sel
),
rated AS (SELECT DISTINCT scope, id FROM rating_log WHERE status = 'ok'),
pending AS (
  SELECT i.* FROM ids i
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.scope = i.scope AND r.id = i.id)
)
SELECT sc.scope,
       (SELECT count(*) FROM ids WHERE ids.scope = sc.scope) AS selected,
       (SELECT count(*) FROM pending p WHERE p.scope = sc.scope) AS pending_rows,
       (SELECT count(DISTINCT id) FROM pending p WHERE p.scope = sc.scope) AS pending_ids,
       (SELECT count(*) FROM rated r WHERE r.scope = sc.scope
          AND r.id IN (SELECT id FROM ids WHERE ids.scope = sc.scope)) AS rated_ids
FROM sc
"""
