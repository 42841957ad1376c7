"""Jobs over the rating store: current ratings, rated ids, failures and retries, progress,
score distributions and quantiles, scope comparison, compaction, store names and scope keys.

Every job takes ``(spark, root)``; ``root`` holds ``rating_log`` (the append-only store) and
``judge_scopes``. Winners are picked with ``max`` over a struct of the precedence keys, a
partial aggregate: each task reduces its rows per key before the shuffle, so an id with very
many attempts is never gathered into one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.keys import scope_key, store_name
from gavel.operators import store_views
from gavel.sources.store import LOG_COLUMNS, write_log
from gavel.sources.store import scan_ratings as ok_ids
from gavel.sources.tables import TableSet


def _log(spark: SparkSession, root: str) -> DataFrame:
    return TableSet(spark, root).read("rating_log")


def busiest_scopes(scopes: DataFrame, n: int = 2) -> list[str]:
    """The first ``n`` scopes by name of the dataset with the most scopes (ties: name)."""
    per = scopes.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    top = per.orderBy(F.desc("n"), F.asc("dataset")).limit(1).collect()
    if not top:
        raise ValueError("the scope table is empty")
    rows = (scopes.where(F.col("dataset") == F.lit(top[0]["dataset"])).select("scope")
            .orderBy("scope").limit(n).collect())
    return [r["scope"] for r in rows]


def most_shared_scopes(log: DataFrame) -> tuple[str, str]:
    """The two scopes (a < b by name) that share the most ids with an accepted rating.

    Ids rated under the same set of scopes are counted together first, and only those sets, a
    small table, are spread into pairs."""
    rated = log.where(F.col("status") == F.lit("ok")).groupBy("id").agg(
        F.array_sort(F.collect_set("scope")).alias("scopes"))
    sets = rated.where(F.size("scopes") > 1).groupBy("scopes").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("n", "scopes", F.explode("scopes").alias("a"))
    pairs = firsts.select("n", "a", F.explode(F.filter("scopes", lambda s: s > F.col("a"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))
    top = pairs.orderBy(F.desc("n"), "a", "b").limit(1).collect()
    if not top:
        raise ValueError("no two scopes share a rated id")
    return top[0]["a"], top[0]["b"]


def work_root(spark: SparkSession) -> str:
    """Where jobs write new tables and state: the shared folder named by
    ``spark.checkpoint.dir`` (or the context's checkpoint folder), else the SQL warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/gavel"
    return root.rstrip("/")


# ------------------------------------------------------------------ jobs

def scan_ratings(spark: SparkSession, root: str, scope: str | None = None) -> DataFrame:
    """Distinct ids with an accepted rating under one scope (default: the first scope of the
    dataset with the most scopes)."""
    t = TableSet(spark, root)
    scope = scope or busiest_scopes(t.read("judge_scopes"), 1)[0]
    return ok_ids(t.read("rating_log"), scope)


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One current rating per scope and id."""
    return store_views.latest_ratings(_log(spark, root)).select(
        "scope", "id", "score", "response", "run_seq")


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows and distinct ids per scope and status."""
    return store_views.failure_summary(_log(spark, root)).select(
        "scope", "status", "n_rows", "n_ids")


def rerun_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose every stored outcome under a scope is a failure."""
    return store_views.rerun_candidates(_log(spark, root))


def score_repeatability(spark: SparkSession, root: str) -> DataFrame:
    """Per scope, over the ids that several runs scored: how many there are, the mean distance
    between an id's highest and lowest score, and the share whose score changed at all. A run's
    score of an id is that of its last row."""
    scored = _log(spark, root).where("status = 'ok' and score is not null and not isnan(score)")
    last = F.max(F.struct("row_idx", "written_at", "response", "score"))["score"]
    per_run = scored.groupBy("scope", "id", "run_seq").agg(last.alias("score"))
    per_id = per_run.groupBy("scope", "id").agg(
        F.count(F.lit(1)).alias("runs"), (F.max("score") - F.min("score")).alias("spread"))
    return per_id.where("runs > 1").groupBy("scope").agg(
        F.count(F.lit(1)).alias("n_ids"), F.avg("spread").alias("mean_spread"),
        F.avg((F.col("spread") > 0).cast("double")).alias("changed_share"))


def scope_progress(spark: SparkSession, root: str) -> DataFrame:
    """Rated ids, failed-only ids, attempts and last run per configured scope."""
    t = TableSet(spark, root)
    return store_views.scope_progress(t.read("rating_log"), t.read("judge_scopes"))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings per scope and score value, with their share of the scope."""
    return store_views.score_distribution(store_views.latest_ratings(_log(spark, root))).select(
        "scope", "score", F.col("n_ids").cast("long").alias("n_ids"), "share")


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of current scores per scope."""
    return store_views.approx_score_quantiles(store_views.latest_ratings(_log(spark, root)))


def compare_scopes(spark: SparkSession, root: str, scope_a: str | None = None,
                   scope_b: str | None = None) -> DataFrame:
    """Current scores of the ids rated under both scopes (default: the two scopes that share
    the most rated ids)."""
    t = TableSet(spark, root)
    if not (scope_a and scope_b):
        scope_a, scope_b = most_shared_scopes(t.read("rating_log"))
    log = t.read("rating_log").where(F.col("scope").isin(scope_a, scope_b))
    return store_views.compare_scopes(store_views.latest_ratings(log), scope_a, scope_b)


def compact_rating_log(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the deciding row of every scope and id as a new store table (partitioned by
    scope, like the store) and return it as read back."""
    out_path = out_path or f"{work_root(spark)}/gavel-compacted/{uuid.uuid4().hex}"
    write_log(store_views.compact(_log(spark, root)), out_path, "errorifexists")
    from gavel.sources.store import RatingStore

    return RatingStore(spark, out_path).read().select(*LOG_COLUMNS)


def store_names(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's store name and how many datasets share it. The scope table is
    configuration of fixed size, so the window runs over a handful of rows."""
    ds = TableSet(spark, root).read("judge_scopes").select("dataset").distinct()
    named = ds.withColumn("store_name", store_name("dataset"))
    return named.withColumn(
        "n_sharing", F.count(F.lit(1)).over(Window.partitionBy("store_name")).cast("long"))


def scope_keys(spark: SparkSession, root: str) -> DataFrame:
    """A key per configuration that changes whenever anything that affects ratings does."""
    scopes = TableSet(spark, root).read("judge_scopes")
    return scopes.select("scope", scope_key().alias("scope_key"))


# ------------------------------------------------------------------ reference SQL

_LATEST = """
WITH ok_rows AS (SELECT DISTINCT * FROM rating_log WHERE status = 'ok'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY scope, id
      ORDER BY run_seq DESC, row_idx DESC, written_at DESC, response DESC NULLS LAST,
               score DESC NULLS LAST) AS rn
    FROM ok_rows) WHERE rn = 1
)
"""

LATEST_RATINGS_SQL = _LATEST + """
SELECT scope, id, score, response, run_seq FROM latest
"""

FAILURE_SUMMARY_SQL = """
SELECT scope, status, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (SELECT DISTINCT * FROM rating_log) GROUP BY scope, status
"""

RERUN_CANDIDATES_SQL = """
WITH once AS (SELECT DISTINCT * FROM rating_log),
failed AS (
  SELECT * FROM once o WHERE NOT EXISTS (
    SELECT 1 FROM once k WHERE k.scope = o.scope AND k.id = o.id AND k.status = 'ok')
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY scope, id) AS attempts,
         row_number() OVER (PARTITION BY scope, id
           ORDER BY run_seq DESC, row_idx DESC, written_at DESC, status DESC NULLS LAST,
                    error DESC NULLS LAST) AS rn
  FROM failed
)
SELECT scope, id, attempts, status AS last_status, error AS last_error FROM ranked WHERE rn = 1
"""

SCOPE_PROGRESS_SQL = """
WITH once AS (SELECT DISTINCT * FROM rating_log),
per_id AS (
  SELECT scope, id, max(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS ok, count(*) AS n,
         max(run_seq) AS last_run
  FROM once GROUP BY scope, id
),
per_scope AS (
  SELECT scope, sum(ok) AS rated_ids, sum(1 - ok) AS failed_ids, sum(n) AS attempts,
         max(last_run) AS last_run
  FROM per_id GROUP BY scope
)
SELECT s.scope, s.dataset, CAST(coalesce(p.rated_ids, 0) AS BIGINT) AS rated_ids,
       CAST(coalesce(p.failed_ids, 0) AS BIGINT) AS failed_ids,
       CAST(coalesce(p.attempts, 0) AS BIGINT) AS attempts, p.last_run
FROM judge_scopes s LEFT JOIN per_scope p USING (scope)
"""

SCORE_DISTRIBUTION_SQL = _LATEST + """
SELECT scope, score, count(*) AS n_ids,
       count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM latest GROUP BY scope, score
"""

COMPARE_SCOPES_SQL = _LATEST + """,
rated AS (SELECT DISTINCT scope, id FROM rating_log WHERE status = 'ok'),
pick AS (
  SELECT x.scope AS a, y.scope AS b, count(*) AS n
  FROM rated x JOIN rated y ON x.id = y.id AND x.scope < y.scope
  GROUP BY ALL ORDER BY n DESC, a, b LIMIT 1
)
SELECT a.id, a.score AS score_a, b.score AS score_b, b.score - a.score AS diff
FROM latest a JOIN latest b ON a.id = b.id
WHERE a.scope = (SELECT a FROM pick) AND b.scope = (SELECT b FROM pick)
"""

SCAN_RATINGS_SQL = """
WITH per AS (SELECT dataset, count(*) AS n FROM judge_scopes GROUP BY dataset),
top AS (SELECT dataset FROM per ORDER BY n DESC, dataset LIMIT 1),
sc AS (SELECT scope FROM judge_scopes WHERE dataset = (SELECT dataset FROM top) ORDER BY scope LIMIT 1)
SELECT DISTINCT id FROM rating_log WHERE scope = (SELECT scope FROM sc) AND status = 'ok'
"""

COMPACT_RATING_LOG_SQL = """
WITH once AS (SELECT DISTINCT * FROM rating_log),
flag AS (
  SELECT *, max(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) OVER (PARTITION BY scope, id) AS has_ok
  FROM once
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY scope, id
    ORDER BY CASE WHEN status = 'ok' THEN 1 ELSE 0 END DESC, run_seq DESC, row_idx DESC,
             written_at DESC,
             CASE WHEN status = 'ok' THEN response ELSE error END DESC NULLS LAST,
             CASE WHEN status = 'ok' THEN NULL ELSE response END DESC NULLS LAST,
             score DESC NULLS LAST, status DESC) AS rn
  FROM flag
)
SELECT id, scope, row_idx, run_seq, status, score, response, error, written_at
FROM ranked WHERE rn = 1
"""

STORE_NAMES_SQL = """
WITH ds AS (SELECT DISTINCT dataset FROM judge_scopes),
named AS (SELECT dataset, 'ratings_' || translate(dataset, '/:', '__') AS store_name FROM ds)
SELECT dataset, store_name, count(*) OVER (PARTITION BY store_name) AS n_sharing FROM named
"""

SCORE_REPEATABILITY_SQL = """
WITH runs AS (
  SELECT scope, id, run_seq, score FROM rating_log
  WHERE status = 'ok' AND score IS NOT NULL AND NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY scope, id, run_seq
    ORDER BY row_idx DESC, written_at DESC, response DESC NULLS LAST, score DESC) = 1
),
ids AS (SELECT scope, id, max(score) - min(score) AS spread FROM runs GROUP BY scope, id HAVING count(*) > 1)
SELECT scope, count(*) AS n_ids, avg(spread) AS mean_spread,
       avg(CASE WHEN spread > 0 THEN 1.0 ELSE 0.0 END) AS changed_share
FROM ids GROUP BY scope
"""
