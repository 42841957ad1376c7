"""Streaming views of the rating store: current ratings and failure counts kept up to date
while outcomes are appended.

Both are Structured Streaming aggregations in update mode. Each micro-batch writes only the
groups it changed, into its own ``batch_id=N`` folder of the result table (overwritten when a
batch is replayed after a failure, so replays are idempotent); the current result is, per
group, the row of the highest batch. State (the running winner or count per group) lives in
the checkpoint, so a restarted stream continues where it stopped. No watermark is set: late
rows are never dropped, and precedence comes from the data (run, position, write time),
never from arrival order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.sources.store import LOG_COLUMNS
from gavel.sources.tables import TableSet


def _work_root(spark: SparkSession) -> str:
    from gavel.plans.store_reports import work_root

    return work_root(spark)


def _batch_writer(out_path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_path}/batch_id={int(batch_id)}")

    return write


def _run(agg: DataFrame, out_path: str, checkpoint: str, once: bool) -> None:
    writer = (agg.writeStream.outputMode("update").foreachBatch(_batch_writer(out_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()


def current_rows(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The result table as of the last committed batch: per group, the highest batch's row."""
    changes = spark.read.parquet(out_path)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    best = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def stream_latest_ratings(spark: SparkSession, root: str, checkpoint: str | None = None,
                          out_path: str | None = None, once: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one current rating per (scope, id) while the store grows. With ``once`` the
    stream processes what is there and stops (``availableNow``); the result is returned."""
    base = f"{_work_root(spark)}/gavel-streams/latest-{uuid.uuid4().hex}"
    checkpoint = checkpoint or f"{base}/checkpoint"
    out_path = out_path or f"{base}/result"
    log = TableSet(spark, root).stream("rating_log", max_files_per_trigger)
    key = F.struct("run_seq", "row_idx", "written_at", "response", "score")
    agg = (log.where(F.col("status") == F.lit("ok")).groupBy("scope", "id")
           .agg(F.max(key).alias("w"))
           .select("scope", "id", F.col("w.score").alias("score"),
                   F.col("w.response").alias("response"), F.col("w.run_seq").alias("run_seq")))
    _run(agg, out_path, checkpoint, once)
    return current_rows(spark, out_path, ["scope", "id"]).select(
        "scope", "id", "score", "response", "run_seq")


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def stream_failure_counts(spark: SparkSession, root: str, checkpoint: str | None = None,
                          out_path: str | None = None, once: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Outcome rows per (scope, status, UTC day of written_at) while the store grows, exact
    duplicate rows counted once. Duplicates are recognised by a SHA-256 digest of the whole
    row, so the deduplication state holds one digest per distinct row, not the row."""
    base = f"{_work_root(spark)}/gavel-streams/failures-{uuid.uuid4().hex}"
    checkpoint = checkpoint or f"{base}/checkpoint"
    out_path = out_path or f"{base}/result"
    log = TableSet(spark, root).stream("rating_log", max_files_per_trigger)
    # JSON drops microseconds, so the time is written as a number of them.
    exact = {"written_at": F.unix_micros("written_at").alias("written_at")}
    digest = F.sha2(F.to_json(F.struct(*[exact.get(c, F.col(c)) for c in LOG_COLUMNS]),
                              {"ignoreNullFields": "false"}), 256)
    once_rows = log.withColumn("_row", digest).dropDuplicates(["_row"])
    agg = once_rows.groupBy("scope", "status", utc_date("written_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    _run(agg, out_path, checkpoint, once)
    return current_rows(spark, out_path, ["scope", "status", "day"]).select(
        "scope", "status", "day", "n_rows")


STREAM_LATEST_RATINGS_SQL = """
WITH ok_rows AS (SELECT DISTINCT * FROM rating_log WHERE status = 'ok'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY scope, id
      ORDER BY run_seq DESC, row_idx DESC, written_at DESC, response DESC NULLS LAST,
               score DESC NULLS LAST) AS rn
    FROM ok_rows) WHERE rn = 1
)
SELECT scope, id, score, response, run_seq FROM latest
"""

STREAM_FAILURE_COUNTS_SQL = """
SELECT scope, status, CAST(timezone('UTC', written_at) AS DATE) AS day, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM rating_log) GROUP BY ALL
"""
