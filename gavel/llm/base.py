"""What the operators of this subpackage share: reading documents, stable intermediate
results, vectorised hashing and words."""

from __future__ import annotations

import re
import tempfile
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
FREE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SETTING = Lock()


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share. One is made only when the
    session names none, as on a single machine."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder, so that every later use sees
    the same rows even after an executor is lost. The files of its exchanges are then removed at once;
    by default they stay on the executors' disks until the driver happens to collect garbage."""
    spark = df.sparkSession
    shared_folder(spark)
    with SETTING:  # a query keeps the value that it was made under
        before = spark.conf.get(FREE_FILES)
        spark.conf.set(FREE_FILES, "true")
        try:
            once = df.select("*")
        finally:
            spark.conf.set(FREE_FILES, before)
    return once.checkpoint(eager=True)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a variant that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with what was found for its rows, which are told apart by ``doc_id`` and
    ``text_hash`` (the text's ``xxhash64``), so repeated or missing ids do no harm."""
    name, digest = unused(docs, "row_id"), unused(docs, "row_hash")
    found = found.withColumnRenamed("doc_id", name).withColumnRenamed("text_hash", digest)
    same = F.col("doc_id").eqNullSafe(F.col(name)) & (F.xxhash64("text") == F.col(digest))
    return docs.join(found, same, how).drop(name, digest)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: nearby inputs give unrelated outputs (splitmix64's constants)."""
    x = np.asarray(x, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str | None) -> list[str]:
    """The lower-case words of a text; none for null."""
    return WORD.findall(text.lower()) if text else []
