"""Parameter choices for the table-folder jobs when the caller names none.

Each job in :mod:`gavel.plans` takes ``(spark, root)``: the folder that holds the tables. Jobs
that work on one dataset or one scope take it as a keyword argument; when it is left out they
use the dataset with the most records (the one that stresses positions and joins most) and
the first of its scopes by name. Each choice is a small aggregate collected to the driver:
one row per dataset at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.examples import FILE_KEY


def busiest_dataset(examples: DataFrame, key=FILE_KEY) -> str:
    """The dataset with the most distinct records; ties go to the smallest name."""
    counts = (
        examples.select("dataset", *key).dropDuplicates(list(key))
        .groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    )
    rows = counts.orderBy(F.desc("n"), F.asc("dataset")).limit(1).collect()
    if not rows:
        raise ValueError("the example table is empty")
    return rows[0]["dataset"]


def first_scope(scopes: DataFrame, examples: DataFrame, layout: str | None = None,
                rubric: str | None = None, key=FILE_KEY, dataset: str | None = None) -> str:
    """The first scope by name, with the given layout and rubric, whose dataset is the
    busiest of ``examples`` among the datasets such scopes name."""
    cand = scopes
    if layout is not None:
        cand = cand.where(F.col("layout") == F.lit(layout))
    if rubric is not None:
        cand = cand.where(F.col("rubric") == F.lit(rubric))
    if dataset is None:
        named = examples.join(F.broadcast(cand.select("dataset").distinct()), "dataset", "left_semi")
        dataset = busiest_dataset(named, key)
    rows = (cand.where(F.col("dataset") == F.lit(dataset)).select("scope")
            .orderBy("scope").limit(1).collect())
    if not rows:
        raise ValueError(f"no scope with layout {layout!r} and rubric {rubric!r} for {dataset!r}")
    return rows[0]["scope"]


def scope_dataset(scopes: DataFrame, scope: str) -> str:
    rows = scopes.where(F.col("scope") == F.lit(scope)).select("dataset").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"scope {scope!r} is {'unknown' if not rows else 'not unique'}")
    return rows[0]["dataset"]
