"""Runs over few examples read and shuffle few texts. The examples are made up for the test."""

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from gavel.operators import positions
from gavel.sources import schemas

FILES, ROWS = 20, 500


def examples(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/examples"
    rows = [("demo", "train", f"demo/train-{f:02}.jsonl", i, None, f"question {f} {i}", None, "answer",
             dt.datetime(2026, 1, 1)) for f in range(FILES) for i in range(ROWS)]
    df = spark.createDataFrame(rows, schemas.INSTRUCT_EXAMPLES)
    df.repartitionByRange(FILES, "file_name").write.parquet(path)
    return spark.read.schema(schemas.INSTRUCT_EXAMPLES).parquet(path)


def test_texts_are_dropped_before_they_are_shuffled(spark):
    rows = examples(spark)
    keys = positions.numbered_keys(rows, "demo")
    few = positions.materialize(keys.where("row_idx % 1000 = 7"), "few")
    left = positions.wanted_rows(rows, few, ["file_name", "file_pos"])
    assert few.count() == 10 and 10 <= left.count() <= 12
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = positions.with_records(rows, few, "demo")
        plan = found._jdf.queryExecution().executedPlan().toString()
        texts = sorted(r.instruction for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert texts == sorted(f"question {i // ROWS} {i % ROWS}" for i in range(7, FILES * ROWS, 1000))
    # Going down from the join, the side with texts has its only exchange above the lookup of keys.
    scan = plan.index("instruction", plan.index("FileScan"))
    above = plan[:scan]
    assert above.rindex("BroadcastHashJoin") > above.rindex("Exchange hashpartitioning(file_name")


def test_a_slice_reads_its_own_files_only(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    rows = examples(spark)
    keys = positions.materialize(positions.slice_rows(positions.numbered_keys(rows, "demo"), 1010, 1020), "slice")
    found = positions.wanted_rows(rows, keys, ["file_name", "file_pos"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "GreaterThanOrEqual(file_name,demo/train-02" in pushed and "LessThanOrEqual(file_pos,19)" in pushed
    assert found.count() == 10


def test_no_keys_no_rows(spark):
    rows = examples(spark)
    keys = positions.numbered_keys(rows, "demo")
    assert positions.with_records(rows, keys.where(F.lit(False)), "demo").count() == 0
    assert positions.with_records(rows, keys, "demo").count() == FILES * ROWS
