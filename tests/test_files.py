"""Raw JSON Lines, CSV and Parquet files become an example table with exact file positions."""

import json
import os
import tempfile

from pyspark.sql import types as T

from gavel.sources.files import load_files

RECORD = T.StructType([T.StructField("line", T.LongType()), T.StructField("instruction", T.StringType()),
                       T.StructField("output", T.StringType())])


def write_jsonl(folder, name, n):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        for i in range(n):
            # Made-up records; the padding makes files span several read blocks.
            f.write(json.dumps({"line": i, "instruction": f"q{i} " + "x" * 200, "output": "a"}) + "\n")
    return path


def test_jsonl_positions_across_blocks(spark):
    root = tempfile.mkdtemp(prefix="run-")
    paths = [write_jsonl(root, "demo/train-00000-of-00002.jsonl", 3000),
             write_jsonl(root, "demo/train-00001-of-00002.jsonl", 1700),
             write_jsonl(root, "demo/data-00000.jsonl", 5)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        df = load_files(spark, paths, "demo", "json", RECORD, file_name_root=root)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 4705
    assert all(r.file_pos == r.line for r in rows)
    splits = {r.file_name: r.split for r in rows}
    assert splits == {"demo/train-00000-of-00002.jsonl": "train",
                      "demo/train-00001-of-00002.jsonl": "train", "demo/data-00000.jsonl": None}


def test_csv_and_parquet(spark):
    root = tempfile.mkdtemp(prefix="run-")
    csv = os.path.join(root, "demo", "test-0.csv")
    os.makedirs(os.path.dirname(csv))
    with open(csv, "w") as f:
        f.write("line,instruction,output\n" + "".join(f"{i},q{i},a\n" for i in range(50)))
    rows = load_files(spark, [csv], "demo", "csv", RECORD).collect()
    assert sorted((r.file_pos, r.line) for r in rows) == [(i, i) for i in range(50)]
    assert {r.split for r in rows} == {"test"}
    pq = os.path.join(root, "pq")
    spark.createDataFrame([(i, f"q{i}", "a") for i in range(30)], RECORD).coalesce(1).write.parquet(pq)
    rows = load_files(spark, [pq], "demo", "parquet", RECORD).collect()
    assert sorted((r.file_pos, r.line) for r in rows) == [(i, i) for i in range(30)]


def test_catalog_tables(spark):
    from gavel.plans.store_reports import latest_ratings
    from gavel.sources.tables import CatalogTables

    spark.sql("CREATE DATABASE IF NOT EXISTS gavel_test")
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "rating_log.parquet"))
    log.write.mode("overwrite").saveAsTable("gavel_test.rating_log")
    t = CatalogTables(spark, "gavel_test")
    assert t.read("rating_log").schema.names == log.schema.names
    assert t.read("rating_log").count() == log.count()
    spark.sql("DROP TABLE gavel_test.rating_log")
