"""Positions, ids, slices, the shuffle and commit chunks."""

import pytest
from pyspark.sql import functions as F

from gavel.operators import positions
from gavel.sources.examples import selected_rows


def demo(spark, n=10, ids=False, splits=None):
    rows = []
    for i in range(n):
        rows.append(("demo", splits[i] if splits else None, f"demo/f{i % 3}.jsonl", i,
                     f"x{i}" if ids else None, f"q{i}", None, f"a{i}", None))
    schema = ("dataset string, split string, file_name string, file_pos long, id string, "
              "instruction string, input string, output string, loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


def ids_of(df):
    return sorted((r.row_idx, r.id) for r in df.select("row_idx", "id").collect())


@pytest.mark.parametrize("offset,last_index,kept", [
    (-1, -1, list(range(10))),
    (0, -1, list(range(10))),
    (3, -1, list(range(3, 10))),
    (-1, 4, list(range(4))),
    (3, 5, [3, 4]),
    (-1, 0, []),
    (7, 3, []),
    (8, 99, [8, 9]),
])
def test_slices_of_generated_ids(spark, offset, last_index, kept):
    df = positions.assign_ids(selected_rows(demo(spark), "demo"))
    got = ids_of(positions.slice_rows(df, offset, last_index))
    # Positions follow (file_name, file_pos): files f0, f1, f2 in turn.
    order = sorted(range(10), key=lambda i: (f"demo/f{i % 3}.jsonl", i))
    assert got == [(k, f"demo.{k}") for k in kept]
    assert len(order) == 10


def test_positions_do_not_depend_on_partitioning(spark):
    df = selected_rows(demo(spark, 50, ids=True), "demo")
    results = [ids_of(positions.assign_ids(df.repartition(p), span=q))
               for p, q in [(1, 1), (3, 7), (8, 2)]]
    assert results[0] == results[1] == results[2]
    assert [r[0] for r in results[0]] == list(range(50))


def test_native_ids_kept_and_copies_collapse(spark):
    base = demo(spark, 6, ids=True)
    doubled = base.unionByName(base.where(F.col("file_pos") < 2))
    df = positions.assign_ids(selected_rows(doubled, "demo"))
    assert df.count() == 6
    assert {r.id for r in df.collect()} == {f"x{i}" for i in range(6)}


def test_split_selection(spark):
    splits = ["train", "test", "train", "validation", "Train", "train", None, "test", "train", "test"]
    df = selected_rows(demo(spark, 10, splits=splits), "demo")
    assert sorted(r.file_pos for r in df.collect()) == [0, 2, 5, 8]
    only_test = selected_rows(demo(spark, 4, splits=["test"] * 4), "demo")
    assert only_test.count() == 0


def test_shuffle_is_a_repeatable_permutation(spark):
    df = positions.assign_ids(selected_rows(demo(spark, 40), "demo")).select("id", "row_idx")
    a = {r.row_idx: r.shuffle_pos for r in positions.shuffle_rows(df.repartition(5)).collect()}
    b = {r.row_idx: r.shuffle_pos for r in positions.shuffle_rows(df.coalesce(1)).collect()}
    c = {r.row_idx: r.shuffle_pos for r in positions.shuffle_rows(df, seed=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(40))
    assert a != c


def test_chunks(spark):
    df = positions.assign_ids(selected_rows(demo(spark, 23), "demo")).select("id", "row_idx")
    out = positions.chunk_rows(df, 5).collect()
    assert sorted((r.row_idx // 5, r.chunk) for r in out) == sorted((r.row_idx // 5, r.row_idx // 5) for r in out)
    sizes = {}
    for r in out:
        sizes[r.chunk] = sizes.get(r.chunk, 0) + 1
    assert sizes == {0: 5, 1: 5, 2: 5, 3: 5, 4: 3}


def test_positions_without_a_checkpoint_folder(spark, monkeypatch):
    df = selected_rows(demo(spark, 30, ids=True), "demo")
    with_folder = ids_of(positions.dense_positions(df, ["dataset"], ["file_name", "file_pos"], num_partitions=4))
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    real_get = spark.conf.get

    def conf_get(key, *default):
        if key == "spark.checkpoint.dir":
            return default[0] if default else None
        return real_get(key, *default)

    monkeypatch.setattr(spark.conf, "get", conf_get)
    without = ids_of(positions.dense_positions(df, ["dataset"], ["file_name", "file_pos"], num_partitions=4))
    assert with_folder == without
    assert [r[0] for r in without] == list(range(30))
