import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from gavel.llm import packing, token_counts, training_order
from gavel.llm.tokens import codec, tokenizer_file

BYTES = "byte_bpe_50k.json"
SCHEMA = "doc_id long, text string, note string"
ODD = [(1, None, "a"), (2, "", "b"), (3, "x" * 5000, None), (None, "no id", "c"), (5, "twice", "d"),
       (5, "twice", "d"), (6, "word " * 3000, "e"), (7, "a<|endoftext|>b", "f")]


def test_same_ids_as_the_tokenizers_library():
    from tokenizers import Tokenizer

    own, other = codec(tokenizer_file(BYTES)), Tokenizer.from_file(tokenizer_file(BYTES))
    rng = random.Random(1)
    letters = [chr(c) for c in range(9, 0x3000, 7)] + [" "] * 300 + ["'s", "<|endoftext|>", "\U0001f600"]
    for _ in range(500):
        text = "".join(rng.choices(letters, k=rng.randrange(80)))
        assert own.ids(text) == other.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_spliced_counts_are_exact(name):
    coder, rng = codec(tokenizer_file(name)), random.Random(2)
    for _ in range(150):
        letters = rng.choice([["a", "b", "é", " ", "\n", "  ", "1", "'s", "<|endoftext|>"], ["x"],
                              ["ab", "cd ", "e", "\n "], ["x", "y", " " * 9, "z z"],
                              ["中", "文字", "。", "，", "²", "3", "'", "_", "ー", "<|endoftext|>"]])
        text = "".join(rng.choices(letters, k=rng.randrange(1200)))
        got = token_counts.count_tokens_of(text, coder, rng.choice([40, 100, 300]), rng.choice([4, 16, 32]))
        assert got == len(coder.ids(text))


@pytest.mark.parametrize("text", ["天地玄黄宇宙洪荒日月盈昃。" * 80_000, "天地玄黄宇宙洪荒" * 125_000, "ab1" * 300_000])
def test_long_texts_without_spaces_take_linear_time(text):
    coder = codec(tokenizer_file(BYTES))
    encoded = []

    class Counting:
        breaks, width = coder.breaks, staticmethod(coder.width)

        def spans(self, part):
            encoded.append(len(part))
            return coder.spans(part)

    assert token_counts.count_tokens_of(text, Counting()) == len(coder.ids(text))
    assert sum(encoded) < 1.1 * len(text)


def test_every_document_is_packed_once(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    rows = packing.pack_documents(docs, tokenizer_file(BYTES), tokens=64, with_ids=True).collect()
    coder, ids, used = codec(tokenizer_file(BYTES)), {}, {}
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.piece)):
        ids.setdefault(r.doc_id, []).extend(r.ids)
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text, _ in ODD:
        if doc != 5:
            assert ids[doc] == [*coder.ids(text or ""), 2]
    assert len(ids[5]) == 2 * (len(coder.ids("twice")) + 1)
    for places in used.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert ends[-1] <= 64 and [o for o, _ in places] == [0, *ends[:-1]]
    assert packing.pack_documents(docs.limit(0), tokenizer_file(BYTES)).count() == 0


def test_pieces_take_little_memory():
    n, path = 4000, tokenizer_file(BYTES)
    rows, coder = pa.RecordBatch.from_pydict({"doc_id": range(n), "text": ["some words " * 150] * n}), codec(path)
    tracemalloc.start()
    n_ids = sum(len(piece["ids"].flatten()) for piece in packing.pieces_of(rows, path, 64, 2, with_ids=True))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_ids == n * (1 + len(coder.ids("some words " * 150)))
    assert peak < 4 * n_ids  # less than the ids of all documents


def test_groups_come_whole_and_take_little_memory():
    sizes, width = {3: 700, 5: 2100, 8: 200}, 500
    n = sum(sizes.values())
    ids = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, np.arange(n * width, dtype=np.int32))
    rows = pa.RecordBatch.from_pydict({"_group": np.repeat([*sizes], [*sizes.values()]), "ids": ids})
    batches = [rows.slice(0, 0), *(rows.slice(i, 1000) for i in range(0, n, 1000))]
    tracemalloc.start()
    found = [(group, len(part), part["ids"].nbytes) for group, part in packing.groups_of(iter(batches))]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [f[:2] for f in found] == [*sizes.items()]
    assert all(size >= 4 * width * n_rows for _, n_rows, size in found)
    assert peak < n * width  # a Python number for each id would take many times that


def test_best_fit_respects_every_capacity():
    rng = np.random.default_rng(3)
    for measure in ("norm", "dot"):
        n = np.sort(rng.integers(1, 60, 400))[::-1].astype(float)
        needs = np.stack([n, np.ones(400), n * n], axis=1)
        capacity = np.array([100.0, 4, 5000])
        bins, _ = packing.best_fit(needs, capacity, np.array([1, 0.5, 0.5]), measure)
        for b in set(bins):
            assert (needs[bins == b].sum(axis=0) <= capacity).all()


def test_permutation_is_exact():
    for n in (1, 2, 3, 64, 1000, 4097):
        slots = training_order.permute(np.arange(n), n, key=9)
        assert sorted(slots) == list(range(n))
    assert (training_order.permute(np.arange(1000), 1000, 1) != training_order.permute(np.arange(1000), 1000, 2)).any()


def test_shard_files_hold_every_token(spark, tmp_path):
    docs = spark.createDataFrame(ODD, SCHEMA).repartition(3)
    ordered = training_order.in_training_order(docs, tokenizer_file(BYTES), key=4, length=32, shard_rows=50)
    rows = ordered.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    coder = codec(tokenizer_file(BYTES))
    assert sum(r.n_tokens for r in rows) == sum(len(coder.ids(t or "")) + 1 for _, t, _ in ODD)
    training_order.write_shards(ordered, str(tmp_path / "out"))
    for shard in {r.shard for r in rows}:
        folder = tmp_path / "out" / f"shard={shard}"
        (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
        found = training_order.read_shard((folder / name).read_bytes(), 32)
        mine = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [f.tobytes() for f in found] == [bytes(r.ids) for r in mine]
