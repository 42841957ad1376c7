"""The shell command, full groups, GPUs and templates as text. Examples are made up for the test."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from gavel.command import main, parser
from gavel.functions.templates import model_prompt
from gavel.judges import Generation, GenerationSettings, task_gpus
from gavel.operators import generation
from judges import counting_factory


def test_a_folder_is_rated_once(spark, capsys):
    base = tempfile.mkdtemp(prefix="run-")
    with open(f"{base}/train-0.jsonl", "w") as out:
        for i in range(30):
            out.write(json.dumps({"instruction": f"{{input}} {i}", "output": "x" if i else None}) + "\n")
    words = ["org/demo", base, "--store", tempfile.mkdtemp(prefix="run-") + "/store", "--judge", "dryrun", "--template", "Q {instruction}|{input}"]
    first = main([*words, "--last-index", "10"])
    assert first.outcomes().count() == 10
    prompts = [r.prompt for r in first.prompts().collect() if r.prompt]
    assert len(prompts) == 9 and all(p.startswith("Q ") and p.endswith("Reasoning:") for p in prompts)
    assert main(words).outcomes().count() == 21  # the bad record is tried again
    assert "org/demo: 1 bad_record, 9 ok" in capsys.readouterr().out


@pytest.mark.parametrize("words", [
    ["--judge", "nobody"], ["--judge", "vllm"], ["--judge", "dryrun", "--template", "haiku"],
    ["--judge", "dryrun", "--rubric", "taste"], ["--judge", "dryrun", "--gpu", "2"], []])
def test_unknown_words_are_refused(words):
    with pytest.raises(SystemExit):
        parser().parse_args(["demo", "/nowhere", "--store", "/nowhere", *words])


def test_template_text(spark):
    df = spark.createDataFrame([("a {input} {{", None), ("b", "{instruction}")], "i string, t string")
    out = [r[0] for r in df.select(model_prompt("{{<s>}} {instruction}/{input}.", {}, F.col("i"), F.col("t"))).collect()]
    assert out == ["{<s>} a {input} {{/.Reasoning:", "{<s>} b/{instruction}.Reasoning:"]
    with pytest.raises(ValueError, match="unknown place"):
        model_prompt("{instruction} {mood}", {}, F.col("i"), F.col("t"))


@pytest.mark.parametrize("n, calls", [(1024, 8), (1000, 8), (129, 2), (5, 1)])
def test_groups_are_filled(spark, n, calls):
    df = spark.range(n, numPartitions=7).select("id", F.concat(F.lit("prompt "), "id").alias("prompt"))
    judge = counting_factory(spark, fail_marker=None)
    out = generation.generate(df, judge, generation.BATCHED, GenerationSettings(group_size=128), num_partitions=8)
    assert sorted(r.id for r in out.collect()) == list(range(n))
    assert (judge.calls.value, judge.prompts.value) == (calls, n)


def test_each_copy_of_the_model_has_its_gpu(spark):
    class Judge:
        def __init__(self):
            self.gpus = task_gpus()

        def generate(self, prompts, settings):
            return [Generation(" ".join(self.gpus))] * len(prompts)

    def build():
        return Judge()

    build.cache_key = "gpus-of-the-test"
    df = spark.range(40, numPartitions=5).select(F.lit("p").alias("prompt"))
    out = generation.generate(df, build, settings=GenerationSettings(group_size=4), gpus=2)
    assert {(r.raw, r["count"]) for r in out.groupBy("raw").count().collect()} == {("0", 20), ("1", 20)}


def test_the_model_stage_alone_asks_for_gpus(spark, monkeypatch):
    asked = []
    kind = type(spark.range(1))
    monkeypatch.setattr(kind, "mapInPandas", lambda self, fn, schema, profile=None: asked.append(profile))
    df = spark.range(3).select("id", F.lit("p").alias("prompt"))
    generation.generate(df, counting_factory(spark), gpus=2)
    spark.conf.set("spark.executor.resource.gpu.amount", "4")
    try:
        generation.generate(df, counting_factory(spark), gpus=2)
        generation.generate(df, counting_factory(spark))
    finally:
        spark.conf.unset("spark.executor.resource.gpu.amount")
    assert asked[0] is None and asked[2] is None
    assert asked[1].taskResources["gpu"].amount == 1.0
