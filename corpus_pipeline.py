"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on everything that the one before it kept;
its result is written to the session's shared checkpoint folder and read again, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gavel.llm.base import read_documents, shared_folder
from gavel.llm.decontamination import drop_leaks
from gavel.llm.language_id import drop_unknown_language
from gavel.llm.line_templates import clean_lines
from gavel.llm.near_duplicates import keep_one_of_each_class
from gavel.llm.packing import pack_all

STAGES = [
    ("language", drop_unknown_language),
    ("lines", clean_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark", drop_leaks),
    ("packing", pack_all),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of the folder's documents."""
    docs, folder = read_documents(spark, root), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
