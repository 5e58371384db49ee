"""From raw documents to token ids for training: filter, de-duplicate, mix and encode.

Each stage takes the session, the documents that its predecessor kept and the folder of
tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import stages
from logweave.session import job_dir
from logweave.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeats),
    ("source mixing", stages.mix),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing out what each of them keeps."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
