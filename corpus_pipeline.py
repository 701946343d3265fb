"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

``STAGES`` lists the stages in order.  Each takes the documents that the one
before kept and returns those it keeps, with the same columns.  ``run``
writes every stage as Parquet and reads it back, so a stage never recomputes
earlier ones and a lost executor costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakeworks.llm.decontamination import drop_leaked
from lakeworks.llm.mixing import keep_mixed
from lakeworks.llm.near_copies import drop_near_copies
from lakeworks.llm.rules import drop_anomalous
from lakeworks.llm.toxicity import drop_toxic
from lakeworks.session import output_dir, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not flag."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are not anomalous."""
    return drop_anomalous(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as its source's target asks for."""
    return keep_mixed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", passing_rules),
    ("near copies", without_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), output_dir(spark, sf_dir, "corpus", uuid4().hex)
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
