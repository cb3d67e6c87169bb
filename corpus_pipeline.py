"""From raw documents to a training mix, stage by stage.

Each stage takes the session, the documents kept so far and the folder of the other tables,
and returns the documents it keeps. ``run`` writes every stage's result to the shared folder
before the next one starts, so a stopped machine costs at most one stage. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from freightlens.session import written
from freightlens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text resembles the ones labelled good."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmark passages", without_benchmarks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
