"""The training corpus in five stages: toxic documents go, one document of each group of
near copies stays, documents that leak benchmark items go, secrets are masked, and the
sources are mixed to their target weights.

Every stage takes the session, the documents its predecessor kept and the folder of input
tables, and returns documents with unchanged columns. Its result is written as Parquet
before the next one reads it, so a stage that fails is repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwave.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from tillwave.llm.frames import stored
from tillwave.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents the toxicity grammar, fitted on the labelled ones, rejects."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark; every document stays."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished corpus from the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
