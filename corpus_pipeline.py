"""Build packed training sequences from raw documents: filter by toxicity and quality, deduplicate, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the Parquet tables ``documents`` and
``labels``. All stages except the last only filter ``docs``, preserving any extra columns, and empty input produces
empty output. Each result is written to shared storage before the next stage reads it, so losing an executor never
recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrank.llm.quality import drop_low_quality
from lossrank.llm.queries import packing_manifest, toxicity_model
from lossrank.llm.simhash import drop_near_duplicates
from lossrank.sources.tables import read_table, write_scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null text is treated as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
