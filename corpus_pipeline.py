"""Pipeline from raw documents to packed training sequences: filter, exact and near dedup, mix and pack.

Every stage takes a SparkSession, the previous stage's output and the table directory. All stages but the last
preserve the document schema. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.exact_dedup import drop_exact_duplicates
from stridelake.llm.jaccard_join import drop_near_duplicates
from stridelake.llm.mixing import assign_cyclic_weights, mix_sources
from stridelake.llm.quality_rules import filter_by_quality
from stridelake.llm.queries import (
    MIX_VOLUME,
    SOURCE_WEIGHTS,
    packing_layout,
    read_table,
)
from stridelake.llm.steps import store
from stridelake.sources.scratch import ScratchSpace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or fail the quality-rule vote."""
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Copies keep the original document id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return one row per chunk. Copies are packed separately."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written as Parquet and read by the next stage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir), scratch)
        return store(final_stage(spark, docs, sf_dir))
