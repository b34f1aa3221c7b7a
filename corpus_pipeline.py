"""Prepare training tokens from raw documents: filter, clean, deduplicate, mix and encode.

Each stage reads the previous stage's output. All stages but the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.byte_bpe import encode_texts, vocabulary_from_ranks
from cupel.llm.corpus import WORD_PATTERN, stored_step
from cupel.llm.jaccard import deduplicate_by_group, find_similarity_groups
from cupel.llm.lines import remove_boilerplate
from cupel.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from cupel.llm.plans import BYTE_VOCABULARY, SOURCE_WEIGHTS
from cupel.llm.quality import drop_rejected, evaluate_quality
from cupel.llm.word_encoder import get_vocabulary_path
from cupel.sources.tables import read_input


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a mostly low-quality source."""
    return drop_rejected(docs, evaluate_quality(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop boilerplate-only documents.

    Duplicate documents do not count toward the boilerplate threshold; the next stage
    deduplicates them.
    """
    has_content = (F.col("n_removed") == 0) | F.col("doc.text").rlike(WORD_PATTERN)
    return (
        remove_boilerplate(docs, count_copies=False).filter(has_content).select("doc.*")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return deduplicate_by_group(
        docs, find_similarity_groups(docs, width=5, threshold=0.8)
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return apply_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document in the mix as byte-level BPE token ids."""
    encoded = encode_texts(
        docs, vocabulary_from_ranks(get_vocabulary_path(BYTE_VOCABULARY))
    )
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet for the next to read.

    A stage's intermediate tables are removed before the next stage starts.
    """
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
