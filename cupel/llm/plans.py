"""Predefined corpus pipelines over the ``documents``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.byte_bpe import decode_ids, encode_texts, vocabulary_from_ranks
from cupel.llm.embeddings import cluster_embeddings
from cupel.llm.jaccard import find_similarity_groups
from cupel.llm.lines import remove_boilerplate
from cupel.llm.mixing import assign_round_robin_weights, plan_mix
from cupel.llm.passages import remove_repeated_passages
from cupel.llm.quality import evaluate_quality
from cupel.llm.surrogates import replace_personal_data
from cupel.llm.token_files import read_token_files, write_token_files
from cupel.llm.warc import read_warc, write_warc
from cupel.llm.word_encoder import get_vocabulary_path
from cupel.session import get_scratch_root
from cupel.sources.tables import read_input

SOURCE_WEIGHTS = (1, 2, 3)
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY, END_ID = "word_bpe_49k.json", 2

# The default key is public, so use it only for trial runs. Spark redacts this setting in its logs.
SURROGATE_KEY_SETTING = "spark.cupel.surrogates.secret"
TRIAL_KEY = "trial"


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogate values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY).encode()
    pseudonymized = replace_personal_data(read_input(spark, data_dir, "documents"), key)
    return pseudonymized.select("doc_id", "text", "n_entities")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampled word count for a mix the same size as the corpus."""
    docs = read_input(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and their decoded bytes."""
    vocabulary = vocabulary_from_ranks(get_vocabulary_path(BYTE_VOCABULARY))
    encoded = encode_texts(read_input(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return remove_repeated_passages(
        read_input(spark, data_dir, "documents"), length=100
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token files, then read them back and checksum the ids."""
    docs = read_input(spark, data_dir, "documents")
    output_dir = get_scratch_root(spark).temporary_child("tokens").path
    write_token_files(docs, output_dir, get_vocabulary_path(WORD_VOCABULARY), END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    groups = find_similarity_groups(
        read_input(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_input(spark, data_dir, "documents"))
    return cleaned.select("doc.doc_id", "doc.text", "n_lines", "n_removed")


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, and read them back."""
    output_dir = get_scratch_root(spark).temporary_child("warc").path
    write_warc(read_input(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, cluster and keep flag at a cosine threshold of 0.95."""
    return cluster_embeddings(read_input(spark, data_dir, "embeddings"), threshold=0.95)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its document- and host-level quality results."""
    return evaluate_quality(read_input(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_rate"),
    )
