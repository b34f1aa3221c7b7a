"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes with too many shingles that occur nowhere else cannot match and are pruned. This removes
   most nodes.
3. The remaining nodes' shingles are ranked by frequency, and prefix signatures are generated for
   each node (see ``cupel.llm.shingles``).
4. Nodes that share a signature are verified, but only while they are in different components. A
   thousand near duplicates therefore need about a thousand comparisons, not half a million.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import hash_columns, lists, slice_batches
from cupel.llm.corpus import (
    ROW_KEY,
    row_key,
    repartition_if_small,
    materialize_and_clean_up,
    join_decisions,
)
from cupel.llm.repeats import (
    estimate_bucket_count,
    pack,
    find_duplicate_records,
    unpack,
)
from cupel.llm.shingles import (
    BITMAP_WORDS,
    HASH_BITS,
    parity_bitmaps,
    prefix_signatures,
    shingle_sets,
)
from cupel.operators.clusters import connected_components
from cupel.operators.joins import build_bloom_filter, lookup_join, probably_in

# Nodes sharing a signature are compared with one pivot at a time, until at most this many pairs
# remain per index entry or MAX_PIVOTS is reached. All remaining pairs are then verified.
AFFORDABLE_PAIRS_PER_ENTRY = 16
MAX_PIVOTS = 4

# The shingle hashes are larger than the stored text, so they are shuffled in this many passes.
# Each pass deletes its shuffle files before the next one starts.
SHINGLE_PASSES = 2


def find_similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns the row key, ``doc_id``, ``n_shingles`` and ``component_id`` for each row. Two documents
    are linked if the Jaccard similarity of their ``width``-word shingle sets is greater than or
    equal to ``threshold``. ``component_id`` is the smallest id in the connected component.
    Shingles are compared by hashes of at least 58 bits.

    Text that is null or has no words has no shingles and no links; long text is never truncated.
    Every row is treated as a document, even if its id is duplicated or null. Null ids are ignored
    when choosing ``component_id``, which is null if the group has no ids. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(*row_key(), F.col("doc_id").cast("long"), "text")
    fingerprints = materialize_and_clean_up(
        _fingerprint_shingle_sets(repartition_if_small(texts), width), "profiles"
    )
    nodes = materialize_and_clean_up(
        fingerprints.filter("n_shingles > 0")
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct(*ROW_KEY)).alias("row"))
        .select("digest", "size", "first_id", "row.*")
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    shared_counts = _count_shared_shingles(
        repartition_if_small(texts.select("_id", "text")),
        estimate_bucket_count(docs),
        width,
    )
    has_enough_shared = (
        F.col("shared") * exact_threshold.denominator
        >= F.col("size") * exact_threshold.numerator
    )
    nodes_with_counts = nodes.join(shared_counts, "_id")
    candidate_nodes = materialize_and_clean_up(
        nodes_with_counts.filter(has_enough_shared).select(*ROW_KEY, "node"), "hopeful"
    )
    prefiltered_texts = probably_in(
        texts, "_content", build_bloom_filter(candidate_nodes, "_content")
    )
    ranked_sets = _build_ranked_sets(
        lookup_join(prefiltered_texts, candidate_nodes, ROW_KEY, "inner"), width
    )

    clustered_nodes = nodes.join(
        _cluster_linked_nodes(ranked_sets, exact_threshold), "node", "left"
    ).select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    component_ids = clustered_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = materialize_and_clean_up(
        lookup_join(clustered_nodes, component_ids, ["root"]).select(
            "digest", "component_id"
        ),
        "groups",
    )
    return lookup_join(fingerprints, labelled_nodes, ["digest"]).select(
        *ROW_KEY,
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per group from ``find_similarity_groups``.

    The row with the smallest id is kept. A group with no ids keeps one row per distinct text.
    """
    representatives = (
        groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(*ROW_KEY)
        .agg((F.count("*") > 1).alias("is_repeated"))
    )
    representatives = materialize_and_clean_up(representatives, "leaders")
    deduplicated = join_decisions(docs, representatives, "left_semi")
    if not representatives.filter("is_repeated").isEmpty():
        deduplicated = deduplicated.dropDuplicates(ROW_KEY)
    return deduplicated.select("doc.*")


def _fingerprint_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text with the size and 128-bit digest of its shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens, offsets = shingle_sets(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(tokens[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column("digest", pa.array(digests, pa.binary()))
            )

    return texts.mapInArrow(
        fingerprint_batches,
        "_id bigint, _content bigint, doc_id bigint, n_shingles bigint, digest binary",
    )


def _count_shared_shingles(texts: DataFrame, num_buckets: int, width: int) -> DataFrame:
    """Count the shingles of each ``_id`` that also occur in another row, as ``shared``."""
    buckets_per_pass = math.ceil(num_buckets / SHINGLE_PASSES)
    pass_results = (
        materialize_and_clean_up(
            _count_shared_shingles_in_pass(texts, buckets_per_pass, width, pass_index),
            "shared",
        )
        for pass_index in range(SHINGLE_PASSES)
    )
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("_id")
        .agg(F.sum("shared").alias("shared"))
    )


def _count_shared_shingles_in_pass(
    texts: DataFrame, num_buckets: int, width: int, pass_index: int
) -> DataFrame:
    """Count shared shingles per ``_id``, considering only those that hash to this pass."""

    def extract_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = shingle_sets(batch["text"], width)
        doc_ids = np.repeat(batch["_id"].to_numpy(), np.diff(offsets))
        is_in_pass = (tokens >> 32) % SHINGLE_PASSES == pass_index
        return pa.record_batch({"key": tokens[is_in_pass], "_id": doc_ids[is_in_pass]})

    def count_by_doc(records: pa.Table) -> pa.Table:
        doc_ids, counts = np.unique(records["_id"].to_numpy(), return_counts=True)
        bucket_ids = hash_columns([doc_ids.view(np.uint64)]) % np.uint64(num_buckets)
        return pa.table(
            pack(pa.record_batch({"_id": doc_ids, "shared": counts}), bucket_ids)
        )

    def sum_counts(packed_counts: pa.Table) -> pa.Table:
        sums = (
            unpack(packed_counts)
            .group_by("_id", use_threads=False)
            .aggregate([("shared", "sum")])
        )
        return sums.rename_columns({"shared_sum": "shared"})

    packed_schema = "_id array<bigint>, shared array<bigint>, bucket int"
    partial_counts = find_duplicate_records(
        texts,
        num_buckets,
        extract_shingles,
        "key bigint, _id bigint",
        count_by_doc,
        packed_schema,
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "_id bigint, shared bigint"
    )


def _build_ranked_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` with its set ``size`` and the ``tokens`` it shares, rarest first."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens, offsets = shingle_sets(batch["text"], width)
            sizes = np.diff(offsets)
            node_ids = np.repeat(batch["node"].to_numpy(), sizes)
            yield pa.record_batch(
                {"node": node_ids, "size": np.repeat(sizes, sizes), "token": tokens}
            )

    node_texts = texts.select("node", "text").dropDuplicates(["node"])
    shingles = materialize_and_clean_up(
        node_texts.mapInArrow(explode_shingles, "node long, size long, token long"),
        "shingles",
    )
    frequencies = materialize_and_clean_up(
        shingles.groupBy("token").count().filter("count > 1"), "frequencies"
    )
    log_frequency = F.least(F.floor(F.log2("count")), F.lit(31))
    ranked_token = F.shiftleft(log_frequency, HASH_BITS) + F.shiftrightunsigned(
        "token", 64 - HASH_BITS
    )
    return materialize_and_clean_up(
        lookup_join(shingles, frequencies, ["token"], "inner")
        .select("node", "size", ranked_token.alias("token"))
        .repartition("node")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens")),
        "sets",
    )


def _index(ranked_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one index entry per node and signature, with its ``shared`` token count and bitmap."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "tokens", 2**17):
            signatures_by_row = [
                list(
                    prefix_signatures(
                        tokens.values.to_numpy().tolist(), size.as_py(), threshold
                    )
                )
                for tokens, size in zip(batch["tokens"], batch["size"])
            ]
            entries = np.array(
                [entry for signatures in signatures_by_row for entry in signatures],
                np.int64,
            ).reshape(-1, 2)
            row_indices = np.repeat(
                np.arange(len(signatures_by_row)), list(map(len, signatures_by_row))
            )
            bitmaps = lists(
                parity_bitmaps(batch["tokens"]),
                np.arange(len(batch) + 1) * BITMAP_WORDS,
            )
            yield (
                batch.drop_columns("tokens")
                .append_column("bitmap", bitmaps)
                .take(row_indices)
                .append_column("signature", pa.array(entries[:, 0]))
                .append_column("reach", pa.array(entries[:, 1]))
            )

    return ranked_sets.withColumn("shared", F.size("tokens")).mapInArrow(
        build_entries,
        "node long, size long, shared int, bitmap array<long>, signature long, reach long",
    )


def _cluster_linked_nodes(ranked_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected component ``root`` of every ``node`` that has a link."""
    centrality = (F.col("shared") / F.col("size")).alias("centrality")
    member = F.struct(centrality, "node", "size", "shared", "bitmap", "reach", "root")
    entries = materialize_and_clean_up(
        _index(ranked_sets, threshold), "index"
    ).withColumn("root", F.col("node"))
    pair_budget = AFFORDABLE_PAIRS_PER_ENTRY * entries.count()
    roots = entries.select("node", "root").limit(0)
    for pivots_tried in count():
        pending = _find_pending_candidates(
            entries.select("signature", member.alias("member")), threshold
        )
        unmerged = pending.filter("member.root != pivot.root")
        remaining_pairs = unmerged.agg(F.sum("members")).first()[0]
        if not remaining_pairs:
            return roots
        is_last_iteration = pivots_tried == MAX_PIVOTS or (
            pivots_tried > 0 and remaining_pairs <= pair_budget
        )
        if is_last_iteration:
            pivots = unmerged.select("signature", F.col("member").alias("pivot"))
            members = pending.select("signature", "member")
            pairs = lookup_join(
                members, pivots, ["signature"], "inner", _is_candidate_pair(threshold)
            )
        else:
            pairs = unmerged.filter(_is_candidate_pair(threshold))
        roots = connected_components(
            _verify_pairs(pairs, ranked_sets, threshold).union(roots)
        )
        if is_last_iteration:
            return roots
        entries = (
            pending.filter("member.node != pivot.node")
            .select("signature", "member.*")
            .drop("root")
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )


def _find_pending_candidates(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members of signatures that span multiple components.

    Each signature's most central member is its ``pivot``. A member is pruned if its overlap upper
    bound (``reach``) cannot meet the threshold even against the smallest member.
    """
    signatures = (
        entries.groupBy("signature")
        .agg(
            F.max("member").alias("pivot"),
            F.min("member.size").alias("smallest"),
            F.count("*").alias("members"),
            (F.min("member.root") < F.max("member.root")).alias("is_split"),
        )
        .filter("is_split")
    )
    total_size = F.col("member.size") + F.col("smallest")
    can_meet_threshold = _meets_threshold(F.col("member.reach"), total_size, threshold)
    joined = lookup_join(
        entries, signatures, ["signature"], "inner", can_meet_threshold
    )
    return materialize_and_clean_up(
        joined.select("signature", "member", "pivot", "members"), "pending"
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Check that member and pivot are in different components and overlap bounds allow a link."""
    hamming_terms = (
        f"bit_count(member.bitmap[{i}] ^ pivot.bitmap[{i}])"
        for i in range(BITMAP_WORDS)
    )
    bitmap_bound = F.expr(
        f"(member.shared + pivot.shared - {' - '.join(hamming_terms)}) div 2"
    )
    max_overlap = F.least("member.reach", "pivot.reach", bitmap_bound)
    can_meet_threshold = _meets_threshold(
        max_overlap, F.col("member.size") + F.col("pivot.size"), threshold
    )
    return can_meet_threshold & (F.col("member.root") != F.col("pivot.root"))


def _verify_pairs(
    pairs: DataFrame, ranked_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    node_cols = "member.node", "pivot.node"
    distinct_pairs = pairs.select(
        F.least(*node_cols).alias("a"), F.greatest(*node_cols).alias("b")
    ).distinct()
    joined = materialize_and_clean_up(distinct_pairs, "candidates")
    for side in "ab":
        joined = lookup_join(
            joined,
            ranked_sets.toDF(side, f"size_{side}", f"tokens_{side}"),
            [side],
            "inner",
        )
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    return joined.filter(
        _meets_threshold(overlap, F.expr("size_a + size_b"), threshold)
    ).select("a", "b")


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )
