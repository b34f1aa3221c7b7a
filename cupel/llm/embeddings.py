"""Near-duplicate detection for embeddings, using a proximity graph over overlapping shards.

1. Vectors with the same direction are deduplicated into one *node* that stores their row count.
2. Each node is assigned to its nearest cluster *cells*. A cell too large for one task is split
   into *pieces*.
3. A graph is built for each piece (see ``cupel.llm.vector_graph``), and each node's neighbour
   lists are merged across its pieces.
4. Each node is queried against every piece of its cells, starting from the medoids and from its
   merged neighbours.
5. Nodes with a match are compared exactly, each pair in its lowest-numbered common cell. Tasks
   return counts and spanning edges, never all pairs.
6. Recall is audited against brute force. If it is too low, the search is retried with wider
   settings.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cupel.llm.batches import (
    to_binary_array,
    lists,
    lengths_to_offsets,
    slice_batches,
    flatten_text_bytes,
)
from cupel.llm.corpus import materialize_and_clean_up
from cupel.llm.vector_graph import (
    GATHER_LIMIT,
    NO_NEIGHBOUR,
    build_graph,
    score_centroids,
    expand_range,
    greedy_search,
    kmeans,
    find_medoids,
    neighbour_matrix,
    label_components,
)
from cupel.operators.clusters import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.sizing import get_shuffle_partitions

MAX_SEARCH_ATTEMPTS = 3
AUDIT_SAMPLE_INTERVAL = 50

# Approximate maximum size of each of the two vector blocks that an audit task compares.
AUDIT_BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class GraphIndexConfig:
    """Tuning parameters for the index. Every vector is indexed and searched regardless of them.

    Attributes:
        shard_rows: Target number of nodes per cell. Cells over twice this size are split.
        overlap: Number of cells each node is assigned to.
        degree: Number of neighbours a node keeps per cell.
        beam: Beam width of the greedy search.
        sample_rows: Maximum number of vectors used to fit the cell centroids.
    """

    shard_rows: int = 1024
    overlap: int = 4
    degree: int = 16
    beam: int = 16
    sample_rows: int = 16_384


@dataclass(frozen=True)
class VectorLayout:
    """Binary serialization format for vectors: ``width`` components in the input precision.

    Tasks normalize vectors in double precision on demand, so that single-precision input is not
    stored and shuffled at twice its size.
    """

    width: int
    dtype: type[np.floating]

    @property
    def row_bytes(self) -> int:
        return self.width * np.dtype(self.dtype).itemsize

    def pack(self, matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(len(matrix) + 1) * self.row_bytes
        return to_binary_array(matrix.astype(self.dtype).ravel(), offsets)

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack the vectors into a float64 matrix with L2-normalized rows."""
        combined = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        matrix = (
            flatten_text_bytes(combined)[0]
            .view(self.dtype)
            .reshape(-1, self.width)
            .astype(np.float64)
        )
        # Rescale first so that squaring does not overflow or underflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    min_recall: float = 0.9,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the audited ``recall`` for each
    row. Rows are linked if the search finds a cosine similarity of at least ``threshold``, in
    double precision. ``component_id`` is the smallest id in the connected component, and that row
    is kept.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A row with a null id can be
    linked, but never provides the component id and is not kept. Other columns are ignored, and
    empty input returns no rows. The audit compares every vector whose id is divisible by 50 with
    all others; ``recall`` is null if none of them has a true link.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>)"
    )
    dim = max(vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 0, 2)
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    layout = VectorLayout(dim, np.float32 if is_float32 else np.float64)
    packed_vectors = materialize_and_clean_up(
        _pack_and_hash_vectors(vectors, layout), "vectors"
    )
    nodes = materialize_and_clean_up(
        packed_vectors.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.bool_or(F.col("vec_id") % AUDIT_SAMPLE_INTERVAL == 0).alias("is_audited"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    links, recall = _search_with_recall_check(
        nodes, layout, threshold, min_recall, index
    )

    roots = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    clustered_nodes = (
        nodes.join(_sum_link_counts(links), "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .select(
            "digest",
            "first_id",
            "root",
            F.expr("ifnull(links, 0) + copies - 1 AS n_links"),
        )
    )
    component_ids = clustered_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = materialize_and_clean_up(
        lookup_join(clustered_nodes, component_ids, ["root"]), "groups"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        packed_vectors.select("vec_id", "digest"), labelled_nodes, ["digest"]
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def _search_with_recall_check(
    nodes: DataFrame,
    layout: VectorLayout,
    threshold: float,
    min_recall: float,
    index: GraphIndexConfig,
) -> tuple[DataFrame, float | None]:
    ground_truth = _count_links_brute_force(nodes, layout, threshold)
    for _ in range(MAX_SEARCH_ATTEMPTS):
        links = materialize_and_clean_up(
            _search(_build_index(nodes, layout, index), layout, threshold, index),
            "links",
        )
        comparison = ground_truth.join(_sum_link_counts(links), "node", "left").fillna(
            {"links": 0}
        )
        recall = comparison.selectExpr(
            "least(avg(links / true_links), sum(links) / sum(true_links))"
        ).first()[0]
        if recall is None or recall >= min_recall:
            return links, recall
        index = replace(
            index,
            shard_rows=index.shard_rows * 3 // 2,
            overlap=2 * index.overlap,
            beam=2 * index.beam,
        )
    raise RuntimeError(
        f"Recall is still {recall:.3f}; give the index more overlap or a wider beam"
    )


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("links").alias("links"))


def _pack_and_hash_vectors(vectors: DataFrame, layout: VectorLayout) -> DataFrame:
    """Return each packed ``vector`` and a ``digest`` of its unit vector; both null if invalid."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            lengths = batch["embedding"].value_lengths().fill_null(0).to_numpy()
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            matrix = np.zeros((len(batch), layout.width))
            matrix[np.arange(layout.width) < lengths[:, None]] = values
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            packed = layout.pack(matrix[is_valid])
            digests = [
                hashlib.sha256(unit_vector).digest()
                for unit_vector in layout.units(packed)
            ]
            valid_batch = pa.record_batch(
                {"vector": packed, "digest": pa.array(digests, pa.binary())}
            )
            indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            yield valid_batch.take(indices).append_column("vec_id", batch["vec_id"])

    return vectors.mapInArrow(
        pack_batches, "vector binary, digest binary, vec_id bigint"
    )


def _sample_unit_vectors(
    nodes: DataFrame, layout: VectorLayout, limit: int
) -> np.ndarray:
    """Sample at most ``limit`` nodes by hash and return their unit vectors."""
    # Without this filter, every task would send its own first ``limit`` rows.
    sample_interval = max(nodes.count() // (2 * limit), 1)
    sampled_nodes = nodes.filter(
        F.pmod(F.xxhash64("digest"), F.lit(sample_interval)) == 0
    )
    rows = sampled_nodes.orderBy("digest").select("vector").take(limit)
    return layout.units(pa.array([row.vector for row in rows], pa.binary()))


def _build_index(
    nodes: DataFrame, layout: VectorLayout, index: GraphIndexConfig
) -> DataFrame:
    """Return one row per node and ``cell``, with ``piece``, ``pieces`` count and ``neighbours``."""
    assigned_nodes = _assign_cells(nodes, layout, index)
    cells = assigned_nodes.select(F.explode("cells").alias("cell"))
    num_pieces = F.ceil(F.count("*") / (2 * index.shard_rows)).alias("pieces")
    piece_counts = materialize_and_clean_up(
        cells.groupBy("cell").agg(num_pieces), "sizes"
    )

    def assign_pieces(df: DataFrame) -> DataFrame:
        members = df.withColumn("cell", F.explode("cells"))
        return lookup_join(
            members, piece_counts, ["cell"], "inner", skewed_like=cells
        ).withColumn("piece", F.pmod(F.xxhash64("vector", "cell"), F.col("pieces")))

    # Join the neighbours before exploding by cell, so the join shuffles each node only once.
    return assign_pieces(
        assigned_nodes.join(
            _union_neighbours(assign_pieces(assigned_nodes), layout, index), "node"
        )
    )


def _assign_cells(
    nodes: DataFrame, layout: VectorLayout, index: GraphIndexConfig
) -> DataFrame:
    """Assign each node to its nearest ``cells``.

    A cell is a pair of centroids, one for each half of the dimensions, as in an inverted
    multi-index. Two small codebooks can therefore address millions of cells.
    """
    sample = _sample_unit_vectors(nodes, layout, index.sample_rows).astype(np.float32)
    num_centroids = math.ceil(
        math.sqrt(nodes.count() * index.overlap / index.shard_rows)
    )
    codebooks = (
        [kmeans(half, num_centroids) for half in np.array_split(sample, 2, axis=1)]
        if num_centroids
        else []
    )

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "vector"):
            cells = _find_nearest_cells(
                layout.units(batch["vector"]), codebooks, index.overlap
            )
            offsets = np.arange(len(cells) + 1) * cells.shape[1]
            yield batch.append_column("cells", lists(cells.ravel(), offsets))

    assigned_nodes = nodes.select("node", "copies", "vector").mapInArrow(
        append_cells, "node bigint, copies bigint, vector binary, cells array<bigint>"
    )
    return materialize_and_clean_up(assigned_nodes, "cells")


def _find_nearest_cells(
    unit_vectors: np.ndarray, codebooks: Sequence[np.ndarray], overlap: int
) -> np.ndarray:
    scores = [
        score_centroids(half, codebook)
        for half, codebook in zip(np.array_split(unit_vectors, 2, axis=1), codebooks)
    ]
    top_indices = [np.argsort(-score, axis=1)[:, :overlap] for score in scores]
    first_scores, second_scores = (
        np.take_along_axis(score, indices, axis=1)
        for score, indices in zip(scores, top_indices)
    )
    cell_scores = (first_scores[:, :, None] + second_scores[:, None, :]).reshape(
        len(unit_vectors), -1
    )
    cells = (
        top_indices[0][:, :, None] * len(codebooks[1]) + top_indices[1][:, None, :]
    ).reshape(len(unit_vectors), -1)
    return np.take_along_axis(
        cells, np.argsort(-cell_scores, axis=1)[:, :overlap], axis=1
    )


def _union_neighbours(
    members: DataFrame, layout: VectorLayout, index: GraphIndexConfig
) -> DataFrame:
    """Build a graph per piece and merge the ``neighbours`` of each ``node`` across its pieces."""

    def build_piece_graph(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by("vector")
        unit_vectors = layout.units(piece["vector"]).astype(np.float32)
        graph = build_graph(unit_vectors, index.degree, index.beam)
        ids = piece["node"].to_numpy()
        offsets = lengths_to_offsets((graph != NO_NEIGHBOUR).sum(axis=1))
        return pa.table(
            {
                "node": ids,
                "neighbours": lists(ids[graph[graph != NO_NEIGHBOUR]], offsets),
            }
        )

    merged_neighbours = (
        members.select("cell", "piece", "node", "vector")
        .repartition(get_shuffle_partitions(members), "cell", "piece")
        .groupBy("cell", "piece")
        .applyInArrow(build_piece_graph, "node bigint, neighbours array<bigint>")
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            )
        )
    )
    return materialize_and_clean_up(merged_neighbours, "graph")


def _search(
    members: DataFrame, layout: VectorLayout, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Search the graphs for nodes with at least one match, then count the links among them.

    A pair may be counted in a tile whose search did not find it, so counting compares exhaustively.
    """

    def find_matches(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("vector"), layout, threshold, index.beam)

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile.sort_by("vector"), layout, threshold)

    matched_nodes = materialize_and_clean_up(
        _group_into_tiles(members).applyInArrow(find_matches, "node bigint").distinct(),
        "partnered",
    )
    matched_members = members.drop("neighbours").join(
        matched_nodes, "node", "left_semi"
    )
    return _group_into_tiles(matched_members).applyInArrow(
        count_links, "node bigint, links bigint, root bigint"
    )


def _group_into_tiles(members: DataFrame) -> GroupedData:
    """Pair each piece of a cell with itself and every later piece, forming one tile per pair."""
    return (
        members.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        )
        .withColumns(
            {"asking": F.least("piece", "other"), "asked": F.greatest("piece", "other")}
        )
        .repartition(get_shuffle_partitions(members), "cell", "asking", "asked")
        .groupBy("cell", "asking", "asked")
    )


def _split_tile_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the query piece (``asking``) and the target piece (``asked``)."""
    piece_ids = tile["piece"].to_numpy()
    return [
        np.flatnonzero(piece_ids == tile[side][0].as_py())
        for side in ("asking", "asked")
    ]


def _search_tile(
    tile: pa.Table, layout: VectorLayout, threshold: float, beam_width: int
) -> pa.Table:
    """Return the nodes that are an endpoint of any link found by the graph search."""
    ids, (query_idx, target_idx) = tile["node"].to_numpy(), _split_tile_indices(tile)
    vectors_f64 = layout.units(tile["vector"])
    vectors_f32 = vectors_f64.astype(np.float32)

    edges = _neighbours_to_indices(tile["neighbours"].combine_chunks(), ids[target_idx])
    nearest = greedy_search(
        vectors_f32[target_idx],
        edges[target_idx],
        vectors_f32[query_idx],
        find_medoids(vectors_f32[target_idx]),
        beam_width,
    )
    seeds = np.hstack([nearest, edges[query_idx]])
    left, right = expand_range(
        vectors_f64[target_idx],
        edges[target_idx],
        vectors_f64[query_idx],
        seeds,
        threshold,
    )
    endpoints = np.stack([query_idx[left], target_idx[right]])
    has_link = (
        np.bincount(
            endpoints[:, endpoints[0] != endpoints[1]].ravel(), minlength=len(ids)
        )
        > 0
    )
    return pa.table({"node": ids[has_link]})


def _count_tile_links(
    tile: pa.Table, layout: VectorLayout, threshold: float
) -> pa.Table:
    """Return the linked row count and local component root of each node linked in this tile."""
    ids = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    unit_vectors, (query_idx, target_idx) = layout.units(
        tile["vector"]
    ), _split_tile_indices(tile)
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(query_idx, target_idx)] = (
        unit_vectors[query_idx] @ unit_vectors[target_idx].T >= threshold
    )
    left, right = np.nonzero(np.triu(adjacency | adjacency.T, 1))

    should_count = ~_shares_earlier_cell(tile, left, right)
    left = left[should_count]
    right = right[should_count]
    roots = label_components(left, right, len(ids))
    link_counts = np.bincount(left, row_counts[right], len(ids)) + np.bincount(
        right, row_counts[left], len(ids)
    )
    result = pa.table(
        {"node": ids, "links": link_counts.astype(np.int64), "root": ids[roots]}
    )
    return result.filter(link_counts > 0)


def _neighbours_to_indices(neighbours: pa.Array, target_ids: np.ndarray) -> np.ndarray:
    """Map each list of node ids to sorted indices into ``target_ids``, dropping missing ids."""
    parent_indices = neighbours.value_parent_indices().to_numpy()
    ids = neighbours.flatten().to_numpy()
    target_order = np.argsort(target_ids)
    is_present = np.isin(ids, target_ids)
    indices = target_order[
        np.searchsorted(target_ids, ids[is_present], sorter=target_order)
    ]
    order = np.argsort(indices)
    return neighbour_matrix(
        parent_indices[is_present][order], indices[order], len(neighbours)
    )


def _shares_earlier_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that also share a lower-numbered cell. Only the lowest one counts their link."""
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    earlier_cells = np.unique(cells[cells < tile["cell"][0].as_py()])
    membership = (cells[:, :, None] == earlier_cells).any(axis=1).astype(np.float32)
    return (membership @ membership.T > 0)[left, right]


def _count_links_brute_force(
    nodes: DataFrame, layout: VectorLayout, threshold: float
) -> DataFrame:
    """Count ``true_links`` to other nodes by brute force, for each audited ``node`` that has any.

    Every block of audited nodes is compared with every block of all nodes. Audited blocks are
    processed sequentially, so that only one shuffled copy of the nodes is on disk at a time.
    """

    def compare_blocks(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        queries = tile.filter(is_query)
        candidates = tile.filter(~is_query)
        ids = queries["node"].to_numpy()
        query_vectors = layout.units(queries["vector"])
        link_counts = np.zeros(len(ids), np.int64)
        for batch in candidates.to_batches(1 + GATHER_LIMIT // max(len(ids), 1)):
            is_link = query_vectors @ layout.units(batch["vector"]).T >= threshold
            is_link &= ids[:, None] != batch["node"].to_numpy()
            link_counts += is_link @ batch["copies"].to_numpy()
        return pa.table({"node": ids, "links": link_counts}).filter(link_counts > 0)

    def count_blocks(df: DataFrame) -> int:
        return 1 + df.count() * layout.row_bytes // AUDIT_BLOCK_BYTES

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(num_blocks))

    audited_nodes = nodes.filter("is_audited")
    num_query_blocks = count_blocks(audited_nodes)
    num_target_blocks = count_blocks(nodes)
    targets = nodes.withColumns(
        {"block": assign_block(num_target_blocks), "is_query": F.lit(False)}
    )
    block_results = []
    for query_block in range(num_query_blocks):
        tiles = (
            audited_nodes.filter(assign_block(num_query_blocks) == query_block)
            .withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_target_blocks - 1)))
            )
            .withColumn("is_query", F.lit(True))
            .unionByName(targets)
            .select("block", "is_query", "node", "copies", "vector")
            .repartition(get_shuffle_partitions(nodes), "block")
            .groupBy("block")
        )
        links = tiles.applyInArrow(compare_blocks, "node bigint, links bigint")
        block_results.append(materialize_and_clean_up(_sum_link_counts(links), "audit"))
    return reduce(DataFrame.union, block_results).withColumnRenamed(
        "links", "true_links"
    )
