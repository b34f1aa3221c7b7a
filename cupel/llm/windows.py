"""Executor-side steps of substring deduplication: anchor windows, find duplicates, remove spans.

A *window* is a run of ``length`` bytes of one text. Its *anchor* (minimizer) is the substring with
the minimum hash among those that start in its first bytes, so equal windows have equal anchors.
Consecutive windows with the same anchor form a *piece*. A byte span is packed into one integer as
``start << 32 | stop``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cupel.llm.batches import (
    to_binary_array,
    hash_columns,
    lists,
    is_duplicated,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    flatten_text_bytes,
)
from cupel.llm.suffix_array import suffix_array

POSITION_COLUMNS = ["doc_id", "variant", "start"]

# Both sizes keep the working arrays within the CPU cache.
WINDOWS_PER_BLOCK = 2**14
BYTES_PER_SUFFIX_ARRAY = 2**15

POSITION_MASK = np.uint64(2 * WINDOWS_PER_BLOCK - 1)


def count_anchor_positions(length: int) -> int:
    """Return the number of candidate anchor positions in a window, always a power of two."""
    return min(1 << max((2 * length // 3).bit_length() - 1, 0), 64)


def find_pieces(docs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return each piece's anchor hash, position, ``windows`` count and anchor offset (``lead``)."""
    data, offsets = flatten_text_bytes(docs["text"])
    hashes, anchors = _compute_anchors(data, length)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    anchors[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
    run_bounds = find_run_boundaries(anchors)
    is_piece = anchors[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_piece]
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "key": hashes[anchors[starts]].view(np.int64),
            "doc_id": docs["doc_id"].take(doc_idx),
            "variant": docs["variant"].take(doc_idx),
            "start": (starts - offsets[doc_idx]).astype(np.int32),
            "windows": np.diff(run_bounds)[is_piece].astype(np.int8),
            "lead": (anchors[starts] - starts).astype(np.int8),
        }
    )


def find_duplicate_spans(pieces: pa.Table, length: int) -> pa.Table:
    """Return the spans of windows that also occur at an earlier position.

    ``pieces`` must hold complete key groups. Identical pieces are added to the suffix array only
    once, and pieces with a unique key are skipped.
    """
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("key", *POSITION_COLUMNS)]
    )
    keys, *positions = (pieces[name].to_numpy() for name in ("key", *POSITION_COLUMNS))
    piece_bytes = pieces["bytes"].combine_chunks()
    group_bounds = find_run_boundaries(keys)
    sizes = np.diff(flatten_text_bytes(piece_bytes)[1])
    codes = piece_bytes.dictionary_encode().indices
    dedup_keys = (
        np.repeat(group_bounds[:-1], np.diff(group_bounds)) * len(keys)
        + codes.to_numpy()
    )
    first_rows = np.sort(np.unique(dedup_keys, return_index=True)[1])

    duplicates = np.setdiff1d(
        find_run_boundaries(keys, *positions)[:-1], first_rows, assume_unique=True
    )
    matches = [(duplicates, np.zeros_like(duplicates), sizes[duplicates])]
    candidates = first_rows[is_duplicated(keys[first_rows])]
    group_bounds = find_run_boundaries(keys[candidates])
    chunks = find_run_boundaries(
        lengths_to_offsets(sizes[candidates])[group_bounds[:-1]]
        // BYTES_PER_SUFFIX_ARRAY
    )
    for chunk_start, chunk_stop in pairwise(group_bounds[chunks].tolist()):
        chunk = candidates[chunk_start:chunk_stop]
        piece_idx, starts, stops = _repeats(piece_bytes.take(chunk), length)
        matches.append((chunk[piece_idx], starts, stops))

    rows, starts, stops = map(np.concatenate, zip(*matches))
    piece_starts = positions[-1][rows].astype(np.int64)
    spans = pa.array((piece_starts + starts) << 32 | (piece_starts + stops))
    return pieces.select(["doc_id", "variant"]).take(rows).append_column("span", spans)


def cut_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent ``spans`` and remove them from its ``text``."""
    data, offsets = flatten_text_bytes(docs["text"])
    spans = docs["spans"].flatten().to_numpy()
    doc_idx = np.repeat(
        np.arange(len(docs)), docs["spans"].value_lengths().fill_null(0).to_numpy()
    )
    # Leave a one-position gap between texts so that spans never merge across documents.
    doc_starts = offsets + np.arange(len(offsets))
    starts, stops = _merge_intervals(
        doc_starts[doc_idx] + (spans >> 32), doc_starts[doc_idx] + (spans & 2**32 - 1)
    )
    span_offsets = np.searchsorted(starts, doc_starts)
    doc_idx = np.repeat(np.arange(len(docs)), np.diff(span_offsets))
    removed_offsets = lengths_to_offsets(stops - starts)[span_offsets]
    merged_spans = [starts - doc_starts[doc_idx], stops - doc_starts[doc_idx]]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed_offsets),
            "spans": lists(
                pa.StructArray.from_arrays(merged_spans, ["start", "stop"]),
                span_offsets,
            ),
            "kept": to_binary_array(
                np.delete(data, concat_ranges(starts - doc_idx, stops - starts)),
                offsets - removed_offsets,
            ),
        }
    )


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate anchor hash at each position and the anchor position of each window."""
    num_candidates = count_anchor_positions(length)
    width = length - num_candidates + 1
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    word_size = 8 if width >= 8 else 1
    words = np.ndarray(len(padded) - 8, f"<u{word_size}", padded, strides=(1,))
    shifts = [*range(0, width - word_size, word_size), width - word_size]
    positions = np.arange(WINDOWS_PER_BLOCK + num_candidates, dtype=np.uint64)

    hashes = np.empty(len(data) + num_candidates, np.uint64)
    anchors = np.empty(len(data), np.int64)
    for start in range(0, len(data), WINDOWS_PER_BLOCK):
        count = min(WINDOWS_PER_BLOCK, len(data) - start) + num_candidates - 1
        block = words[start : start + count + width].astype(np.uint64)
        hashes[start : start + count] = hash_columns(
            block[i : i + count] for i in shifts
        )
        minima = hashes[start : start + count] & ~POSITION_MASK | positions[:count]
        for level in range(num_candidates.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        anchors[start : start + len(minima)] = (minima & POSITION_MASK).view(
            np.int64
        ) + start
    return hashes, anchors


def _repeats(
    pieces: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, start and stop of each run of windows seen in an earlier piece.

    Equal windows are adjacent in the suffix array. All but the earliest occurrence are duplicates.
    """
    data, offsets = flatten_text_bytes(pieces)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffixes = suffix_array(data)
    window_starts = suffixes[is_window_start[suffixes]]
    window_bytes = (
        sliding_window_view(data, length)[window_starts].view(f"V{length}").ravel()
    )
    group_bounds = find_run_boundaries(window_bytes)
    first_starts = np.repeat(
        np.minimum.reduceat(window_starts, group_bounds[:-1]), np.diff(group_bounds)
    )
    duplicate_starts = np.sort(window_starts[window_starts > first_starts])
    piece_idx = np.searchsorted(offsets, duplicate_starts, side="right") - 1
    run_bounds = find_run_boundaries(
        duplicate_starts - np.arange(len(duplicate_starts)), piece_idx
    )
    starts = (duplicate_starts - offsets[piece_idx])[run_bounds[:-1]]
    return piece_idx[run_bounds[:-1]], starts, starts + np.diff(run_bounds) + length - 1


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]
