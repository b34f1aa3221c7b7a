"""Shingle sets and their prefix signatures, computed within tasks.

The signatures follow the partitioned k-wise scheme (Wang, Xiao, Qin, Wang, Zhang and Ishikawa,
2016). A set's tokens are ordered from rare to frequent. Rare tokens are indexed individually, and
frequent ones only in combinations of two or three, which are far more selective. Since up to
k - 1 tokens of a class may be shared without sharing a combination, the prefix is extended by
that many. Each class is hash-partitioned to limit the number of combinations.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cupel.llm.batches import (
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)

# A ranked token stores a hash in this many low bits, and log2 of its frequency in the high bits.
HASH_BITS = 58

# Minimum ranked token values for indexing in pairs (in 32 or more sets) and in triples (1,024).
PAIRS_FROM = 5 << HASH_BITS
TRIPLES_FROM = 10 << HASH_BITS

BITMAP_WORDS = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    ASCII letters are lower-cased. A text of fewer than ``width`` words is a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
    )
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad short texts so that no shingle spans two texts.
    starts = lengths_to_offsets(np.maximum(counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    window_hashes = hash_columns(
        padded[shift : starts[-1] + shift] for shift in range(width)
    )
    shingles = window_hashes[concat_ranges(starts[:-1], sizes)].view(np.int64)

    offsets = lengths_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    run_bounds = find_run_boundaries(shingles, np.repeat(np.arange(len(sizes)), sizes))
    return shingles[run_bounds[:-1]], np.searchsorted(run_bounds, offsets)


def parity_bitmaps(sets: pa.Array) -> np.ndarray:
    """Return a bitmap of ``BITMAP_WORDS`` words per set, in which each token flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    """
    n_bits = 64 * BITMAP_WORDS
    bit_indices = (
        sets.value_parent_indices().to_numpy() * n_bits
        + sets.flatten().to_numpy() % n_bits
    )
    return np.packbits(np.bincount(bit_indices, minlength=len(sets) * n_bits) % 2).view(
        np.int64
    )


def prefix_signatures(
    shared_tokens: Sequence[int], size: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a set's signatures. Any two sets that meet ``threshold`` share at least one.

    Each is paired with an upper bound on the overlap with a set that shares no earlier signature.

    Args:
        shared_tokens: The set's ranked tokens in ascending order, excluding those unique to it.
        size: The total number of tokens in the set.
    """
    min_overlap = math.ceil(threshold * size)
    max_overlap = len(shared_tokens)
    for token in shared_tokens:
        if max_overlap < min_overlap or token >= PAIRS_FROM:
            break
        yield token, max_overlap
        max_overlap -= 1
    if max_overlap >= min_overlap:
        frequent_tokens = shared_tokens[len(shared_tokens) - max_overlap :]
        # A pair matches at the split level of its smaller set, so emit every level that can apply.
        min_level, max_level = (
            _choose_split_level(n, threshold) for n in (min_overlap, size)
        )
        for split_level in range(min_level, max_level + 1):
            yield from _combinations(frequent_tokens, min_overlap, split_level)


def _choose_split_level(size: int, threshold: Fraction) -> int:
    """Return the highest split level at which a set of this size can still complete its prefix.

    Level n has 2**(n - 1) partitions per class. Each extends the prefix by up to three tokens
    across the two classes. At level 0 a set is too small for any combinations.
    """
    return ((math.ceil(threshold * size) - 1) // 3).bit_length()


def _combinations(
    tokens: Sequence[int], min_overlap: int, split_level: int
) -> Iterator[tuple[int, int]]:
    max_overlap = len(tokens)
    partitions = defaultdict(list)
    for token in tokens:
        n_others = 0 if not split_level else 1 if token < TRIPLES_FROM else 2
        seen_tokens = partitions[n_others, token % (1 << max(split_level - 1, 0))]
        for combination in combinations(seen_tokens, n_others):
            yield hash((split_level, token, *combination)), max_overlap
        max_overlap -= len(seen_tokens) >= n_others
        if max_overlap < min_overlap:
            return
        seen_tokens.append(token)
