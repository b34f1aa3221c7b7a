"""Linear-time, non-recursive suffix array construction (GSACA; Baier, 2016).

The first phase sorts suffixes into groups by their longest Lyndon prefix. The second builds the
suffix array from the groups. A group is identified by its start index in that array.
"""

from itertools import chain, pairwise

import numpy as np

from cupel.llm.batches import find_run_boundaries


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of ``text``, in lexicographic suffix order."""
    return np.array(_sort_lyndon_groups(*_lyndon_groups(text)), np.int64)


def _lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's final group and its previous smaller suffix (-1 if there is none).

    Suffixes are first grouped by leading symbol, and groups are processed in descending order.
    Each member extends the prefix of the nearest preceding suffix in a lower group. That suffix
    moves to a new group split from the end of its old one; more extensions give a higher group.
    """
    size = len(text)
    by_symbol = np.argsort(text, kind="stable")
    bounds = find_run_boundaries(text[by_symbol])
    # The last entry (also index -1) is a sentinel that ends every search for a smaller suffix.
    initial = np.full(size + 1, -1)
    initial[by_symbol] = np.repeat(bounds[:-1], np.diff(bounds))
    group = initial.tolist()
    prev_smaller = [-1] * size
    ends = [0] * size
    members = [()] * size
    for start, end in pairwise(bounds.tolist()):
        members[start], ends[start] = by_symbol[start:end].tolist(), end

    for current in reversed(range(size)):
        if not members[current]:
            continue
        extension_counts = {}
        for suffix in members[current]:
            if group[suffix] == current:
                smaller = suffix - 1
                while group[smaller] >= current:
                    smaller = prev_smaller[smaller]
                if smaller >= 0:
                    prev_smaller[suffix] = smaller
                    extension_counts[smaller] = extension_counts.get(smaller, 0) + 1
        members[current] = ()

        splits = {}
        for suffix, count in extension_counts.items():
            splits.setdefault(count * size + group[suffix], []).append(suffix)
        for split_key in sorted(splits, reverse=True) if len(splits) > 1 else splits:
            moved = splits[split_key]
            old_group = split_key % size
            end = ends[old_group]
            new_group = ends[old_group] = end - len(moved)
            members[new_group], ends[new_group] = moved, end
            for suffix in moved:
                group[suffix] = new_group
    return group, prev_smaller


def _sort_lyndon_groups(group: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort the members of each group by the suffix that follows their Lyndon prefix.

    Suffixes are scanned in ascending order, from the empty one. Those whose prefix ends just
    before the current suffix take the next free slots in their groups, always ahead of the scan.
    """
    size = len(prev_smaller)
    order, next_slot = [0] * size, list(range(size))
    for current_suffix in chain([size], order):
        suffix = current_suffix - 1
        while (group_id := group[suffix]) >= 0:
            order[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group[suffix] = -1
            suffix = prev_smaller[suffix]
    return order
