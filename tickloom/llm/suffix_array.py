"""Non-recursive suffix sorting by Lyndon grouping (Baier, "Linear-time suffix sorting", CPM 2016).

A suffix's Lyndon prefix ends where the next smaller suffix starts. The first phase sorts suffixes into groups of
equal Lyndon prefix; the second sorts within each group. Both are sequential within one text, so the work is
vectorized across many short texts: each NumPy call performs the same step on all of them.
"""

import numpy as np

from tickloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    segments_from_boundaries,
)


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of concatenated byte strings, in the same layout and as indices into ``data``."""
    bounds = lengths_to_offsets(lengths + 1)
    text_indices = np.arange(len(lengths)).repeat(lengths + 1)
    # Give each text a disjoint alphabet, and terminate it with a sentinel that is that alphabet's smallest symbol.
    symbols = (
        np.insert(data.astype(np.int64) + 1, lengths.cumsum(), 0) + 257 * text_indices
    )
    group_ids, next_smaller = _build_lyndon_groups(symbols, bounds)
    return np.delete(
        _order_groups(group_ids, next_smaller, bounds) - text_indices, bounds[:-1]
    )


class _SuffixGroups:
    """Suffixes partitioned into groups in ascending order. A group's id is its first slot in ``order``."""

    def __init__(self, symbols: np.ndarray):
        self.order = symbols.argsort()
        self.slot, self.group, self.size = (np.zeros_like(self.order) for _ in range(3))
        self._place(self.order, np.arange(len(symbols)), symbols[self.order])

    def _place(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        starts, sizes = find_runs(keys)
        self.order[slots] = suffixes
        self.slot[suffixes] = slots
        self.group[suffixes] = slots[starts].repeat(sizes)
        self.size[slots[starts]] = sizes

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes into new groups, one per rank, immediately after the remainder of their old groups."""
        old_groups = self.group[suffixes]
        keys = old_groups * len(self.order) + ranks
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        old_groups = old_groups[sort_order]
        starts, n_moved = find_runs(old_groups)
        old_groups = old_groups[starts]
        n_remaining = self.size[old_groups] - n_moved
        self.size[old_groups] = n_remaining

        source_slots = self.slot[suffixes]
        target_slots = concat_ranges(old_groups + n_remaining, n_moved)
        self.order[source_slots] = -1
        displaced = self.order[target_slots]
        displaced = displaced[displaced >= 0]
        free_slots = source_slots[
            source_slots < (old_groups + n_remaining).repeat(n_moved)
        ]
        self.order[free_slots] = displaced
        self.slot[displaced] = free_slots
        self._place(suffixes, target_slots, keys[sort_order])


def _build_lyndon_groups(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's Lyndon group id and its next smaller suffix.

    Suffixes start out grouped by first symbol, and groups are processed in descending order. Unprocessed suffixes
    form a linked list, so finding a processed suffix's previous smaller suffix is a pointer lookup. That suffix
    extends its prefix with the group's prefix, once per member that points to it, and so moves to a higher group.
    """
    groups = _SuffixGroups(symbols)
    prev_suffix = np.roll(np.arange(len(symbols)), 1)
    next_suffix = np.arange(1, len(symbols) + 1)
    lower_bounds = bounds[:-1] + 1
    upper_bounds = bounds[1:]
    while (is_active := lower_bounds < upper_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = upper_bounds[is_active]
        group_starts = groups.group[groups.order[upper_bounds - 1]]
        members = groups.order[concat_ranges(group_starts, upper_bounds - group_starts)]
        members.sort()
        predecessors = prev_suffix[members]
        run_starts, run_lengths = segments_from_boundaries(
            predecessors[1:] != members[:-1]
        )
        prev_smaller = predecessors[run_starts]
        successors = next_suffix[members[run_starts + run_lengths - 1]]
        next_suffix[prev_smaller] = successors
        prev_suffix[successors] = prev_smaller
        groups.promote(prev_smaller, run_lengths)
        upper_bounds = group_starts
    next_suffix[bounds[1:] - 1] = len(symbols)
    return groups.group, next_suffix


def _order_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Order the suffixes within each group by induced sorting.

    For each suffix in ascending order, those whose Lyndon prefix ends at it take the next free slot of their group.
    """
    dependents = next_smaller.argsort()
    n_dependents = np.bincount(next_smaller, minlength=len(group_ids))
    dependent_offsets = lengths_to_offsets(n_dependents)
    order = np.empty_like(group_ids)
    next_free_slot = np.arange(len(group_ids))
    slot, last_slot = bounds[:-1], bounds[1:] - 1
    order[slot] = last_slot
    while (is_active := slot < last_slot).any():
        slot = slot[is_active]
        last_slot = last_slot[is_active]
        suffixes = order[slot]
        induced_suffixes = dependents[
            concat_ranges(dependent_offsets[suffixes], n_dependents[suffixes])
        ]
        target_groups = group_ids[induced_suffixes]
        target_slots = next_free_slot[target_groups]
        order[target_slots] = induced_suffixes
        next_free_slot[target_groups] = target_slots + 1
        slot = slot + 1
    return order
