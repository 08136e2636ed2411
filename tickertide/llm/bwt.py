"""Burrows-Wheeler transforms (BWTs) of small shards, merged by interleave refinement.

The merge follows Holt and McMillan (2014) and, for the longest common prefix (LCP) values, Egidi
and Manzini (2017). It reads only the transforms, never the texts. Those papers advance one symbol
per pass. Here each pass follows the inverse LF mapping to the depth already sorted, which doubles
the depth (prefix doubling): 400 bytes take nine passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tickertide.llm.batches import is_run_start

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of 9-bit symbols terminated by a unique zero sentinel."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY)).astype(np.int64)
    keys = padded[:size].copy()
    for offset in range(1, _SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    tied_suffixes = slots = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(slots):
        order = np.argsort(keys)
        suffix_array[slots] = tied_suffixes = tied_suffixes[order]
        is_block_start = is_run_start(keys[order])
        rank[tied_suffixes] = np.maximum.accumulate(slots * is_block_start)
        tied_idx = _find_tied_positions(is_block_start)
        tied_suffixes = tied_suffixes[tied_idx]
        slots = slots[tied_idx]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + depth]
        depth *= 2
    return symbols[suffix_array - 1], suffix_array


def merge(
    transforms: Sequence[np.ndarray], max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, ordered by their first ``max_depth`` symbols.

    Rows are numbered consecutively across transforms. Returns the row at each merged position and
    a lower bound on its LCP with the previous row: the greatest pass depth at which they matched.
    The bound is more than half the LCP, and equals ``max_depth`` exactly when they share at least
    that many symbols.

    A block is a range of rows with equal prefixes at the current depth. Single-row blocks are
    final and are skipped in later passes. Rows of one transform keep their relative order, so a
    pass only merges sorted runs.
    """
    offsets = np.cumsum([0, *map(len, transforms)])
    next_row = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    size = len(next_row)
    interleave = np.empty(size, np.int64)
    block_ids = np.empty(size, np.int32)
    lcp_bounds = np.zeros(size, np.int32)
    # Maps each unresolved row to the row that begins with the last symbol compared so far.
    frontier = np.empty(size, np.int32)

    rows = slots = cursors = np.arange(size)
    keys = np.concatenate(transforms)[next_row]
    depths = _get_doubling_depths(max_depth)
    for depth, next_depth in zip(depths, [*depths[1:], None]):
        order = np.argsort(keys, kind="stable")
        interleave[slots] = rows = rows[order]
        is_block_start = is_run_start(keys[order])
        lcp_bounds[slots[~is_block_start]] = depth
        if next_depth is None:
            break
        block_ids[rows] = row_blocks = np.maximum.accumulate(slots * is_block_start)
        tied_idx = _find_tied_positions(is_block_start)
        rows = rows[tied_idx]
        slots = slots[tied_idx]
        cursors = cursors[order[tied_idx]]
        frontier[rows] = cursors
        second_half_rows = next_row[cursors] if next_depth == 2 * depth else cursors
        keys = row_blocks[tied_idx] * size + block_ids[second_half_rows]
        cursors = frontier[second_half_rows]
    return interleave, lcp_bounds


def _get_doubling_depths(max_depth: int) -> list[int]:
    """Return depths from 1 to ``max_depth``, where ``d`` is followed by ``2d`` or ``2d - 1``."""
    return (
        [1]
        if max_depth == 1
        else [*_get_doubling_depths((max_depth + 1) // 2), max_depth]
    )


def _find_tied_positions(is_block_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to blocks of two or more rows."""
    return np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
