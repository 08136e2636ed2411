"""Bit-sliced Hamming distance search that updates 64 distances per machine word operation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickertide.llm.batches import concat_ranges, slice_by_size

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8
_PROBE_BATCH_SIZE = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``l`` of ``[p, b]`` is bit ``p`` of fingerprint 64 * b + l."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    plane_bits = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(plane_bits, axis=1, bitorder="little").view(np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch in slice_by_size(n_blocks, _PROBE_BATCH_SIZE):
        query = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        block = starts[query] // LANES + concat_ranges(n_blocks[batch])
        offset = block * LANES
        lanes = _mask_lanes_from(starts[query] - offset) & ~_mask_lanes_from(
            ends[query] - offset
        )
        probe, lanes = _match_within_radius(
            planes, fingerprints[query], block, lanes, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lanes))
        yield query[probe][hit], offset[probe][hit] + lane


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the matching probe indices and lane masks.

    Counters are initialized so that they overflow exactly when a distance exceeds the radius.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[bit for bit in range(counter_bits) if initial_count >> bit & 1]] = (
        _ALL_LANES_MASK
    )
    probes = np.arange(len(queries))

    def get_mismatches(plane: int) -> np.ndarray:
        return planes[plane][blocks] ^ (-(queries >> plane & 1)).view(np.uint64)

    for plane in range(0, 64, 2):
        counters[0], carry = _carry_save_add(
            counters[0], get_mismatches(plane), get_mismatches(plane + 1)
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        active_lanes = active_lanes & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            keep = np.flatnonzero(active_lanes)
            probes, queries, blocks, active_lanes = (
                probes[keep],
                queries[keep],
                blocks[keep],
                active_lanes[keep],
            )
            counters = counters[:, keep]
    return probes, active_lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three one-bit numbers in every lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _mask_lanes_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES_MASK << lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)
