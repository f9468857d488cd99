"""Assign each fixed-length text window a content-defined anchor that depends only on the window's bytes.

The anchor is the substring starting at the window's minimizer, the position with the lowest hash (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor regardless of position, and
adjacent windows usually share one, so a text reduces to a small number of runs of consecutive windows.
"""

from typing import NamedTuple

import numpy as np

from stridelake.llm.batches import GOLDEN_RATIO_64, chain_hash, is_run_start

# Number of windows scanned per chunk, sized to fit in the CPU cache.
_WINDOWS_PER_SCAN = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorRuns(NamedTuple):
    """Runs of windows: the text's row index, the window start offsets `[first, stop)` within it, and the anchor hash."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> AnchorRuns:
    """Group the `length`-byte windows of a ragged array of texts into runs of fewer than `2 * length` windows.

    If two windows are identical, at least two runs share their anchor. When `anchor_length` equals `length`,
    each window forms its own run.
    """
    n_windows = len(data) - length + 1
    if n_windows < 1:
        return AnchorRuns(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    words = sliding_uint64(data)
    boundaries, positions = _find_minimizers(
        words, n_windows, length - anchor_length + 1, min(anchor_length, 8)
    )

    first = np.sort(np.concatenate([boundaries, offsets[offsets < n_windows]]))
    first = first[is_run_start(first)]
    row = np.searchsorted(offsets, first, "right") - 1
    stop = np.minimum(np.append(first[1:], n_windows), offsets[row + 1] - length + 1)
    row, first, stop = (values[first < stop] for values in (row, first, stop))

    positions = positions[np.searchsorted(boundaries, first, "right") - 1]
    hashes = np.full(len(positions), GOLDEN_RATIO_64)
    for n_hashed in range(0, anchor_length, 8):
        hashes = chain_hash(
            hashes,
            words[positions + n_hashed]
            << np.uint64(8 * max(n_hashed + 8 - anchor_length, 0)),
        )
    runs = AnchorRuns(row, first - offsets[row], stop - offsets[row], hashes)
    return _merge_periodic_runs(runs, length) if anchor_length < length else runs


def _find_minimizers(
    words: np.ndarray, n_windows: int, n_candidates: int, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows where the minimizer (leftmost minimum of `n_candidates` hashes) changes, and its positions."""
    boundaries, positions = [], []
    for start in range(0, n_windows, _WINDOWS_PER_SCAN):
        chunk = words[
            start : min(start + _WINDOWS_PER_SCAN, n_windows) + n_candidates - 1
        ] << np.uint64(64 - 8 * n_bytes)
        minima = chunk * GOLDEN_RATIO_64 & ~_POSITION_MASK | np.arange(
            len(chunk), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        change_indices = np.flatnonzero(is_run_start(minima))
        boundaries.append(start + change_indices)
        positions.append(
            start + (minima[change_indices] & _POSITION_MASK).astype(np.int64)
        )
    boundaries = np.concatenate(boundaries)
    positions = np.concatenate(positions)
    return boundaries[is_run_start(positions)], positions[is_run_start(positions)]


def _merge_periodic_runs(runs: AnchorRuns, length: int) -> AnchorRuns:
    """Merge consecutive runs with the same anchor (one per period in periodic text), keeping the first separate."""
    is_start = is_run_start(runs.anchor) | is_run_start(runs.row)
    is_start = is_start | np.roll(is_start, 1) | is_run_start(runs.first // length)
    return AnchorRuns(
        runs.row[is_start],
        runs.first[is_start],
        runs.stop[np.roll(is_start, -1)],
        runs.anchor[is_start],
    )
