"""NumPy kernels that the track operators run on executors, over bounded batches of rows."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def thin_pieces(
    tolerance: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Simplify the polyline pieces in a partition. Points must be grouped by piece and sorted by time."""
    pending = None
    for batch in batches:
        points = pd.concat([pending, batch], ignore_index=True)
        last_piece_start = np.flatnonzero(points["time"] == points["piece"])[-1]
        complete = points[:last_piece_start]
        pending = points[last_piece_start:]
        yield complete[_douglas_peucker(complete, tolerance)]
    if pending is not None:
        yield pending[_douglas_peucker(pending, tolerance)]


def _douglas_peucker(points: pd.DataFrame, tolerance: float) -> np.ndarray:
    """Return a boolean mask of the points to keep. Each pass splits the unresolved segments of all pieces at once."""
    coords = points["x"].to_numpy() + 1j * points["y"].to_numpy()
    is_piece_start = (points["time"] == points["piece"]).to_numpy()
    keep_mask = is_piece_start | np.roll(is_piece_start, -1)
    anchors = np.flatnonzero(keep_mask)
    candidates = np.flatnonzero(~keep_mask)
    next_anchor_idx = np.searchsorted(anchors, candidates)
    left = anchors[next_anchor_idx - 1]
    right = anchors[next_anchor_idx]
    while candidates.size:
        chord = coords[right] - coords[left]
        offset = coords[candidates] - coords[left]
        squared_length = (chord * chord.conj()).real
        projection = np.clip(
            (offset * chord.conj()).real
            / np.where(squared_length > 0, squared_length, 1),
            0,
            1,
        )
        distance = np.abs(offset - projection * chord)

        is_segment_start = np.diff(left, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, segment_starts)[segment_ids]
        split_idx = np.minimum.reduceat(
            np.where(distance == max_distance, candidates, len(keep_mask)),
            segment_starts,
        )[segment_ids]
        keep_mask[split_idx[max_distance > tolerance]] = True

        is_unresolved = (max_distance > tolerance) & (candidates != split_idx)
        left = np.where(candidates > split_idx, split_idx, left)[is_unresolved]
        right = np.where(candidates < split_idx, split_idx, right)[is_unresolved]
        candidates = candidates[is_unresolved]
    return keep_mask
