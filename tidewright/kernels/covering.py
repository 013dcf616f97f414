"""Cover many bounding boxes with a few, so that a scan predicate is both short and selective.

Each box is a row of south, north, west and east bounds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# A group is split only if doing so removes at least this fraction of its area.
MIN_AREA_SAVING = 0.1

# Coordinates are clipped to this many degrees either side of zero to keep areas finite.
_MAX_EXTENT_DEGREES = 720.0
_EXTENT_SIGNS = np.array([-1.0, 1.0, -1.0, 1.0])


class _BoxGroup(NamedTuple):
    """Boxes as signed extents (``reaches``), ordered so that splitting at index ``cut`` saves ``saving`` in area."""

    saving: float
    cut: int
    reaches: np.ndarray


def compute_covering_boxes(boxes: np.ndarray, max_boxes: int) -> np.ndarray:
    """Return up to ``max_boxes`` boxes such that each input box lies within one, splitting greedily by area saved."""
    groups = [_find_best_split(boxes * _EXTENT_SIGNS)] if len(boxes) else []
    while 0 < len(groups) < max_boxes and groups[-1].saving > 0:
        _, split_index, extents = groups.pop()
        groups += _find_best_split(extents[:split_index]), _find_best_split(
            extents[split_index:]
        )
        groups.sort(key=lambda group: group.saving)
    return (
        np.array([group.reaches.max(axis=0) for group in groups]).reshape(-1, 4)
        * _EXTENT_SIGNS
    )


def _find_best_split(extents: np.ndarray) -> _BoxGroup:
    best = _BoxGroup(0.0, 0, extents)
    clipped = extents.clip(-_MAX_EXTENT_DEGREES, _MAX_EXTENT_DEGREES)
    if len(extents) == 1:
        return best
    for centres in (clipped[:, 1] - clipped[:, 0], clipped[:, 3] - clipped[:, 2]):
        order = np.argsort(centres, kind="stable")
        prefix_areas = _cumulative_bbox_areas(clipped[order])
        suffix_areas = _cumulative_bbox_areas(clipped[order[::-1]])[::-1]
        savings = prefix_areas[-1] - prefix_areas[:-1] - suffix_areas[1:]
        if savings.max() > max(best.saving, MIN_AREA_SAVING * prefix_areas[-1]):
            best = _BoxGroup(savings.max(), savings.argmax() + 1, extents[order])
    return best


def _cumulative_bbox_areas(extents: np.ndarray) -> np.ndarray:
    """Return the bounding box area of each prefix of the boxes."""
    south, north, west, east = np.maximum.accumulate(extents).T
    return (north + south).clip(0) * (east + west).clip(0)
