"""Vectorised helpers for the NumPy work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LEAF = -1

# The multipliers of the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit ones, one to one."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Numeric Arrow columns as a matrix of doubles with one row per record. Null becomes NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


@dataclass(frozen=True)
class SplitTree:
    """Binary trees of axis-parallel splits, as one array entry per node.

    A point goes to ``left`` if its value on ``axis`` is at most ``threshold``, else to ``right``.
    A leaf has the axis ``LEAF``. Decision trees and k-d trees both have this form.
    """

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaves_of(self, points: np.ndarray, root: int = 0) -> np.ndarray:
        """The leaf that each point reaches from the root."""
        return self.leaves_below(points, self._below_the_top(points, root))

    def leaves_below(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The leaf that each point reaches from its own node."""
        reached = nodes.copy()
        moving = np.flatnonzero(self.axis.take(nodes) != LEAF)
        values = points.ravel(order="F")
        node = nodes.take(moving)
        while len(moving):
            cells = self.axis.take(node).astype(np.intp) * len(points) + moving
            left = self.left.take(node)
            right = self.right.take(node)
            node = (
                right
                + (left - right) * (values.take(cells) <= self.threshold.take(node))
            ).astype(np.intp)
            reached[moving] = node
            inner = np.flatnonzero(self.axis.take(node) != LEAF)
            moving = moving.take(inner)
            node = node.take(inner)
        return reached

    def cut_at(self, roots: np.ndarray, depth: int | None) -> SplitTree:
        """The same nodes, of which those at this depth below the roots have become leaves."""
        if depth is None:
            return self
        axis, level = self.axis.copy(), roots
        for _ in range(depth):
            inner = level[axis[level] != LEAF]
            level = np.concatenate([self.left[inner], self.right[inner]])
        axis[level] = LEAF
        return SplitTree(axis, self.threshold, self.left, self.right)

    def _below_the_top(self, points: np.ndarray, root: int) -> np.ndarray:
        """The node that each point reaches within the tree's first 255.

        While splits are few, testing all points against all of them, column by column, is several
        times faster than following each point's own path.
        """
        top, left_place = [root], {}
        for place, node in enumerate(top):
            if self.axis[node] != LEAF and len(top) < 255:
                left_place[place] = len(top)
                top += [self.left[node], self.right[node]]
        # From the bottom up: the place in ``top`` at which each point would end if it came through this node.
        ends = dict(enumerate(np.arange(len(top), dtype=np.uint8)))
        for place, left in reversed(left_place.items()):
            goes_left = points[:, self.axis[top[place]]] <= self.threshold[top[place]]
            via_left = ends.pop(left)
            via_right = ends.pop(left + 1)
            ends[place] = via_right ^ (
                (via_left ^ via_right) * goes_left.view(np.uint8)
            )
        return np.take(top, np.broadcast_to(ends[0], len(points)))
