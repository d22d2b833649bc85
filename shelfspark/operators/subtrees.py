"""The lower part of regression trees: grown from the rows of one region each, and applied to batches of rows.

The values of a region are put into bins once. Then all nodes of a level are split at the same time, by the sums of their bins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class Subtree:
    """Nodes from the root on: the feature and cut of each split, its left child (the right one follows) and the mean target.

    Rows with at most the cut go left. Leaves have the feature -1. ``gains`` has, for each feature, by how much its splits lower
    the sum of squared errors.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gains: np.ndarray


def _binned(values: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each value, and the cut above each bin: between its greatest value and the next greater one."""
    ordered = np.sort(values)
    last = np.flatnonzero(np.append(ordered[1:] > ordered[:-1], True))
    if len(last) > bins:
        # Bins of about equal numbers of rows; a frequent value has one to itself.
        last = last[np.unique(np.searchsorted(last, np.linspace(0, len(ordered) - 1, bins + 1)[1:].astype("int64")))]
    low, high = (ordered[at].astype("float64") for at in (last, np.minimum(last + 1, len(ordered) - 1)))
    middle = low + (high - low) / 2
    return np.searchsorted(ordered[last], values), np.where(middle < high, middle, low)


def grow(x: np.ndarray, y: np.ndarray, depth: int, considered: int, rng: np.random.Generator, bins: int = 64) -> Subtree:
    """Grow a tree of at most ``depth`` levels of splits; each split considers so many random features."""
    features = x.shape[1]
    codes, cuts = zip(*(_binned(x[:, f], bins) for f in range(features)))
    codes = np.array(codes)
    levels, gains, total = [], np.zeros(features), 1
    least, greatest = y.min(), y.max()
    node, count, value = np.zeros(len(y), "int64"), 1, np.array([y.mean()])
    for level in range(depth + 1):
        feature, cut, left = np.full(count, -1), np.zeros(count), np.zeros(count, "int64")
        # Rounding must not take a mean out of the range of the targets.
        value = value.clip(least, greatest)
        levels.append([feature, cut, left, value])
        if level == depth:
            break
        # Targets as differences from the mean of their node: then the sum to the left of a cut gives its gain.
        off = y - value[node]
        off[np.abs(off) <= 1e-12 * np.abs(y)] = 0.0
        sizes = np.bincount(node, minlength=count)[:, None]
        allowed = rng.random((count, features)).argsort(axis=1).argsort(axis=1) < considered
        best, last = 1e-12 * np.bincount(node, off * off, minlength=count), np.zeros(count, "int64")
        for f in np.flatnonzero([len(c) > 1 for c in cuts]):
            width = len(cuts[f])
            cell = node * width + codes[f]
            before = np.bincount(cell, minlength=count * width).reshape(count, width)[:, :-1].cumsum(axis=1)
            sums = np.bincount(cell, off, minlength=count * width).reshape(count, width)[:, :-1].cumsum(axis=1)
            gain = sums * sums * sizes / np.maximum(before * (sizes - before), 1)
            gain[(before == 0) | (before == sizes)] = 0.0
            at = gain.argmax(axis=1)
            most = gain[np.arange(count), at]
            better = allowed[:, f] & (most > best)
            best[better], last[better], feature[better], cut[better] = most[better], at[better], f, cuts[f][at[better]]
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        gains += np.bincount(feature[split], best[split], minlength=features)
        left[split] = total + 2 * np.arange(len(split))
        inner = feature[node] >= 0
        codes, y, node = codes[:, inner], y[inner], node[inner]
        node = left[node] - total + (codes[feature[node], np.arange(len(node))] > last[node])
        count = 2 * len(split)
        value = np.bincount(node, y, minlength=count) / np.bincount(node, minlength=count)
        total += count
    return Subtree(*map(np.concatenate, zip(*levels)), gains)


class Subtrees:
    """The subtrees of several trees, one for every region of each, to look up many rows at once."""

    def __init__(self, table: pa.Table):
        nodes = {c: table[c].combine_chunks() for c in ("feature", "cut", "left", "value")}
        sizes = nodes["value"].value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        self.feature, self.cut, left, self.value = (column.flatten().to_numpy() for column in nodes.values())
        self.left = left + np.repeat(starts, sizes)
        tree, region = table["tree"].to_numpy(), table["region"].to_numpy()
        self.roots = np.zeros((tree.max() + 1, region.max() + 1), "int64")
        self.roots[tree, region] = starts

    def sums(self, x: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """For each row, the sum of what all trees predict; ``regions`` has a column for every tree."""
        at = self.roots[np.arange(regions.shape[1]), regions]
        row = np.arange(len(x))[:, None]
        while (inner := self.feature[at] >= 0).any():
            right = x[row, self.feature[at]] > self.cut[at]
            at = np.where(inner, self.left[at] + right, at)
        return self.value[at].sum(axis=1)
