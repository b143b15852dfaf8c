"""Isolation forest (Liu, Ting and Zhou, 2008): outliers are rows that take few random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_depth(n_samples: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_samples`` samples."""
    return 2 * sum(1 / n for n in range(2, n_samples + 1))


@dataclass(frozen=True)
class IsolationTree:
    """Array-backed tree where node ``n`` has children ``2n`` and ``2n + 1``. Only leaves have a ``path_length``.

    As in the authors' SCiForest (2010), each split also stores its feature's training range as ``reach``.
    A sample farther than that from the split value is out of range and is isolated at that node.
    """

    feature: np.ndarray
    split: np.ndarray
    reach: np.ndarray
    path_length: np.ndarray

    @classmethod
    def grow(
        cls, samples: np.ndarray, feature_ranges: np.ndarray, rng: np.random.Generator
    ) -> IsolationTree:
        max_depth = math.ceil(math.log2(len(samples)))
        tree = cls(
            np.zeros(2 << max_depth, np.int64), *np.full((3, 2 << max_depth), np.nan)
        )
        stack = [(1, 0, samples)]
        while stack:
            node, depth, samples = stack.pop()
            splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(splittable_features):
                tree.path_length[node] = depth + expected_depth(len(samples))
                continue
            feature = rng.choice(splittable_features)
            split = rng.uniform(samples[:, feature].min(), samples[:, feature].max())
            tree.feature[node], tree.split[node], tree.reach[node] = (
                feature,
                split,
                feature_ranges[feature],
            )
            right_mask = samples[:, feature] > split
            stack += [
                (2 * node, depth + 1, samples[~right_mask]),
                (2 * node + 1, depth + 1, samples[right_mask]),
            ]
        return tree

    def path_lengths(self, samples: np.ndarray) -> np.ndarray:
        lengths, depth = np.zeros(len(samples)), 0
        sample_idx = np.arange(len(samples))
        node = np.ones(len(samples), np.int64)
        while len(sample_idx):
            depth += 1
            distance = samples[sample_idx, self.feature[node]] - self.split[node]
            lengths[sample_idx] = np.where(
                np.abs(distance) > self.reach[node], depth, self.path_length[node]
            )
            is_active = np.isnan(lengths[sample_idx])
            sample_idx = sample_idx[is_active]
            node = (2 * node + (distance > 0))[is_active]
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    trees: tuple[IsolationTree, ...]
    rows_per_tree: int

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on its own random subsample. Fewer than two samples produce an empty forest."""
        rng = np.random.default_rng(seed)
        size = min(rows_per_tree, len(samples))
        if size < 2:
            return cls((), size)
        feature_ranges = np.ptp(samples, axis=0)
        subsamples = (rng.choice(samples, size, replace=False) for _ in range(trees))
        return cls(
            tuple(
                IsolationTree.grow(subsample, feature_ranges, rng)
                for subsample in subsamples
            ),
            size,
        )

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. The score is 0.5 for an average path length or an empty forest."""
        if not self.trees:
            return np.full(len(samples), 0.5)
        mean_length = sum(tree.path_lengths(samples) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / expected_depth(self.rows_per_tree))
