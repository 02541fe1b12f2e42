"""Components among the rows that one task holds."""

from __future__ import annotations

import numpy as np


def least_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the links ``a[i] - b[i]`` lead to."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while not np.array_equal(label, label[label]):
        label = label[label]
    return label
