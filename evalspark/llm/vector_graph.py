"""Components of links between vectors that one task holds."""

from __future__ import annotations

import numpy as np


def smallest_reachable(links: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` vertices the smallest one its component holds."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, links[:, 0], label[links[:, 1]])
        np.minimum.at(new, links[:, 1], label[links[:, 0]])
        new = new[new]
        if (new == label).all():
            return label
        label = new
