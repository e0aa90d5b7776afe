"""Spanning forests of links found piece by piece, for jobs that only ask what hangs together."""

from __future__ import annotations

import numpy as np

#: Links kept before they are thinned out to a forest again.
WAITING = 1 << 20


class Forest:
    """Links between ``n`` numbered rows, thinned out so that the components stay the same at every threshold.

    At most ``n - 1`` links are left, however many are added: a link is dropped where others
    that reach the same threshold join its ends already.
    """

    def __init__(self, n: int, thresholds: list[int]):
        self.thresholds = np.array(sorted(set(thresholds)))
        self.labels = np.tile(np.arange(n), (len(self.thresholds), 1))
        self.links = [np.zeros((3, 0), np.int64)]
        self.waiting = 0

    def add(self, i: np.ndarray, j: np.ndarray, score: np.ndarray) -> None:
        """Takes in links by row numbers; every score reaches the lowest threshold."""
        level = np.searchsorted(self.thresholds, score, "right") - 1
        new = self.labels[level, i] != self.labels[level, j]
        self.links.append(np.stack([i[new], j[new], score[new]]).astype(np.int64))
        self.waiting += int(new.sum())
        if self.waiting > WAITING:
            self.thin()

    def thin(self) -> np.ndarray:
        """Leaves a spanning forest of the links, as rows ``i, j, score``, made from the highest threshold downwards."""
        links = np.concatenate(self.links, axis=1)
        level = np.searchsorted(self.thresholds, links[2], "right") - 1
        labels, kept = np.arange(self.labels.shape[1]), []
        for t in reversed(range(len(self.thresholds))):
            own = links[:, level == t]
            chosen, labels = join(labels, own[0], own[1])
            kept.append(own[:, chosen])
            self.labels[t] = labels
        self.links, self.waiting = [np.concatenate(kept, axis=1)], 0
        return self.links[0]


def join(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which links join components without a cycle (Borůvka's algorithm), and the labels afterwards.

    A label is the number of a row of its component.
    """
    chosen, left = [np.zeros(0, np.int64)], np.arange(len(i))
    while True:
        a, b = labels[i[left]], labels[j[left]]
        apart = a != b
        left, a, b = left[apart], a[apart], b[apart]
        if not len(left):
            return np.concatenate(chosen), labels
        # Each component takes its first link; of several values for one place the last one stays.
        first = np.full(len(labels), len(i))
        first[b[::-1]] = left[::-1]
        other = np.full(len(labels), len(i))
        other[a[::-1]] = left[::-1]
        first = np.minimum(first, other)
        own = np.flatnonzero(first < len(i))
        link = first[own]
        chosen.append(np.unique(link))
        parent = np.arange(len(labels))
        parent[own] = labels[i[link]] + labels[j[link]] - own
        mutual = own[(parent[parent[own]] == own) & (own < parent[own])]
        parent[mutual] = mutual
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
