"""Vectorized union-find that lets a task emit one edge per row instead of every link it finds."""

import numpy as np


class UnionFind:
    """Disjoint sets over the given ids. Methods take indices into ``ids``, which may contain duplicates."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._slot = np.unique(ids, return_inverse=True)
        self._parent = np.arange(len(self._ids))

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's root index, which is shared by all rows in the same set."""
        return self._parent[self._slot[rows]]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        while (is_disjoint := self.roots(left) != self.roots(right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            pair_roots = self.roots(left), self.roots(right)
            np.minimum.at(
                self._parent, np.maximum(*pair_roots), np.minimum(*pair_roots)
            )
            while not np.array_equal(
                grandparents := self._parent[self._parent], self._parent
            ):
                self._parent = grandparents

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root ids and their root ids. A set's root is its smallest id."""
        is_non_root = self._parent != np.arange(len(self._ids))
        return self._ids[is_non_root], self._ids[self._parent[is_non_root]]
