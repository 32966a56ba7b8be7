"""Compact graph edges locally within a task before they are shuffled."""

import numpy as np


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. n_nodes - 1`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root id to the smallest id in its component, preserving connectivity."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = ids[
        label_components(len(ids), endpoints[: len(src)], endpoints[len(src) :])
    ]
    return ids[ids != roots], roots[ids != roots]
