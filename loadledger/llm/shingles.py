"""Hashed word shingle sets and exact Jaccard comparison within a single task."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loadledger.llm import ragged
from loadledger.llm.words import TokenizedTexts

_MAX_INCIDENCE_CELLS = 2**22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with offsets. ASCII letters are lowercased."""
    windows = TokenizedTexts.of(texts, lower=True).windows(width, short_texts=True)
    shingles = windows.hashes.view(np.int64)
    for start, end in pairwise(windows.offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[windows.offsets] = True
    return shingles[is_first[:-1]], ragged.lengths_to_offsets(
        ragged.segment_sums(is_first[:-1], windows.offsets)
    )


def find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of set indices from ``left`` and ``right`` with Jaccard similarity of at least ``threshold``."""
    intersection = _intersection_sizes(shingles, offsets, left, right)
    sizes = np.diff(offsets)
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(
        threshold.denominator * intersection >= threshold.numerator * union
    )
    return left[rows], right[columns]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component, given undirected edges ``(src, dst)``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        needs_merge = labels[src] != labels[dst]
        src = labels[src[needs_merge]]
        dst = labels[dst[needs_merge]]
    return labels


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices of shared shingles in bounded column blocks."""
    order = np.argsort(shingles)
    is_first = np.ones(len(order) + 1, bool)
    is_first[1:-1] = np.diff(shingles[order]) != 0
    is_shared = ~(is_first[:-1] & is_first[1:])
    set_ids = ragged.segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1
    num_sets = len(offsets) - 1
    num_columns = columns.max(initial=-1) + 1
    block_size = max(1, min(num_columns, _MAX_INCIDENCE_CELLS // num_sets))
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros((num_sets, block_size), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection
