"""SetSketch registers: small summaries of sets that tell how similar the sets are.

A register keeps, over all elements of a set, the smallest of one exponentially
distributed value per element, rounded to a power of a base close to one and cut
off to a byte.  The registers of a union are the larger ones of the two sets', and
the more two sets overlap the more registers agree.  With the sizes of both sets
known, the number of larger, smaller and equal registers gives the similarity of
greatest likelihood.
"""

from __future__ import annotations

import numpy as np

from procurelake.llm import arrays

BASE = 1.1      # ratio of neighbouring register values; a byte spans sets of up to ten million elements
RATE = 20.0     # of the exponential values, so that even one element gives a positive register
LARGEST = 255


def registers(elements: np.ndarray, bounds: np.ndarray, many: int) -> np.ndarray:
    """Registers of consecutive sets of 64-bit hashes, one row of bytes each; all
    zero for an empty set."""
    out = np.zeros((len(bounds) - 1, many), np.uint8)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    factors = arrays.mix(np.arange(1, many + 1, dtype=np.uint64)) | np.uint64(1)
    starts = bounds[:-1][filled]
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(elements * factor, starts)
        value = -np.log1p(-np.minimum((least + 0.5) / 2.0 ** 64, 1 - 1e-16)) / RATE
        out[filled, i] = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 1, LARGEST)
    return out


def likely_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, bound: float) -> np.ndarray:
    """Whether the Jaccard similarity of greatest likelihood is at least ``bound``,
    for pairs of register rows of sets with these sizes.

    The likelihood has a single peak, so it lies beyond the bound if the likelihood
    still rises there."""
    higher, lower = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    equal = a.shape[-1] - higher - lower
    share_a = size_a / (size_a + size_b)
    share_b = 1 - share_a

    def likelihood(j: float) -> np.ndarray:
        def higher_chance(part: np.ndarray) -> np.ndarray:
            return np.maximum(-np.log1p(-np.maximum(part, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

        up, down = higher_chance(share_a - share_b * j), higher_chance(share_b - share_a * j)
        return higher * np.log(up) + lower * np.log(down) + equal * np.log1p(-up - down)

    return likelihood(bound + 1e-4) >= likelihood(bound)
