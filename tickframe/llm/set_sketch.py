"""SetSketch (Ertl, 2021): minima of exponentially distributed hash values, quantized to a geometric grid.

Register ``i`` of a set is the largest ``floor(1 - log_b(x))`` over its elements' ``i``-th hash values ``x``. The
sketch of a union is the element-wise maximum of the sketches, and the probability that two sets have the same
value in a register approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tickframe.llm.words import hash_pairs

# Grid base and exponential rate, chosen so that 16-bit registers cover cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

ELEMENTS_IN_CACHE = 1 << 16


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, register_count: int
) -> np.ndarray:
    """Return one row of registers for each set ``elements[offsets[i]:offsets[i + 1]]`` of 64-bit hashes.

    Elements are sketched in chunks that fit the CPU cache, and the results are merged. Empty sets get all zeros.
    """
    seeds = np.arange(1, register_count + 1, dtype=np.uint64)
    multipliers = hash_pairs(seeds, seeds).astype(np.uint32) | 1
    registers = np.zeros((len(offsets) - 1, register_count), REGISTER_DTYPE)
    for start in range(0, len(elements), ELEMENTS_IN_CACHE):
        chunk = (elements[start : start + ELEMENTS_IN_CACHE] >> np.uint64(32)).astype(
            np.uint32
        ) | 1
        chunk_offsets = np.clip(offsets - start, 0, len(chunk))
        set_ids = np.flatnonzero(np.diff(chunk_offsets))
        min_hashes = np.stack(
            [
                np.minimum.reduceat(chunk * multiplier, chunk_offsets[set_ids])
                for multiplier in multipliers
            ],
            axis=1,
        )
        exponential = -np.log1p(min_hashes / -(2.0**32)) / RATE
        levels = np.clip(
            np.floor(1 - np.log(exponential) / np.log(BASE)),
            0,
            np.iinfo(REGISTER_DTYPE).max,
        )
        registers[set_ids] = np.maximum(registers[set_ids], levels)
    return registers


def estimate_similarity(
    frac_above: np.ndarray,
    frac_below: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood estimate of the Jaccard similarity between two sketched sets.

    ``frac_above`` and ``frac_below`` are the fractions of one sketch's registers above and below the other's.
    With ``u`` and ``v`` the set sizes divided by their sum, a register is above with probability ``u - vJ`` and
    below with probability ``v - uJ``, to within 0.02% at this base. The likelihood of the above, below and equal
    counts then peaks at the smaller root of a quadratic. This estimate is more accurate than the fraction of equal
    registers when the set sizes differ.
    """
    u = sizes / (sizes + other_sizes)
    v = 1 - u
    u_term = u * u * (1 - frac_above)
    v_term = v * v * (1 - frac_below)
    return (
        u_term
        + v_term
        - np.sqrt((u_term - v_term) ** 2 + 4 * frac_above * frac_below * (u * v) ** 2)
    ) / (2 * u * v)
