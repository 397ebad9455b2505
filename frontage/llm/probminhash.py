"""ProbMinHash signatures for the probability Jaccard similarity (Ertl, 2020; Moulton and Jiang, 2018).

Each shingle seeds a Poisson process whose rate is the shingle's weight, and each arrival is assigned to a random
register. A register stores the shingle with the earliest arrival. The probability that two texts match in a register
equals their similarity. A process stops once its arrival time exceeds that of every register, so a long text costs
little more than one random draw per shingle.
"""

import numpy as np

from frontage.llm.ragged import Ragged, bounds_of, run_starts
from frontage.llm.words import GOLDEN_RATIO_64, mix64

# A register is one integer: the bits of the arrival time, with the low byte replaced by the shingle's low byte.
LOW_BYTE_MASK = np.uint64(0xFF)
INFINITY_BITS = np.array(np.inf).view(np.uint64)
# Compute signatures in batches, because even a short text needs about num_registers * log(num_registers) draws.
TEXT_BATCH_SIZE = 128


def count_shingles(shingles: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's sorted distinct shingles and their counts within that text."""
    sorted_shingles = Ragged(shingles.values.copy(), shingles.bounds)
    for row in sorted_shingles:
        row.sort()
    is_run_start = np.append(run_starts(sorted_shingles.values), True)
    is_run_start[sorted_shingles.bounds] = True
    starts = np.flatnonzero(is_run_start)
    return Ragged(
        sorted_shingles.values[starts[:-1]],
        np.searchsorted(starts, sorted_shingles.bounds),
    ), np.diff(starts)


def minhash_signatures(shingles: Ragged, num_registers: int) -> np.ndarray:
    """Compute each text's signature, one byte per register. A text with no shingles gets all zeros."""
    batches = np.array_split(
        np.arange(len(shingles)), 1 + len(shingles) // TEXT_BATCH_SIZE
    )
    return np.concatenate(
        [
            _compute_registers(*count_shingles(shingles.take(rows)), num_registers)
            for rows in batches
        ]
    )


def _compute_registers(
    shingles: Ragged, weights: np.ndarray, num_registers: int
) -> np.ndarray:
    registers = np.full((len(shingles), num_registers), INFINITY_BITS)
    seeds = shingles.values
    text_indices = shingles.rows()
    inv_weights = 1 / weights
    last_arrivals = np.zeros(len(weights))
    num_draws = 0
    while len(seeds):
        steps = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 4, dtype=np.uint64
        )
        draws = mix64(seeds + steps[:, None] * GOLDEN_RATIO_64)
        register_draws = draws.view("<u4")[:, 0::2]
        time_draws = draws.view("<u4")[:, 1::2]
        arrivals = last_arrivals - np.log((time_draws + 0.5) / 2**32).cumsum(axis=0)
        candidates = (arrivals * inv_weights).view(
            np.uint64
        ) & ~LOW_BYTE_MASK | seeds & LOW_BYTE_MASK
        flat_indices = text_indices * num_registers + (
            register_draws.astype(np.int64) * num_registers >> 32
        )
        np.minimum.at(registers.ravel(), flat_indices.ravel(), candidates.ravel())

        active = np.flatnonzero(candidates[-1] < registers.max(axis=1)[text_indices])
        seeds = seeds[active]
        text_indices = text_indices[active]
        inv_weights = inv_weights[active]
        last_arrivals = arrivals[-1, active]
        num_draws += len(steps)
    return registers.astype(np.uint8)


def probability_jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two shingle multisets.

    This is the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i). With no repeated shingles, it equals the
    standard Jaccard similarity.
    """
    (x_shingles, x), (y_shingles, y) = np.unique(first, return_counts=True), np.unique(
        second, return_counts=True
    )
    _, x_indices, y_indices = np.intersect1d(
        x_shingles, y_shingles, assume_unique=True, return_indices=True
    )
    # After sorting by x / y, the maximum is y_j / y_i for j <= i and x_j / x_i for j > i.
    order = np.argsort(x[x_indices] / y[y_indices])
    x, y = x[x_indices[order]], y[y_indices[order]]
    x_suffix_sums = len(first) - bounds_of(x)[1:]
    y_prefix_sums = len(second) - y.sum() + bounds_of(y)[1:]
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def similarity_upper_bounds(
    left: Ragged, right: Ragged, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the similarity of each pair ``left[i]``, ``right[j]``.

    If the shared shingles make up fractions p and q of the two multisets' weights, the bound is pq / (p + q - pq).
    It is exact when there are no repeated shingles.
    """
    vocabulary, shingle_ids = np.unique(
        np.append(left.values, right.values), return_inverse=True
    )
    left_ids = Ragged(shingle_ids[: len(left.values)], left.bounds)
    right_ids, right_weights = count_shingles(
        Ragged(shingle_ids[len(left.values) :], right.bounds)
    )
    p, q = np.zeros(len(i)), np.zeros(len(i))
    for row in np.unique(i):
        pairs = np.flatnonzero(i == row)
        left_weights = np.bincount(left_ids[row], minlength=len(vocabulary)).take(
            right_ids.values
        )
        p[pairs] = right_ids.sums(left_weights)[j[pairs]] / len(left[row])
        q[pairs] = (
            right_ids.sums(right_weights * (left_weights > 0))[j[pairs]]
            / right.lengths[j[pairs]]
        )
    return np.divide(p * q, p + q - p * q, out=np.zeros(len(i)), where=p > 0)
