"""Improved consistent weighted sampling (Ioffe, 2010) and the weighted Jaccard similarity."""

import numpy as np

from starloom.llm.arrays import GOLDEN_GAMMA, lookup_sorted, mix64

SHINGLES_PER_BATCH = 256
UNIFORM_BITS = 21


def compute_signature(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of `num_samples` hashes.

    Two signatures match at each position with probability equal to the weighted Jaccard similarity.

    For each sample, a shingle's hash seeds two Gamma(2, 1) variates r and c and a uniform variate
    beta. Its weight w is quantised to the step t = floor(ln(w) / r + beta), and the sample is the
    (shingle, step) pair that minimises c / exp(r (t - beta + 1)).
    """
    sample_ids = np.arange(num_samples)
    salts = mix64((sample_ids + 1).astype(np.uint64) * GOLDEN_GAMMA)[:, None]
    min_scores = np.full(num_samples, np.inf)
    best_pairs = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        batch = shingles[start : start + SHINGLES_PER_BATCH].view(np.uint64)
        log_weights = np.log(weights[start : start + SHINGLES_PER_BATCH]).astype(
            np.float32
        )
        hash1 = mix64(batch ^ salts)
        hash2 = mix64(hash1)
        r = -np.log(_hash_to_uniform(hash1, 0) * _hash_to_uniform(hash1, 1))
        c = -np.log(_hash_to_uniform(hash2, 0) * _hash_to_uniform(hash2, 1))
        beta = _hash_to_uniform(hash1, 2)
        steps = np.floor(log_weights / r + beta)
        scores = np.log(c) - r * (steps - beta + 1)
        min_indices = scores.argmin(axis=1)
        pairs = (
            batch[min_indices]
            + steps[sample_ids, min_indices].astype(np.int64).view(np.uint64)
            * GOLDEN_GAMMA
        )
        best_pairs = np.where(
            scores[sample_ids, min_indices] < min_scores, pairs, best_pairs
        )
        min_scores = np.minimum(min_scores, scores[sample_ids, min_indices])
    return mix64(best_pairs ^ salts[:, 0])


def compute_band_keys(
    shingles: np.ndarray, weights: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Compute one LSH key per band of `rows` samples. Keys of different bands are independent."""
    signature = compute_signature(shingles, weights, bands * rows)
    return signature.reshape(bands, rows).sum(axis=1).view(np.int64)


def weighted_overlap(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum each shingle's minimum weight across the two sets. Shingles must be sorted."""
    return float(
        np.minimum(
            weights, lookup_sorted(other_shingles, other_weights, shingles, 0.0)
        ).sum()
    )


def _hash_to_uniform(hashes: np.ndarray, field_index: int) -> np.ndarray:
    """Map one of each hash's three bit fields to a uniform value in the open interval (0, 1)."""
    bits = (hashes >> field_index * UNIFORM_BITS).astype(np.int32) & (
        (1 << UNIFORM_BITS) - 1
    )
    return (bits.astype(np.float32) + 0.5) * 2.0**-UNIFORM_BITS
