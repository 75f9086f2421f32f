"""Weighted MinHash signatures (improved consistent weighted sampling) and LSH band keys.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Two weighted
sets produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from flowsentry.llm.arrays import Lists, mix64

_BLOCK_FEATURES = 512


def _hash_to_uniform(features: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each (salt, feature) pair to a uniform value in (0, 1), identical across tasks."""
    bits = (salts[..., None] * (features | 1) >> 41).astype(np.int32)
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)


def _compute_min_hashes(
    features: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sample's minimum ln(a) over ``features`` and a hash of that feature and level."""
    r1, r2, c1, c2, beta = (_hash_to_uniform(features, row) for row in salts)
    r, c = -np.log(r1 * r2), -np.log(c1 * c2)
    levels = np.floor(np.log(weights.astype(np.float32))[..., None, :] / r + beta)
    ln_a = np.log(c) - r * (levels - beta + 1)
    min_indices = *np.indices(ln_a.shape[:-1], sparse=True), ln_a.argmin(axis=-1)
    level_hashes = mix64(levels[min_indices].astype(np.int64).view(np.uint64))
    return ln_a[min_indices], features[min_indices[-1]] + level_hashes


def compute_minhash_signatures(
    features: Lists, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a signature for each set of 64-bit hashed ``features`` with positive ``weights``.

    Multiple rows of weights give each set one signature per row, using the same random numbers.
    """
    salts = (
        mix64(np.arange(1, 5 * num_samples + 1, dtype=np.uint64)).reshape(
            5, num_samples
        )
        | 1
    )
    hashes = features.values.view(np.uint64)
    signatures = np.zeros(
        (len(features.starts), *weights.shape[:-1], num_samples), np.uint64
    )
    for signature, start, end in zip(signatures, features.starts, features.offsets[1:]):
        min_ln_a = np.full(signature.shape, np.inf)
        for block_start in range(start, end, _BLOCK_FEATURES):
            block = slice(block_start, min(block_start + _BLOCK_FEATURES, end))
            ln_a, candidates = _compute_min_hashes(
                hashes[block], weights[..., block], salts
            )
            np.copyto(signature, candidates, where=ln_a < min_ln_a)
            min_ln_a = np.minimum(min_ln_a, ln_a)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal-sized LSH bands and hash each band."""
    num_rows, num_samples = signatures.shape
    positional_hashes = mix64(signatures + np.arange(num_samples, dtype=np.uint64))
    return positional_hashes.reshape(num_rows, num_bands, num_samples // num_bands).sum(
        axis=2
    )
