"""Bit masks for searching 64-bit fingerprints by Hamming distance."""

from __future__ import annotations

from itertools import combinations, pairwise

FINGERPRINT_BITS = 64


def to_signed_long(bits: int) -> int:
    """Reinterpret an unsigned 64-bit value as a signed Spark long."""
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def block_masks(n_blocks: int) -> list[int]:
    """Return masks that split a fingerprint into blocks of nearly equal width."""
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    return [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]


def bit_flip_masks(mask: int, max_flips: int) -> list[int]:
    """Return every submask of ``mask`` with at most ``max_flips`` bits set."""
    bits = [1 << i for i in range(FINGERPRINT_BITS) if mask >> i & 1]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
