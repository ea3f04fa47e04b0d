"""Hashed character n-grams of whole texts, computed for all positions at once."""

from __future__ import annotations

import numpy as np

SPACE = 32
# Which code points of the basic plane are letters; n-grams keep all characters beyond it, such as rare ideographs and emoji.
LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])
# Odd 64-bit multiplier that spreads n-grams over the hash range.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str) -> np.ndarray:
    """Lower-case code points with every run of other characters as one space, and a space at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(LETTER[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF), codes, SPACE)
    return codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))].astype(np.uint64)


def hashed(codes: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Hash of each n-gram of the given sizes at each position, below ``2 ** bits``."""
    found, gram = [], codes
    for n in range(1, max(sizes) + 1):
        if n > 1:
            gram = gram[:-1] * SPREAD + codes[n - 1 :]
        if n in sizes:
            found.append(((gram ^ (gram >> np.uint64(29))) * SPREAD >> np.uint64(64 - bits)).astype(np.int64))
        if len(gram) < 2:
            break
    return np.concatenate(found) if found else np.zeros(0, np.int64)
