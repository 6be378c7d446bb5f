"""Rolling hashes and sliding-window minima over a sequence of symbols."""

import numpy as np

# An odd multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively, so that the high and low bits are equally well distributed."""
    mixed = values * np.uint64(GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return the 64-bit polynomial hash of every window of ``length`` symbols, by start position.

    Hashes of longer windows are built from shorter ones by doubling, in about log2(length) passes.
    """
    if not 0 < length <= len(symbols):
        return np.empty(0, np.uint64)
    symbol_hashes = mix64(symbols.astype(np.uint64) + np.uint64(1))
    hashes, span = symbol_hashes, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(GOLDEN_RATIO_64, span, 2**64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + symbol_hashes[span:]
            span += 1
    return mix64(hashes)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, the rightmost on ties.

    Hashes are compared by their upper 32 bits only; the lower 32 are used to encode the index.
    """
    minima = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (~minima & _LOW_32_BITS_MASK).astype(np.int64)
