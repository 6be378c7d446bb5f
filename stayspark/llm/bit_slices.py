"""A bit-sliced index over one block of integer vectors (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap with one bit per row of the block. An n-bit value takes n slices, so bitwise
operations on whole bitmaps perform addition for all rows at once.
"""

from typing import NamedTuple

import numpy as np


class SlicedBlock(NamedTuple):
    """``slices[b, a]`` is the bitmap of bit b of attribute a, after subtracting ``lowest[a]``.

    Rows are sorted by ``ids`` in ascending order.
    """

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "SlicedBlock":
        order = np.argsort(ids, kind="stable")
        minima = vectors.min(0)
        shifted = np.ascontiguousarray((vectors[order] - minima).T)
        return cls(
            ids[order],
            minima,
            np.stack([_pack_bits(shifted >> b & 1) for b in _bit_positions(shifted)]),
        )

    def top(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row id and inner product of each query's top ``k`` rows.

        ``excluded[q, r]`` excludes row r from query q. Ties at the cutoff go to smaller ids.
        """
        sums, offsets = self._weighted_sums(queries)
        above, tied = _find_top_k_bitmaps(sums, _pack_bits(~excluded), k)
        above = _unpack_bits(above)
        tied = _unpack_bits(tied)
        n_remaining = k - above.sum(1, dtype=np.int32, keepdims=True)
        query_idx, rows = np.nonzero(
            above | tied & (tied.cumsum(1, dtype=np.int32) <= n_remaining)
        )
        score_bits = sums[:, query_idx, rows // 64].view(np.int64) >> rows % 64 & 1
        scores = (score_bits << np.arange(len(sums))[:, None]).sum(0) + offsets[
            query_idx
        ]
        return query_idx, self.ids[rows], scores

    def _weighted_sums(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner products as ``[bit, query]`` slices, and a per-query offset to add.

        Multiplication is shift-and-add, with one term per set bit of the weight. Negative weights
        use the complemented slices, which keeps every term non-negative.
        """
        n_bits, n_attributes, n_words = self.slices.shape
        zero_slices = np.zeros((n_bits, 1, n_words), np.uint64)
        operands = np.concatenate([zero_slices, self.slices, ~self.slices], axis=1)
        operand_idx = 1 + np.arange(n_attributes) + n_attributes * (queries < 0)
        weights = np.abs(queries)
        terms = [
            np.sort(operand_idx * (weights >> shift & 1), axis=1).T
            for shift in _bit_positions(weights)
        ]
        terms = [indices[indices.any(1)] for indices in terms]

        sums = []
        carries = np.zeros((0, len(queries), n_words), np.uint64)
        while len(carries) or len(sums) < n_bits + len(terms) - 1:
            bit_terms = (
                (len(sums) - shift, indices) for shift, indices in enumerate(terms)
            )
            addends = [
                operands[bit][indices]
                for bit, indices in bit_terms
                if 0 <= bit < n_bits
            ]
            sum_slice, carries = _add_bitmaps(np.concatenate([carries, *addends]))
            sums.append(sum_slice)
        return np.stack(sums), queries @ self.lowest + queries.clip(max=0).sum(1) * (
            2**n_bits - 1
        )


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of one bit position with a full-adder tree. Return the sum bit and carries."""
    carries = [bitmaps[:0]]
    while n_adders := len(bitmaps) // 3:
        a, b, c = (bitmaps[n * n_adders : (n + 1) * n_adders] for n in range(3))
        half_sum = a ^ b
        carries.append(a & b | half_sum & c)
        c ^= half_sum
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), np.concatenate(carries)


def _find_top_k_bitmaps(
    sums: np.ndarray, tied: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan from the most significant slice to find rows above, and tied at, the top-k cutoff."""
    above = np.zeros_like(tied)
    for sum_slice in sums[::-1]:
        candidates = above | tied & sum_slice
        exceeds_k = np.bitwise_count(candidates).sum(1, keepdims=True) > k
        above = np.where(exceeds_k, above, candidates)
        tied = tied & np.where(exceeds_k, sum_slice, ~sum_slice)
    return above, tied


def _bit_positions(values: np.ndarray) -> range:
    return range(int(values.max(initial=1)).bit_length())


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
