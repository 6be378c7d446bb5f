"""NumPy kernels for logistic context mixing (Mahoney, 2005), run on the rows of a single task.

An n-gram is a byte and its preceding bytes, packed into an integer. Each bit of that byte is
predicted in three steps:

1. For each order, the context bytes and the byte's earlier bits are hashed to a table slot, whose
   counts of zeros and ones give a logit.
2. The confidence levels of the two highest orders select the weight set that mixes the logits.
3. An adaptive probability map (APM) refines the weighted sum, separately for each partial byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayspark.llm.blocks import mark_group_starts, lengths_to_offsets
from stayspark.llm.rolling import GOLDEN_RATIO_64

# Padding between texts. It must not occur within a text.
PAD_BYTE = b"\t"
# Number of bytes between updates of the per-text weights.
STEP_BYTES = 128

# Counts at which a slot reaches the next confidence level.
_CONFIDENCE_THRESHOLDS = np.array([1, 2, 4, 16, 128])
_N_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_PRIOR_COUNT = 0.2
# Logits are clipped to +/- _LIMIT. The APM has a knot at each integer in that range; for scoring
# it is precomputed as a lookup table with _RESOLUTION entries per unit.
_LIMIT, _RESOLUTION = 12, 16
_KNOTS = np.arange(-_LIMIT, _LIMIT + 2)
_TRAINING_BATCH = 256
_WEIGHT_RATE = 0.1
_MAP_RATE = 0.02
_TEXT_RATE, _LARGEST_TEXT_STEP = 0.001, 0.05
_GRAMS_AT_ONCE = 2**11
_DISTINCT_GRAMS = 2**19
_STEPS_AT_ONCE = 2**15
_LANES = 128


@dataclass(frozen=True)
class ContextConfig:
    """The predictors' context lengths in bytes, and the size of their shared hash table."""

    orders: Sequence[int] = (1, 2, 3, 4)
    table_bits: int = 22

    def __post_init__(self):
        if len(self.orders) < 2 or any(
            a >= b for a, b in pairwise([-1, *self.orders, 7])
        ):
            raise ValueError(
                f"Orders must be two or more rising numbers up to 6: {self.orders}"
            )

    def grams(self, windows: np.ndarray) -> np.ndarray:
        ngrams = windows.astype(np.uint64).ravel()
        ngrams &= np.uint64(256 ** (self.orders[-1] + 1) - 1)
        return ngrams

    def slots(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the hash table slots, indexed by ``[order, bit, ngram]``."""
        sentinels = np.array([256 ** (order + 1) for order in self.orders], np.uint64)[
            :, None, None
        ]
        hashes = (ngrams & sentinels - 1 | sentinels) >> np.arange(
            8, 0, -1, dtype=np.uint64
        )[:, None]
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes >>= np.uint64(64 - self.table_bits)
        return hashes.view(np.int64)


class Mixer(NamedTuple):
    """Mixing ``weights[order, weight set]`` and APM corrections ``refine[partial byte, knot]``."""

    weights: np.ndarray
    refine: np.ndarray

    @classmethod
    def untrained(cls, contexts: ContextConfig) -> "Mixer":
        priors = 2.0 ** np.arange(len(contexts.orders))[:, None]
        return cls(
            np.tile(priors / priors.sum(), _N_CONFIDENCE_LEVELS**2),
            np.zeros((256, len(_KNOTS))),
        )


def build_byte_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the 8-byte window ending at each byte, and the row count of each text.

    Each row holds ``STEP_BYTES`` windows.
    """
    padded = [
        text.ljust((len(text) + 7) // STEP_BYTES * STEP_BYTES + STEP_BYTES, PAD_BYTE)
        for text in texts
    ]
    n_steps = np.array([len(text) // STEP_BYTES for text in padded])
    stream = b"".join([PAD_BYTE * 7, *padded])
    return (
        np.ndarray((n_steps.sum(), STEP_BYTES), ">u8", stream, strides=(STEP_BYTES, 1)),
        n_steps,
    )


def iter_ngrams(
    contexts: ContextConfig, texts: Sequence[bytes]
) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each byte of the texts, in chunks of bounded size."""
    windows, _ = build_byte_windows(texts)
    for start in range(0, len(windows), _STEPS_AT_ONCE):
        ngrams = contexts.grams(windows[start : start + _STEPS_AT_ONCE])
        yield ngrams[ngrams.astype(np.uint8) != ord(PAD_BYTE)]


def extract_target_bits(ngrams: np.ndarray) -> np.ndarray:
    """Return the bits of each n-gram's last byte as ``[bit, ngram]``, most significant first."""
    return np.unpackbits(ngrams.astype(np.uint8)[None], axis=0)


def compute_logits_and_confidence(
    zero_counts: np.ndarray, one_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    logits = np.log(
        (one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT), dtype=np.float32
    )
    return logits, np.searchsorted(
        _CONFIDENCE_THRESHOLDS, zero_counts + one_counts, "right"
    ).astype(np.uint8)


def train_online(
    contexts: ContextConfig,
    count_table: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
) -> Mixer:
    """Train a mixer with mini-batch AdaGrad and return the weighted average of the iterates.

    Each bit is predicted from leave-one-out counts, so the weights generalize to unseen text.
    """
    mixer = Mixer.untrained(contexts)
    avg_mixer, grad_sq_sums = (Mixer(*map(np.zeros_like, mixer)) for _ in range(2))
    for step, start in enumerate(range(0, len(ngrams), _TRAINING_BATCH), 1):
        batch = slice(start, start + _TRAINING_BATCH)
        bits = extract_target_bits(ngrams[batch])
        bit_counts = count_table[contexts.slots(ngrams[batch])]
        logits, confidence = compute_logits_and_confidence(
            bit_counts[..., 0] - 1 + bits, bit_counts[..., 1] - bits
        )
        weight_idx = (
            _select_weight_sets(confidence)
            + _N_CONFIDENCE_LEVELS**2 * np.arange(len(logits))[:, None, None]
        )
        mixed = (mixer.weights.take(weight_idx) * logits).sum(0).clip(-_LIMIT, _LIMIT)

        knot, fraction = np.divmod(mixed + _LIMIT, 1)
        knot = knot.astype(int) + len(_KNOTS) * (_bit_tree_nodes(ngrams[batch]) // 2)
        knots = np.stack([knot, knot + 1])
        interp_weights = np.stack([1 - fraction, fraction])
        refined = mixed + (mixer.refine.take(knots) * interp_weights).sum(0)

        updates = [
            (weight_idx, logits, mixed, _WEIGHT_RATE),
            (knots, interp_weights, refined, _MAP_RATE),
        ]
        for params, grad_sq_sum, avg_params, update in zip(
            mixer, grad_sq_sums, avg_mixer, updates, strict=True
        ):
            indices, inputs, output, learning_rate = update
            sample_grads = inputs * ((bits - _sigmoid(output)) * counts[batch])
            grad = np.bincount(
                indices.ravel(), sample_grads.ravel(), params.size
            ).reshape(params.shape)
            grad_sq_sum += grad**2
            params += learning_rate * grad / np.sqrt(1 + grad_sq_sum)
            avg_params += (params - avg_params) * 2 / (step + 1)
    return avg_mixer


class AdaptiveScorer:
    """Scores texts from start to end, adapting per-text gains on the learned weights.

    The gains take a gradient step after every ``STEP_BYTES`` bytes, on the cost of those bytes.
    A bit's probability therefore depends only on earlier bits of the same text.
    """

    def __init__(
        self,
        contexts: ContextConfig,
        logits: np.ndarray,
        confidence: np.ndarray,
        mixer: Mixer,
    ):
        self._contexts = contexts
        self._votes = logits
        self._evidence = confidence
        self._weights = mixer.weights.astype(np.float32)
        mixed = np.arange(-_LIMIT * _RESOLUTION, _LIMIT * _RESOLUTION + 1) / _RESOLUTION
        refined = mixed + np.array(
            [np.interp(mixed, _KNOTS, row) for row in mixer.refine]
        )
        # One row per (partial byte, next bit) pair. Row 0 is reserved for padding.
        costs = np.logaddexp(0, np.stack([refined, -refined], 1)).reshape(
            512, -1
        ) / np.log(2)
        errors = np.arange(512)[:, None] % 2 - _sigmoid(mixed)
        costs[0] = errors[0] = 0
        self._costs = costs.astype(np.float32)
        self._errors = errors.astype(np.float32)
        self._rows = _bit_tree_nodes(np.arange(256)).T.copy() * len(mixed)
        self._rows[ord(PAD_BYTE)] = 0
        # One-hot matrix that maps each of a byte's logits to the bit it predicts.
        self._feeds = np.eye(8, dtype=np.float32).repeat(len(self._weights), axis=0)

    def bits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the cost of each text in bits. Texts are batched and scored one step at a time."""
        windows, n_steps = build_byte_windows(texts)
        text_ids = np.arange(len(texts)).repeat(n_steps)
        steps = np.arange(len(windows)) - lengths_to_offsets(n_steps)[text_ids]
        gains = np.ones((len(texts), len(self._feeds)), np.float32)
        totals = np.zeros(len(texts))
        for rows, unique_ngrams, inverse in self._parts(
            windows, np.argsort(steps, kind="stable")
        ):
            logits = self._weighted_votes(unique_ngrams)
            symbols = unique_ngrams.astype(np.uint8)
            batch_starts = np.flatnonzero(
                mark_group_starts(steps[rows], np.arange(len(rows)) // _LANES)
            )
            for start, stop in pairwise([*batch_starts, len(rows)]):
                batch_ids = text_ids[rows[start:stop]]
                ngram_idx = inverse[start:stop]
                costs, grads = self._step(
                    logits.take(ngram_idx, 0), symbols.take(ngram_idx), gains[batch_ids]
                )
                delta = (_TEXT_RATE * grads).clip(
                    -_LARGEST_TEXT_STEP, _LARGEST_TEXT_STEP
                )
                totals[batch_ids] += costs
                gains[batch_ids] += delta
        return totals

    def _parts(
        self, windows: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded chunks of rows, each with its unique n-grams and their inverse indices."""
        if len(rows) <= _STEPS_AT_ONCE:
            encoded = pa.array(self._contexts.grams(windows[rows])).dictionary_encode()
            if len(encoded.dictionary) <= _DISTINCT_GRAMS:
                yield rows, encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
                    -1, STEP_BYTES
                )
                return
        for half in np.array_split(rows, 2):
            yield from self._parts(windows, half)

    def _weighted_votes(self, ngrams: np.ndarray) -> np.ndarray:
        weighted = np.empty((len(ngrams), 8, len(self._weights)), np.float32)
        for start in range(0, len(ngrams), _GRAMS_AT_ONCE):
            chunk = slice(start, start + _GRAMS_AT_ONCE)
            slots = self._contexts.slots(ngrams[chunk])
            weights = self._weights.take(
                _select_weight_sets(self._evidence.take(slots[-2:])), axis=1
            )
            weighted[chunk] = (weights * self._votes.take(slots)).T
        return weighted.reshape(len(ngrams), -1)

    def _step(
        self, logits: np.ndarray, symbols: np.ndarray, gains: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost of one step for each text in the batch, and the gradient of its gains."""
        mixed = logits @ (gains[..., None] * self._feeds)
        mixed *= _RESOLUTION
        mixed += _LIMIT * _RESOLUTION + 0.5
        lookup_idx = mixed.clip(0, 2 * _LIMIT * _RESOLUTION, out=mixed).astype(np.intp)
        lookup_idx += self._rows.take(symbols, 0)
        grads = np.einsum(
            "lvb,vb->lv", logits.mT @ self._errors.take(lookup_idx), self._feeds
        )
        return self._costs.take(lookup_idx).sum((1, 2)), grads


def _select_weight_sets(confidence: np.ndarray) -> np.ndarray:
    return confidence[-1] * _N_CONFIDENCE_LEVELS + confidence[-2]


def _bit_tree_nodes(ngrams: np.ndarray) -> np.ndarray:
    """For each ``[bit, ngram]``, return a leading 1 followed by the byte's bits through that bit."""
    return (ngrams.astype(np.uint8).astype(np.intp) + 256) >> np.arange(7, -1, -1)[
        :, None
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
