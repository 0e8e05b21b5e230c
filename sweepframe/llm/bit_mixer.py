"""Vectorized logistic context mixing over arrays of events. See ``events`` for their encoding."""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from sweepframe.llm.blocks import lengths_to_offsets, splitmix64

# Small enough for a batch's per-bit arrays to fit in the CPU cache.
EVENT_BATCH_SIZE = 2048

# The byte-context predictors use the previous one to four bytes. One more predictor uses the current word prefix.
_CONTEXT_MASKS = np.array([0xFF00, 0xFFFF00, 0xFFFFFF00, 0xFFFFFFFF00], np.uint64)[
    :, None
]
_NUM_PREDICTORS = len(_CONTEXT_MASKS) + 1
_SALTS = splitmix64(np.arange(1, len(_CONTEXT_MASKS) + 1, dtype=np.uint64))[:, None]

# Per-byte lookup tables: the bits, most significant first, and the prefix before each bit, with a leading 1.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1
_BIT_PREFIXES = (np.arange(256)[:, None] + 256) >> np.arange(8, 0, -1)

_PSEUDOCOUNT = np.float32(0.2)
_CONFIDENCE_LEVELS = 8
_NUM_GATES = 4 * _CONFIDENCE_LEVELS**2
_UNIFORM_WEIGHTS = np.full(
    (_NUM_PREDICTORS, _NUM_GATES), 1 / _NUM_PREDICTORS, np.float32
)
_NUM_KNOTS = 25
_MIXER_RATE, _REFINER_RATE = 0.08, 0.05


def _hash_contexts(events: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash table slot per predictor, event and bit, and a 16-bit context checksum to detect collisions."""
    hashes = splitmix64((events & _CONTEXT_MASKS) + _SALTS)[:, :, None]
    slots = (hashes.view(np.int64) & (num_slots - 1)) ^ _BIT_PREFIXES[
        events.astype(np.uint8)
    ]
    return slots, (hashes >> 48).astype(np.uint16)


def claim_slots(claims: np.ndarray, events: np.ndarray, counts: np.ndarray) -> None:
    """Assign each slot to its most frequent event, in place. A claim's low 16 bits hold the context checksum."""
    slots, checksums = _hash_contexts(events, len(claims))
    np.maximum.at(
        claims,
        slots.ravel(),
        np.broadcast_to(counts[:, None] << 16 | checksums, slots.shape).ravel(),
    )


class BitCountTable(NamedTuple):
    """Hash table whose slots hold the owning context's checksum and the counts of zeros and ones that followed it."""

    checks: np.ndarray
    counts: np.ndarray

    def add(self, events: np.ndarray, counts: np.ndarray) -> None:
        """Count the events' bits, weighted by ``counts``, in the slots that their contexts own."""
        slots, checksums = _hash_contexts(events, len(self.checks))
        cells = 2 * slots + _BYTE_BITS[events.astype(np.uint8)]
        np.add.at(
            self.counts.ravel(),
            cells.ravel(),
            (counts[:, None] * (self.checks.take(slots) == checksums)).ravel(),
        )

    def seen(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero and one counts per predictor, event and bit, or 0 where another context owns the slot."""
        slots, checksums = _hash_contexts(events, len(self.checks))
        bit_counts = self.counts.take(slots, axis=0)
        is_owner = self.checks.take(slots) == checksums
        return bit_counts[..., 0] * is_owner, bit_counts[..., 1] * is_owner


class WordContextCounts:
    """Counts of distinct events, sorted by event so that each word context occupies a contiguous range."""

    def __init__(self, events: np.ndarray = (), counts: np.ndarray = ()):
        self._events = np.asarray(events, np.uint64)
        self._before = lengths_to_offsets(counts)

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Return the zero and one counts per event and bit. Each bit bisects the range of candidate bytes."""
        bit_counts = np.empty((2, len(events), 8), np.float32)
        low = self._before[self._events.searchsorted(events >> 8 << 8)]
        high = self._before[self._events.searchsorted(events | 255, "right")]
        for bit_index, shift in enumerate(range(7, -1, -1)):
            middle = self._before[
                self._events.searchsorted((events >> shift | 1) << shift)
            ]
            bit_counts[0, :, bit_index], bit_counts[1, :, bit_index] = (
                middle - low,
                high - middle,
            )
            is_one = (events >> shift & 1) == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return bit_counts


class Predictors(NamedTuple):
    """Corpus-wide byte-context counts and one range of word-context counts. Word-start events need only the former."""

    table: BitCountTable
    words: WordContextCounts = WordContextCounts()

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Return the zero and one counts per predictor, event and bit."""
        bit_counts = np.empty((2, _NUM_PREDICTORS, len(events), 8), np.float32)
        bit_counts[0, :-1], bit_counts[1, :-1] = self.table.seen(events)
        bit_counts[:, -1] = self.words.seen(events)
        # Near the start of a word, the word prefix is the byte context that extends back to the last space.
        is_space = (events[:, None] >> np.array([8, 16, 24], np.uint64)).astype(
            np.uint8
        ) == ord(" ")
        word_starts = np.flatnonzero(is_space.any(axis=1))
        bit_counts[:, -1, word_starts] = bit_counts[
            :, is_space[word_starts].argmax(axis=1), word_starts
        ]
        return bit_counts


@dataclass
class Mixer:
    """Logistic mixer with gated weight sets, and a calibration curve per bit context to refine the mixed log odds.

    The gate encodes how often each of the two longest contexts occurred, and whether the same bit always followed.
    """

    weights: np.ndarray = field(default_factory=_UNIFORM_WEIGHTS.copy)
    curves: np.ndarray = field(
        default_factory=lambda: np.zeros(256 * _NUM_KNOTS, np.float32)
    )

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Mixer":
        weights, curves = np.split(
            vector.astype(np.float32), [_NUM_PREDICTORS * _NUM_GATES]
        )
        return cls(weights.reshape(-1, _NUM_GATES), curves)

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.curves]).astype(np.float64)

    def bits(self, predictors: Predictors, events: np.ndarray) -> np.ndarray:
        """Return the code length of each event's byte, in bits."""
        symbols = events.astype(np.uint8)
        *_, mixed = self._mix(*predictors.seen(events))
        *_, refined = self._refine(mixed, symbols)
        neg_margin = np.where(_BYTE_BITS[symbols], -refined, refined)
        return (np.maximum(neg_margin, 0) + np.log1p(np.exp(-np.abs(neg_margin)))).sum(
            axis=1, dtype=np.float64
        ) / np.log(2)

    def learn(
        self,
        predictors: Predictors,
        events: np.ndarray,
        counts: np.ndarray,
        steps: int = 400,
    ) -> np.ndarray:
        """Run one epoch of mini-batch AdaGrad to minimize the events' code length.

        Uses leave-one-out counts, since rare contexts would otherwise look like perfect predictors.
        Returns the AdaGrad accumulator for each entry of :meth:`to_vector`: 1 plus its summed squared gradients.
        """
        weight_accumulator = np.ones(self.weights.shape)
        curve_accumulator = np.ones(self.curves.shape)
        counts = counts.astype(np.float32)[:, None]
        for batch_events, batch_counts in zip(
            np.array_split(events, steps), np.array_split(counts, steps)
        ):
            symbols = batch_events.astype(np.uint8)
            targets = _BYTE_BITS[symbols].astype(np.float32)
            zeros, ones = predictors.seen(batch_events)
            inputs, gates, mixed = self._mix(
                np.maximum(zeros + targets - 1, 0), np.maximum(ones - targets, 0)
            )
            knots, frac, refined = self._refine(mixed, symbols)

            weight_grads = inputs * (batch_counts * (targets - _sigmoid(mixed)))
            gradient = np.array(
                [
                    np.bincount(gates.ravel(), grad.ravel(), _NUM_GATES)
                    for grad in weight_grads
                ]
            )
            weight_accumulator += gradient**2
            self.weights += _MIXER_RATE * gradient / np.sqrt(weight_accumulator)

            error = batch_counts * (targets - _sigmoid(refined))
            knot_grads = np.ravel([1 - frac, frac] * error)
            gradient = np.bincount(
                np.ravel([knots, knots + 1]), knot_grads, len(self.curves)
            )
            curve_accumulator += gradient**2
            self.curves += _REFINER_RATE * gradient / np.sqrt(curve_accumulator)
        return np.concatenate([weight_accumulator.ravel(), curve_accumulator])

    def _mix(
        self, zeros: np.ndarray, ones: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.log((ones + _PSEUDOCOUNT) / (zeros + _PSEUDOCOUNT))
        confidence = np.minimum(
            np.frexp(zeros[-2:] + ones[-2:])[1] // 2, _CONFIDENCE_LEVELS - 1
        )
        byte_gate, word_gate = 2 * confidence + (np.minimum(zeros[-2:], ones[-2:]) == 0)
        gates = byte_gate * 2 * _CONFIDENCE_LEVELS + word_gate
        return inputs, gates, (inputs * self.weights.take(gates, axis=1)).sum(axis=0)

    def _refine(
        self, mixed: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        position = np.clip(mixed + _NUM_KNOTS // 2, 0, _NUM_KNOTS - 1.001)
        knots = _BIT_PREFIXES[symbols] * _NUM_KNOTS + position.astype(np.int32)
        frac = position - np.floor(position)
        return (
            knots,
            frac,
            mixed
            + self.curves.take(knots) * (1 - frac)
            + self.curves[1:].take(knots) * frac,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
