"""Convert text into the events that a context-mixing model predicts.

A text is encoded as lower-cased words, each followed by one space, and a final end marker. An event is
one of those bytes and its contexts, packed into 64 bits. From the least significant bits: the byte, the
four preceding bytes (going back no further than the previous word), and a 24-bit hash of the word prefix.

Only a token's first three bytes, its *opening*, depend on the previous word. The rest, its *tail*, depend
only on the word itself. Events are therefore generated per distinct opening and word, not per byte of text.
"""

import numpy as np
import pyarrow as pa

from sweepframe.llm.blocks import (
    WordBlock,
    append_suffix,
    lengths_to_offsets,
    splitmix64,
    unpack_segments,
)

_OPENING_BYTES = 3
_END_MARKER = b"\n"


def token_openings(words: WordBlock) -> np.ndarray:
    """Pack the four preceding bytes and first three bytes of each word and end-of-text marker into 56 bits."""
    token_vocab = pa.concat_arrays(
        [
            append_suffix(words.vocabulary, b" "),
            pa.array([_END_MARKER], pa.large_binary()),
        ]
    )
    byte_values, offsets = unpack_segments(token_vocab)
    lengths = np.diff(offsets)
    prefixes, suffixes = np.zeros((2, len(token_vocab)), np.uint64)
    for position in range(_OPENING_BYTES):
        prefixes = prefixes << 8 | byte_values.take(
            offsets[:-1] + position, mode="clip"
        ) * (position < lengths)
    for lookback in range(4, 0, -1):
        suffixes = suffixes << 8 | byte_values.take(
            offsets[1:] - lookback, mode="clip"
        ) * (lookback <= lengths)
    # Each text starts with a single space as context. The last token is an end marker, so np.roll covers the first text too.
    suffixes[-1] = ord(" ")
    token_ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    return suffixes[np.roll(token_ids, 1)] << 24 | prefixes[token_ids]


def opening_events(openings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the events for the given :func:`token_openings`, and each opening's offset into them."""
    windows = (openings[:, None] >> np.array([16, 8, 0], np.uint64)) & (1 << 40) - 1
    byte_values = windows.astype(np.uint8)
    hashes = _positional_hashes(byte_values, np.arange(_OPENING_BYTES))
    is_terminator = (byte_values == ord(" ")) | (byte_values == ord(_END_MARKER))
    in_token = np.cumsum(is_terminator, axis=1) == is_terminator
    return (_word_hash(np.cumsum(hashes, axis=1) - hashes) | windows)[
        in_token
    ], lengths_to_offsets(in_token.sum(axis=1))


def tail_events(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the events after the opening of each binary-encoded word, and each word's offset into them."""
    byte_values, offsets = unpack_segments(append_suffix(words, b" "))
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    positions = np.arange(len(byte_values)) - starts
    hashes = _positional_hashes(byte_values, positions)
    prefix_sums = np.cumsum(hashes) - hashes
    padded = np.concatenate([np.full(8, ord(" "), np.uint8), byte_values])
    windows = (
        np.ndarray(len(byte_values), ">u8", padded, offset=1, strides=1) & (1 << 40) - 1
    )
    events = _word_hash(prefix_sums - prefix_sums[starts]) | windows
    return events[positions >= _OPENING_BYTES], lengths_to_offsets(
        np.maximum(np.diff(offsets) - _OPENING_BYTES, 0)
    )


def strip_word_hash(events: np.ndarray) -> np.ndarray:
    """Mask out each event's word hash, keeping only the bits that byte contexts need."""
    return events & (1 << 40) - 1


def _positional_hashes(byte_values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return splitmix64((256 * (positions + 1) + byte_values).view(np.uint64))


def _word_hash(hash_sums: np.ndarray) -> np.ndarray:
    return hash_sums >> 40 << 40
