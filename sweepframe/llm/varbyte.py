"""Byte-aligned variable-length encoding of 32-bit integers, with the lengths in separate control bytes.

Each value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for four
values in two bits each, least significant bits first (the Stream VByte layout of Lemire, Kurz and Rupp).
"""

import numpy as np

_CONTROL_BYTES = np.arange(256)[:, None]

# Maps each control byte to a mask of which of the 16 bytes in its group of four values are stored.
_STORED_BYTE_MASKS = (
    np.arange(16) % 4 <= (_CONTROL_BYTES >> 2 * (np.arange(16) // 4)) & 3
)


def encode(values: np.ndarray) -> bytes:
    """Encode values as control bytes followed by data bytes, zero-padding the last group of four."""
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control_bytes = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    byte_indexes = np.flatnonzero(_STORED_BYTE_MASKS.take(control_bytes, axis=0))
    return (
        control_bytes.tobytes() + groups.view(np.uint8).ravel()[byte_indexes].tobytes()
    )


def decode(encoded: bytes | memoryview, count: int) -> tuple[np.ndarray, int]:
    """Decode ``count`` values from the start of ``encoded`` and return them with the number of bytes consumed."""
    control_bytes = np.frombuffer(encoded, np.uint8, -(-count // 4))
    byte_indexes = np.flatnonzero(_STORED_BYTE_MASKS.take(control_bytes, axis=0))
    decoded_bytes = np.zeros(16 * len(control_bytes), np.uint8)
    decoded_bytes[byte_indexes] = np.frombuffer(
        encoded, np.uint8, len(byte_indexes), len(control_bytes)
    )
    return decoded_bytes.view("<u4")[:count], len(control_bytes) + len(byte_indexes)
