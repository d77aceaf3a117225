"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted integers.

Each delta between consecutive values is split into a binary-coded remainder and a unary-coded
quotient. Remainders and quotients are stored separately so that decoding can be vectorised.
Uniformly distributed values take about ``log2(mean delta) + 1.5`` bits each.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode non-negative integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(sorted_values, prepend=0).astype("<i8")
    bit_width = max(int(deltas.sum() // max(len(deltas), 1)).bit_length() - 1, 0)
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :bit_width]
    unary_lengths = (deltas >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return (
        _HEADER.pack(len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back to the original integers."""
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
