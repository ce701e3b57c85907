"""Vectorised hashing of the words of a text.

A word's hash is a multilinear hash of its bytes: each byte times a random
odd number that depends on its place in the word, summed modulo 2**64 and
mixed. One numpy pass hashes all words of a text, with no Python object per
word. Texts are taken in pieces of about a megabyte that end between words,
so memory stays bounded for texts of any length.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20
_PLACES = 1 << 16

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_WEIGHTS = mix(np.arange(1, _PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_hashes(data: bytes, breaks: np.ndarray = BLANKS) -> np.ndarray:
    """64-bit hashes of the words of ``data``, in order; ``breaks`` marks the byte values between words."""
    found, start = [], 0
    while start < len(data):
        stop = start + PIECE
        while stop < len(data) and not breaks[data[stop]]:
            stop += 1
        found.append(_hash_piece(np.frombuffer(data[start:stop], np.uint8), breaks))
        start = stop
    return found[0] if len(found) == 1 else np.concatenate([np.empty(0, np.uint64), *found])


def word_bounds(data: bytes, breaks: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of ``data`` start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _hash_piece(piece: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(piece.tobytes(), breaks)
    if not len(starts):
        return np.empty(0, np.uint64)
    piece, ends, starts = piece[starts[0]:], ends - starts[0], starts - starts[0]
    place = np.arange(len(piece)) - np.repeat(starts, np.diff(np.append(starts, len(piece))))
    if len(piece) <= _PLACES:
        weights = _WEIGHTS[place]
    else:
        weights = _WEIGHTS[place % _PLACES] + (place // _PLACES).astype(np.uint64)
    values = np.where(breaks, 0, np.arange(1, 257)).astype(np.uint64)
    return mix(np.add.reduceat(values[piece] * weights, starts) + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text, if it has words, is one run."""
    width = min(width, len(words))
    if width == 0:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = mix(total + words[i:len(words) - width + 1 + i])
    return total
