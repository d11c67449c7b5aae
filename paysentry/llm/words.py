"""Hashes of words and of word shingles, computed on whole UTF-8 buffers.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``, or runs of letters
only, or of letters and digits; the letters A-Z count as a-z. A word's hash does not depend on where it stands, so long texts
are worked through in blocks that end between words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes part words, and the value that each byte adds to a word's hash."""

    gaps: np.ndarray
    values: np.ndarray


def _alphabet(gaps: bytes) -> Alphabet:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    between = np.zeros(256, dtype=bool)
    between[list(gaps)] = True
    values[between] = 0
    return Alphabet(between, values)


WORDS = _alphabet(b" \t\n\v\f\r")
#: Runs of letters; every character outside ASCII counts as one.
LETTERS = _alphabet(bytes(i for i in range(128) if not chr(i).isalpha()))
#: Runs of letters and digits.
LETTERS_DIGITS = _alphabet(bytes(i for i in range(128) if not chr(i).isalnum()))
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64, for at least n positions."""
    if len(_POWERS.get("up", ())) < n:
        size = 1 << max(12, (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def _block_words(data: np.ndarray, alphabet: Alphabet, lengths: Sequence[int | None]) -> np.ndarray:
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(alphabet.values[data] * up[: len(data)], out=sums[1:])
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~alphabet.gaps[data]
    edges = np.flatnonzero(np.diff(inside))
    found = []
    for length in lengths:
        starts, ends = edges[::2], edges[1::2]
        if length is not None:
            starts = starts[ends - starts > length]
            ends = starts + length
        found.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return found[0] if len(found) == 1 else np.concatenate(found)


def word_hashes(text: bytes, alphabet: Alphabet = WORDS, lengths: Sequence[int | None] = (None,)) -> np.ndarray:
    """One unsigned 64-bit hash per word of the text, in order.

    ``lengths`` may ask for the first bytes of longer words too: a number stands
    for that many bytes, None for the whole word. Each adds its hashes in turn.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= BLOCK:
        return _block_words(data, alphabet, lengths)
    parts, start = [], 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        while end < len(data) and not alphabet.gaps[data[end]]:
            gap = np.flatnonzero(alphabet.gaps[data[end : end + BLOCK]])
            end = end + int(gap[0]) if len(gap) else min(end + BLOCK, len(data))
        parts.append(_block_words(data[start:end], alphabet, lengths))
        start = end
    return np.concatenate(parts)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run; no words, none."""
    words = word_hashes(text) if text else np.empty(0, dtype=np.uint64)
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    total = np.full(runs, min(width, len(words)), dtype=np.uint64)
    for i in range(min(width, len(words))):
        total = mix(total + words[i : i + runs]) * np.uint64(_BASE)
    return np.unique(total)
