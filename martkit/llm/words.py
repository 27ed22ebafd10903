"""Vectorised splitting and hashing of the words of many texts at once.

A word is a longest run of word bytes in the UTF-8 form of a text. Both word rules used here treat
every byte of a multi-byte character as a word byte, so working on bytes gives the same words as
working on characters. A-Z are lower-cased; no other character is changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
BLANK_SEPARATED = np.array([b not in SPACES for b in range(256)])
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
CHUNK_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that near inputs give unrelated outputs (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first `n` powers of a base, kept between calls."""
    if len(_POWERS.get(int(base), ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 2), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[int(base)] = np.multiply.accumulate(steps)
    return _POWERS[int(base)][:n]


def chunks(texts: list[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Encode texts and deal them out in runs of about `most` bytes: (index of the first, texts).

    A longer text gets a run of its own, so no text is ever cut. Null counts as empty.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def split_words(texts: list[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the words of all texts: their start and end in the joined bytes, and words per text.

    Returns (joined lower-cased bytes, starts, ends, counts); the words are in text order.
    """
    joined = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = word_bytes[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    stops = np.cumsum(np.array([len(t) + 1 for t in texts], dtype=np.int64))
    counts = np.diff(np.searchsorted(starts, stops), prepend=0)
    return joined, starts, ends, counts


def hash_words(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from running sums of byte values times powers of one base."""
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * _powers(_BASE, len(joined)), out=sums[1:])
    at_start = _powers(_INVERSE, len(joined) + 1)[starts]
    return mix((sums[ends] - sums[starts]) * at_start + (ends - starts).astype(np.uint64))


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive word hashes (none if there are fewer)."""
    return hash_windows_at(words, np.arange(max(0, len(words) - width + 1)), width)


def hash_windows_at(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The same for the runs that begin at `starts` only."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for i in range(width):
        total = total * _BASE + words[starts + i]
    return mix(total)


def text_words(texts: list[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, words per text)."""
    joined, starts, ends, counts = split_words(texts, word_bytes)
    return hash_words(joined, starts, ends), counts
