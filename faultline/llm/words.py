"""Words and word n-grams of whole texts as 64-bit hashes, a batch of texts at a time.

Separators are ASCII bytes, so UTF-8 texts are cut at byte level.  A-Z count
as a-z.  A word's hash is a polynomial of its bytes; one running sum over the
batch gives the hashes of all its words.  Long words can be built so that their
polynomials agree; they get a digest instead.  Texts are handled in pieces of a
megabyte, which bounds memory by that size or by the longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1_000_000
#: From this length on a polynomial modulo 2**64 no longer tells all words apart.
LONG_WORD = 128

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20).integers(0, 2**63, size=(2, 256), dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES = _RANDOM[0].copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = _RANDOM[1]
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] = LOWER_CASE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


SPACES = separators((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to `size`."""
    if len(_powers[0]) < size:
        size = 1 << size.bit_length()  # so that slightly longer pieces do not rebuild them
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def digests(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64 bits of a cryptographic hash of each stretch of data."""
    parts = (hashlib.blake2b(np.ascontiguousarray(data[a:b]), digest_size=8).digest() for a, b in zip(start.tolist(), stop.tolist()))
    return np.frombuffer(b"".join(parts), np.uint64)


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, bytes, offsets) of pieces of a binary column; a null text has no bytes."""
    if not len(texts):
        return
    wide = pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, ...]:
    """Return the hash and start byte of every word, and where each text's words begin (one entry more than texts).

    For every size in `prefixes` an array follows with the hash of the word's
    first bytes; a shorter word counts as its own prefix.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    starts = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1] < offsets[1:]
    edges = offsets[:-1][filled]
    starts[edges] = inside[1:-1][edges]
    stops[offsets[1:][filled] - 1] = inside[1:-1][offsets[1:][filled] - 1]
    start, stop = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    power, inverse = power_tables(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=running[1:])
    ends = [stop, *(np.minimum(start + size, stop) for size in prefixes)]
    whole, *parts = (mix((running[end] - running[start]) * inverse[start]) for end in ends)
    long = np.flatnonzero(stop - start >= LONG_WORD)
    if len(long):
        whole[long] = digests(LOWER_CASE[data], start[long], stop[long])
    return whole, start, np.searchsorted(start, offsets), *parts


def hash_ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each word on; meaningful only where the text has n words left."""
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for place in range(n):
        total += padded[place : place + len(words)] * _PLACES[place]
    return mix(total + np.uint64(n))


def shingle_sets(texts: pa.Array, n: int, separator: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """Each text's distinct n-word shingles, sorted.

    A text of fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    for _, data, offsets in text_bytes(texts):
        words, _, bounds = hash_words(data, offsets, separator)
        grams = hash_ngrams(words, bounds, n)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= n:
                yield np.unique(grams[first : last - n + 1])
            else:
                yield hash_ngrams(words[first:last], bounds, last - first)[:1]
