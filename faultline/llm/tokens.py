"""Token ids of whole texts by a byte-level BPE vocabulary, a batch of texts at a time.

Such a tokenizer first cuts a text into words, numbers, punctuation and white
space, then encodes every cut on its own.  Texts repeat their cuts, so each
batch is cut with array operations, every distinct cut is encoded once by the
tokenizer, and the ids are put together from there.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from faultline.llm.words import LONG_WORD, digests, power_tables

PIECE_CHARS = 500_000
CACHED_CUTS = 300_000

_OTHER, _LETTER, _NUMBER, _SPACE, _UNSURE = range(5)
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _quick_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The same byte-pair merges for the quicker encoder; ids rise in the order of the merges."""
    # The vocabulary writes bytes as printable characters: those below as themselves, the rest from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    as_byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(map(as_byte.__getitem__, token)): n for token, n in json.loads(vocabulary)["model"]["vocab"].items() if set(token) <= as_byte.keys()}
    return tiktoken.Encoding("cuts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


@cache
def _classes() -> np.ndarray:
    """The class of each code point up to U+FFFF.

    Unsure are those that Unicode versions class differently; everything above is unsure too.
    """
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.full(0x10001, _UNSURE, np.uint8)
    for point in range(0x10000):
        now, before = (data.category(chr(point)) for data in (unicodedata, unicodedata.ucd_3_2_0))
        if before != "Cn" and now[0] == before[0]:
            table[point] = kinds.get(now[0], _OTHER)
    table[_WHITE] = _SPACE
    return table


def _cut_starts(points: np.ndarray, kinds: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Flags of the characters at which the tokenizer's split pattern begins a new cut."""
    first = np.zeros(len(points), bool)
    first[begins] = True
    starts = first.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word stands alone, or joins the word if it is a plain space.
    after_space = np.flatnonzero(starts[1:] & ~first[1:] & (kinds[:-1] == _SPACE)) + 1
    starts[after_space - 1] = True
    starts[after_space] = points[after_space - 1] != 0x20
    # An apostrophe that begins a cut takes the ending of an English contraction.
    padded, bounds = np.append(points, [0, 0, 0]), np.append(first, [True, True, True])
    quote = np.flatnonzero(starts & (points == 0x27))
    quote = quote[~bounds[quote + 1]]
    one = quote[np.isin(padded[quote + 1], [ord(c) for c in "stmd"])]
    pair = padded[quote + 1] * 256 + padded[quote + 2]
    two = quote[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & ~bounds[quote + 2]]
    for place, size in ((one, 2), (two, 3)):
        starts[place + 1] = False
        starts[place[place + size < len(points)] + size] = True
    return starts


@cache
def text_encoder(vocabulary: str) -> TextEncoder:
    """One encoder for all tasks of a process."""
    return TextEncoder(vocabulary)


class TextEncoder:
    """Encodes texts like `tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._quick = _quick_encoding(vocabulary)
        (self._line_end,) = self._quick.encode_ordinary("\n")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._flat, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield the ids (uint32) of every text in order."""
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= PIECE_CHARS):
                size += len(texts[last])
                last += 1
            yield from self._encode_piece(texts[first:last])
            first = last

    def _encode_piece(self, texts: list[str]) -> Iterator[np.ndarray]:
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        kinds = _classes()[np.minimum(points, 0x10000)]
        unsure = np.searchsorted(np.flatnonzero(kinds == _UNSURE), bounds)
        begins = bounds[:-1][bounds[:-1] < bounds[1:]]
        starts = np.flatnonzero(_cut_starts(points, kinds, begins))
        stops = np.append(starts[1:], len(points))
        power, inverse = power_tables(len(points) + 1)
        running = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points + 1).view(np.uint64) * power[: len(points)], out=running[1:])
        hashes = (running[stops] - running[starts]) * inverse[starts]
        long = np.flatnonzero(stops - starts >= LONG_WORD)
        hashes[long] = digests(points, starts[long], stops[long])
        codes, distinct = pd.factorize(hashes)
        example = np.empty(len(distinct), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        number = self._numbers(distinct, points, starts[example], stops[example])
        cut = number[codes] if len(codes) else codes
        begin, size = self._ends[cut], self._ends[cut + 1] - self._ends[cut]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self._flat[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        token_bounds = ends[np.searchsorted(starts, bounds)]
        for k, text in enumerate(texts):
            if unsure[k] < unsure[k + 1] or any(s in text for s in self._special):
                yield np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[token_bounds[k] : token_bounds[k + 1]]

    def _numbers(self, hashes: np.ndarray, points: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The number under which each cut's ids are kept; new cuts are encoded first."""
        if len(self._known) > CACHED_CUTS:
            self._forget()
        keys = hashes.tolist()
        new = np.flatnonzero([h not in self._known for h in keys])
        size = stops[new] - starts[new]
        white = _classes()[np.minimum(points[stops[new] - 1], 0x10000)] == _SPACE
        new, size = np.concatenate([new[~white], new[white]]), np.concatenate([size[~white], size[white]])
        # All new cuts but white space are encoded as lines of one text.
        lines = int((~white).sum())
        ends = np.cumsum(size[:lines] + 1)
        text = np.full(ends[-1] if lines else 0, 0x0A, np.uint32)
        place = np.arange(int(size[:lines].sum()))
        within = place - np.repeat(np.cumsum(size[:lines]) - size[:lines], size[:lines])
        text[place + np.repeat(np.arange(lines), size[:lines])] = points[np.repeat(starts[new[:lines]], size[:lines]) + within]
        ids = self._quick.encode_to_numpy(text.tobytes().decode("utf-32-le", "surrogatepass"), disallowed_special=())
        breaks = np.flatnonzero(ids == self._line_end)
        spaces = ["".join(map(chr, points[starts[k] : stops[k]])) for k in new[lines:]]
        coded = [c.ids for c in self._tokenizer.encode_batch_fast(spaces, add_special_tokens=False)]
        sizes = np.concatenate([np.diff(breaks, prepend=-1) - 1, np.fromiter(map(len, coded), np.int64, len(coded))])
        self._known.update(zip((keys[k] for k in new.tolist()), range(len(self._known), len(self._known) + len(new))))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        self._flat = np.concatenate([self._flat, np.delete(ids, breaks), np.array([i for c in coded for i in c], np.uint32)])
        return np.fromiter(map(self._known.__getitem__, keys), np.int64, len(keys))
