"""Word shingles of many texts at once, as hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed in groups of about so many bytes, which bounds the arrays.
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Inverse of the (odd) base modulo 2^64.
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# ASCII letters, digits and the underscore make words, and so does every byte
# of a character outside ASCII.
_WORD = np.array([chr(b).isalnum() or b == 95 or b >= 128 for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive lower-cased texts with the place of the first, about ``CHUNK_BYTES`` each."""
    start, size, group = 0, 0, []
    for place, text in enumerate(texts):
        data = text.lower().encode("utf-8", "surrogatepass")
        if group and size + len(data) > CHUNK_BYTES:
            yield start, group
            start, size, group = place, 0, []
        group.append(data)
        size += len(data) + 1
    if group:
        yield start, group


class WordHasher:
    """Hashes all words of a chunk; keeps the powers it needs between chunks."""

    def __init__(self):
        self.powers = self.inverses = np.ones(0, np.uint64)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and the place of its text."""
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        if len(self.powers) < len(data):
            size = max(len(data), 2 * CHUNK_BYTES)
            self.powers = np.cumprod(np.full(size, _BASE))
            self.inverses = np.cumprod(np.full(size, _INVERSE))
        inside = _WORD[data]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        terms = np.where(inside, data, 0).astype(np.uint64) * self.powers[: len(data)]
        hashes = np.add.reduceat(terms, starts) * self.inverses[starts]
        begins = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
        return mix(hashes), np.searchsorted(begins, starts, side="right") - 1

    def beginnings(self, texts: list[bytes], sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each word (first column) and of its first so many bytes; its text.

        A word without that many bytes has a 0 there.
        """
        words, text = self.words(texts)
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        inside = _WORD[data]
        starts = np.flatnonzero(inside & ~np.append([False], inside[:-1]))
        ends = np.flatnonzero(~inside & np.append([False], inside[:-1]))
        terms = np.where(inside, data, 0).astype(np.uint64) * self.powers[: len(data)]
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(terms))
        out = np.zeros((len(words), len(sizes) + 1), np.uint64)
        out[:, 0] = words
        for column, size in enumerate(sizes, 1):
            long = ends - starts >= size
            begin = starts[long]
            out[long, column] = mix((sums[begin + size] - sums[begin]) * self.inverses[begin] + np.uint64(size))
        return out, text

    def shingles(self, texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct shingles of ``size`` words: text, hash and count, in order of the texts.

        A text with fewer words has one shingle of all its words; a text
        without words has none.
        """
        words, text = self.words(texts)
        count = len(words)
        words = np.append(words, np.zeros(size, np.uint64))
        places = np.append(text, np.full(size, -1))
        total = np.zeros(count, np.uint64)
        for step in range(size):
            same = places[step : step + count] == text
            total = total * _BASE + np.where(same, words[step : step + count], np.uint64(step + 1))
        # Full shingles, and the first word's where the text is shorter than one.
        keep = same | (text != np.append([-1], text[:-1]))
        # One number holds the text's place and 44 bits of the shingle, which sorts fast.
        keys = text[keep].astype(np.uint64) << np.uint64(44) | mix(total[keep]) >> np.uint64(20)
        keys.sort()
        distinct = np.flatnonzero(np.append([True], keys[1:] != keys[:-1])[: len(keys)])
        counts = np.diff(np.append(distinct, len(keys)))
        keys = keys[distinct]
        return (keys >> np.uint64(44)).astype(np.int64), mix(keys & np.uint64((1 << 44) - 1)), counts
