"""Hashes of words and shingles, for a whole Arrow batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.Generator(np.random.PCG64(7919))
#: A random value for each byte; A-Z have those of a-z.
VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
VALUES[65:91] = VALUES[97:123]
BLANK = np.zeros(256, bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True
#: Odd factors for the places within a word.
FACTORS = _random.integers(0, 2**63, 1 << 12, dtype=np.uint64) | np.uint64(1)
#: Bytes that are hashed at once, to keep the arrays in the processor's cache.
SLICE = 1 << 19


def mixed(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset :] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, ends, tails) for some rows after the others: all their words' hashes, where each row's words end, and each word's last bytes.

    Words are runs of characters other than ASCII white space; A-Z count as
    a-z. A tail is a number made of the last three bytes.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[row] : offsets[last]]
        bounds = offsets[row : last + 1] - offsets[row]
        word = ~BLANK[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = bounds[:-1][bounds[:-1] < len(part)]
        begins[inner] = word[inner]
        starts = np.flatnonzero(begins)
        if len(starts):
            place = np.arange(len(part)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
            values = VALUES[part] * (FACTORS[place & (len(FACTORS) - 1)] + (place >> 12).astype(np.uint64) * np.uint64(2))
            values[~word] = 0
            hashes = mixed(np.add.reduceat(values, starts))
            lasts = starts + np.add.reduceat(word, starts, dtype=np.int64) - 1
            tails = VALUES[part[lasts]]
            for back in (1, 2):
                at = np.maximum(lasts - back, 0)
                tails = tails + np.where(lasts - back >= starts, VALUES[part[at]] * FACTORS[back], 0)
        else:
            hashes = tails = np.zeros(0, np.uint64)
        yield hashes, np.searchsorted(starts, bounds[1:]), tails
        row = last


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``words``-word shingles as sorted hashes.

    A text with fewer words has its whole sequence as one shingle, a text
    without words has none.
    """
    factors = FACTORS[:words]
    for hashes, ends, _ in word_hashes(texts):
        begin = 0
        for end in ends:
            own = hashes[begin:end]
            begin = end
            n = max(1, len(own) - words + 1) if len(own) else 0
            total = np.zeros(n, np.uint64)
            for k in range(min(words, len(own))):
                total += own[k : k + n] * factors[k]
            yield np.unique(mixed(total))
