"""Vectorised word hashing over Arrow text columns.

A column of texts arrives as one byte buffer, so words and shingles are
hashed for a whole batch with a few numpy passes instead of a Python loop
per word. Bytes are UTF-8; ``A-Z`` count as ``a-z`` and other letters as they
are. Words are runs of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Bytes hashed at once: bounds working memory whatever the length of a text.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _random_words(seed: int, count: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE = _random_words(11, 256)
_BYTE[65:91] = _BYTE[97:123]
_STEP = _random_words(12, 1)[0]
_PLACE = _random_words(13, SHINGLE_WORDS)


_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of them is uniform."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset at which each row starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def without_punctuation(data: np.ndarray) -> np.ndarray:
    """The same bytes with a space for everything in ASCII but letters and digits."""
    return _LETTERS[data]


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _block_words(data: np.ndarray, rows: np.ndarray, beginnings: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start of every word of one block; a row start also starts a word."""
    letters = np.flatnonzero(~_SPACE[data])
    if not len(letters):
        return np.zeros((1 + len(beginnings), 0), np.uint64), np.zeros(0, np.int64)
    first = np.empty(len(letters), bool)
    first[0] = True
    np.greater(np.diff(letters), 1, out=first[1:])
    inner = np.searchsorted(letters, rows)
    first[inner[inner < len(letters)]] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    values = _BYTE[data[letters]] * _powers(int(lengths.max()))[place]
    hashes = [np.add.reduceat(values, starts)]
    for size in beginnings:
        hashes.append(np.add.reduceat(np.where(place < size, values, 0), starts) + np.uint64(size))
    return mix(np.stack(hashes)), letters[starts]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the index of each row's first word.

    The second array has one entry more than there are rows, so row ``i`` owns
    words ``bounds[i]:bounds[i + 1]``.
    """
    hashes, bounds = word_and_stem_hashes(data, offsets, ())
    return hashes[0], bounds


def word_and_stem_hashes(data: np.ndarray, offsets: np.ndarray,
                         beginnings: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, with a further row of hashes for the first bytes of each word per entry of ``beginnings``."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):  # a block ends behind a space or in front of a row
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            row = offsets[np.searchsorted(offsets, end, "right") - 1]
            cut = max(at + int(spaces[-1]) + 1 if len(spaces) else at, int(row))
            if cut > at:
                end = cut
                break
            end = min(end + BLOCK_BYTES, len(data))
        low, high = np.searchsorted(offsets, [at, end])
        h, s = _block_words(data[at:end], offsets[low:high] - at, beginnings)
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros((1 + len(beginnings), 0), np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes, axis=1), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each run of five words, in order; fewer words count as one run.

    No words give no run.
    """
    n = len(words) - SHINGLE_WORDS + 1
    if not len(words):
        return words
    size = SHINGLE_WORDS if n > 0 else len(words)
    n = max(n, 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += words[i:i + n] * _PLACE[i]
    return mix(out + np.uint64(size))
