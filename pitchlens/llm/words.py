"""Vectorised word and shingle hashes of whole texts.

A word's hash is a polynomial in its bytes, read off prefix sums over the whole buffer, so a
batch of texts costs a few numpy passes and no work per word. A-Z hash like a-z. Hashes have
64 bits; two different words or shingles share one with odds of about 1 in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.PCG64(20240117).random_raw(256 + 8).astype(np.uint64) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = _RANDOM[:256][_LOWER]
_PLACES = _RANDOM[256:]

#: Bytes that end a word: white space, or all ASCII except letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: bytes, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start byte of each word of `data`, in order. Memory is bounded by the block size."""
    buffer = np.frombuffer(data, np.uint8)
    hashes, starts = [], []
    open_hash, open_start, open_length = None, 0, 0
    for at in range(0, len(buffer), BLOCK_BYTES):
        block = buffer[at:at + BLOCK_BYTES]
        edges = np.flatnonzero(np.diff(separators[block], prepend=True, append=True))
        first, end = edges[0::2], edges[1::2]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _UP[:len(block)], out=sums[1:])
        found = (sums[end] - sums[first]) * _DOWN[first]
        where, length = first + at, end - first
        if open_hash is not None:
            if len(first) and first[0] == 0:
                found[0] = np.uint64((open_hash + int(found[0]) * pow(_BASE, open_length, 1 << 64)) % (1 << 64))
                where[0], length[0] = open_start, length[0] + open_length
            else:
                hashes.append(np.array([open_hash], np.uint64))
                starts.append(np.array([open_start]))
            open_hash = None
        if len(end) and end[-1] == len(block) and at + len(block) < len(buffer):
            open_hash, open_start, open_length = int(found[-1]), int(where[-1]), int(length[-1])
            found, where = found[:-1], where[:-1]
        hashes.append(found)
        starts.append(where)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(starts)


def text_slices(texts: pa.Array, most: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of an Arrow column as UTF-8 bytes, in runs of about `most` bytes; null is empty."""
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        raw = text.as_py()
        raw = b"" if raw is None else raw if isinstance(raw, bytes) else raw.encode("utf-8", "surrogatepass")
        if run and size + len(raw) > most:
            yield first, run
            run, size, first = [], 0, i
        run.append(raw)
        size += len(raw)
    if run:
        yield first, run


def text_words(texts: list[bytes], separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts end to end, and the bounds of each text's words in them."""
    hashes, starts = word_hashes(b"\n".join(texts), separators)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)])


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of `size` words of one text, in order; a shorter text is one shingle."""
    n = len(words)
    if n == 0:
        return words
    if n < size:
        return mix(np.array([(words * _PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)], np.uint64))
    out = words[:n - size + 1] * _PLACES[0]
    for k in range(1, size):
        out += words[k:n - size + 1 + k] * _PLACES[k]
    return mix(out)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """As np.unique, which hashes integers and takes several times as long."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    words, bounds = text_words(texts)
    return [sorted_distinct(shingle_hashes(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
