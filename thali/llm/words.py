"""Words of Arrow text columns as NumPy arrays of positions and 64-bit fingerprints.

Spark hands a task its rows in Arrow batches. The helpers here cut a batch into
slices of a few megabytes, find the words of all texts of a slice at once and
fingerprint them, so that per-word work never runs in a Python loop and the
memory a task needs follows the slice (or the longest single text), not the
batch. Texts are always read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Rows of a slice: twelve bits, so that a row number fits beside a fingerprint.
SLICE_ROWS = 1 << 12

#: Fingerprints are polynomials of the bytes modulo two primes. (Modulo a power of two, long regular texts collide.)
_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = (1_482_907_561, 1_906_354_877)
#: Texts of up to this length can be summed before they are reduced.
_SHORT = 1 << 23
_powers = [np.ones((2, 1), np.uint64) for _ in _PRIMES]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_plain_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

_SPACES = [0x20, *range(0x09, 0x0E)]
#: Bytes that belong to words separated by white space.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[_SPACES] = 0
#: Bytes that belong to words made of letters: A-Z, a-z and all of non-ASCII text.
LETTERS = np.zeros(256, np.uint8)
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1] = LETTERS[128:] = 1
#: Words of letters and digits.
ALPHANUMERIC = LETTERS.copy()
ALPHANUMERIC[ord("0"):ord("9") + 1] = 1
#: The same, with runs of other visible characters as words of a second kind.
WORDS_AND_SIGNS = np.where(ALPHANUMERIC > 0, 1, 2 * NOT_SPACE).astype(np.uint8)
#: A-Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """For each prime, the powers of its base and of the base's inverse."""
    for k, (prime, base) in enumerate(zip(_PRIMES, _BASES)):
        while _powers[k].shape[1] < n:
            size = _powers[k].shape[1]
            step = np.array([[pow(base, size, prime)], [pow(base, -size, prime)]], np.uint64)
            _powers[k] = np.concatenate((_powers[k], _powers[k] * step % np.uint64(prime)), axis=1)
    return _powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the fingerprint of any byte range."""
    sums, values = np.zeros((2, len(data) + 1), np.uint64), data.astype(np.uint64) + np.uint64(1)
    for own, prime, powers in zip(sums, _PRIMES, _powers_to(len(data) + 1)):
        terms = values * powers[0, :len(data)]
        np.cumsum(terms if len(data) <= _SHORT else terms % np.uint64(prime), out=own[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges ``[start, end)``; equal bytes give equal values."""
    first, second = ((own[end] - own[start]) % np.uint64(prime) * powers[1, start] % np.uint64(prime)
                     for own, prime, powers in zip(sums, _PRIMES, _powers_to(sums.shape[1])))
    return mix(first << np.uint64(32) | second)


def _plain_powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _plain_powers
    if len(_plain_powers[0]) < n:
        steps = np.ones((2, max(n, SLICE_BYTES + 1)), np.uint64)
        steps[:, 1:] = np.array([[_BASE], [_BASE_INVERSE]], np.uint64)
        _plain_powers = tuple(np.cumprod(steps, axis=1))
    return _plain_powers


def plain_sums(data: np.ndarray) -> np.ndarray:
    """As ``prefix_sums`` but modulo 2^64, for ranges of a few hundred bytes at every place of a text."""
    forward, _ = _plain_powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:len(data)], out=sums[1:])
    return sums


def plain_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """As ``span_hashes``, of ``plain_sums``."""
    return mix((sums[end] - sums[start]) * _plain_powers_to(len(sums))[1][start])


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes one after the other, and where each begins."""
    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def row_ranges(lengths: np.ndarray, max_bytes: int = SLICE_BYTES):
    """Cut rows of the given byte lengths into ranges of about ``max_bytes``; no row is cut."""
    ends = np.concatenate(([0], np.cumsum(lengths)))
    row = 0
    while row < len(lengths):
        end = int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, len(lengths))
        yield row, end
        row = end


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; NULL reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES):
    """The rows of a text column as ``Texts`` of about ``max_bytes``; a longer text makes its own."""
    data, offsets = text_column(column)
    for row, end in row_ranges(np.diff(offsets), max_bytes):
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])


@dataclass
class Words:
    """All words of a slice in order: row within the slice, byte range, fingerprint.

    ``bounds[r]:bounds[r + 1]`` are the words of row ``r``; ``sums`` gives
    fingerprints of other byte ranges through ``span_hashes``.
    """
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray


def words(texts: Texts, members: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER) -> Words:
    """The maximal runs of bytes of one non-zero kind in ``members``, fingerprinted after mapping bytes by ``fold``."""
    kind = members[texts.data]
    edge = np.zeros(len(kind) + 1, bool)
    edge[texts.offsets] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    start = np.flatnonzero((kind > 0) & edge[:-1])
    end = np.flatnonzero((kind > 0) & edge[1:]) + 1
    sums = prefix_sums(fold[texts.data])
    bounds = np.searchsorted(start, texts.offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(row, start, end, span_hashes(sums, start, end), bounds, sums)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, fingerprint)`` of every run of ``size`` words, in order.

    A row of fewer words gives its whole sequence as one; a row without words
    gives none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)

    def chained(first: np.ndarray, length: int) -> np.ndarray:
        total = w.hash[first]
        for k in range(1, length):
            total = total * step + w.hash[first + k]
        return mix(total + np.uint64(length))

    first = np.arange(max(0, len(w.row) - size + 1))
    first = first[w.row[first] == w.row[first + size - 1]]
    rows, values = [w.row[first]], [chained(first, size)]
    counts = np.diff(w.bounds)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            rows.append(short)
            values.append(chained(w.bounds[short], length))
    row, value = np.concatenate(rows), np.concatenate(values)
    if len(rows) > 1:
        order = np.argsort(row, kind="stable")
        row, value = row[order], value[order]
    return row, value


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 52-bit fingerprints of each row, sorted by row and value."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)
