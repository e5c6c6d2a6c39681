"""Counting quotient filters: compact, exact counters of phrases given as word numbers.

A phrase's word numbers are packed into one integer, and all but the last word are scattered by a
reversible permutation. Sorted, the leading bits (the quotient) are nearly consecutive and cost two
bits an entry; only the rest of the integer (the remainder) is stored. As the permutation can be
reversed and remainders are kept in full, a filter loses nothing, and filters are merged like sorted
lists. Phrases that differ in the last word alone are neighbours, so the shorter phrase's count is
their sum.

Integers of over 64 bits are held as several columns of up to 64 bits, highest first.
"""

from __future__ import annotations

import numpy as np

ODD = 0x9E3779B97F4A7C15
Entries = tuple[list[np.ndarray], np.ndarray]  # columns of sorted distinct integers, and their counts


def widths(length: int, bits: int) -> list[int]:
    """Bits of each column for phrases of ``length`` words with numbers of up to ``bits`` bits."""
    fit = 64 // bits
    return [bits * min(fit, length - i) for i in range(0, length, fit)]


def leading(length: int, bits: int) -> int:
    """Bits of the first column that the last word has no part in."""
    sizes = widths(length, bits)
    return sizes[0] - (bits if len(sizes) == 1 else 0)


def _mask(width: int) -> np.uint64:
    return np.uint64((1 << width) - 1)


def _times(numbers: np.ndarray, width: int, odd: int) -> np.ndarray:
    return (numbers * np.uint64(odd)) & _mask(width)


def _forth(numbers: np.ndarray, width: int) -> np.ndarray:
    for _ in range(2):
        numbers = _times(numbers, width, ODD)
        numbers = numbers ^ (numbers >> np.uint64((width + 1) // 2))
    return numbers


def _back(numbers: np.ndarray, width: int) -> np.ndarray:
    for _ in range(2):
        numbers = numbers ^ (numbers >> np.uint64((width + 1) // 2))
        numbers = _times(numbers, width, pow(ODD, -1, 1 << 64))
    return numbers


def _permuted(columns: list[np.ndarray], sizes: list[int], bits: int, turn) -> list[np.ndarray]:
    """Each column with ``turn`` applied to all its words but the phrase's last."""
    last = columns[-1] >> np.uint64(bits) if sizes[-1] > bits else None
    out = [turn(c, w) for c, w in zip(columns[:-1], sizes)]
    if last is not None:
        last = (turn(last, sizes[-1] - bits) << np.uint64(bits)) | (columns[-1] & _mask(bits))
    return [*out, columns[-1] if last is None else last]


def _folded(columns: list[np.ndarray], sizes: list[int], bits: int) -> list[np.ndarray]:
    """The first column mixed with the others, but for the last word; done twice, it is undone."""
    first = columns[0]
    for i, column in enumerate(columns[1:], start=2):
        whole = column if i < len(columns) else column & ~_mask(bits)
        first = first ^ (_times(whole, 64, ODD) >> np.uint64(64 - sizes[0]))
    return [first, *columns[1:]]


def pack(words: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """Phrases, given as one array per place, as scattered integers."""
    sizes, columns, at = widths(len(words), bits), [], 0
    for width in sizes:
        column = np.zeros(len(words[0]), np.uint64)
        for word in words[at:at + width // bits]:
            column = (column << np.uint64(bits)) | word.astype(np.uint64)
        columns.append(column)
        at += width // bits
    return _folded(_permuted(columns, sizes, bits, _forth), sizes, bits)


def unpack(columns: list[np.ndarray], length: int, bits: int) -> np.ndarray:
    """Word numbers of the phrases, a row each."""
    sizes, out = widths(length, bits), []
    for column, width in zip(_permuted(_folded(columns, sizes, bits), sizes, bits, _back), sizes):
        out += [(column >> np.uint64(low)) & _mask(bits) for low in range(width - bits, -1, -bits)]
    return np.stack(out, axis=1).astype(np.int64)


def _summed(columns: list[np.ndarray], counts: np.ndarray) -> Entries:
    """Counts of sorted integers, summed where these are equal."""
    new = np.ones(len(counts), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.add.reduceat(counts, starts) if len(starts) else counts


def count(columns: list[np.ndarray]) -> Entries:
    """Distinct integers in order, with how often they occur."""
    columns = [np.sort(columns[0])] if len(columns) == 1 else [c[np.lexsort(columns[::-1])] for c in columns]
    return _summed(columns, np.ones(len(columns[0]), np.int64))


def merge(parts: list[Entries]) -> Entries:
    columns = [np.concatenate(c) for c in zip(*[p[0] for p in parts])]
    order = np.lexsort(columns[::-1])
    return _summed([c[order] for c in columns], np.concatenate([p[1] for p in parts])[order])


def shorter(entries: Entries, bits: int) -> Entries:
    """The phrases without their last word (0 in its place), with the sums of their counts."""
    columns, counts = entries
    return _summed([*columns[:-1], columns[-1] & ~_mask(bits)], counts)


def split(entries: Entries, sizes: list[int], step: int) -> list[tuple[int, Entries]]:
    """The entries by the first ``step`` bits of their integers."""
    if not step:
        return [(0, entries)]
    columns, counts = entries
    part = (columns[0] >> np.uint64(sizes[0] - step)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    return [(int(part[a]), ([c[a:b] for c in columns], counts[a:b])) for a, b in zip(cuts, cuts[1:])]


def _low_bits(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each number, without gaps."""
    bits = np.unpackbits(numbers.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits[:, 64 - width:]).tobytes()


def encode(entries: Entries, sizes: list[int], step: int) -> bytes:
    """Entries that agree in the first ``step`` bits of their integers as a filter.

    Stored are those bits, which quotients occur, where each quotient's run ends, the remainders,
    which counts exceed one, and those counts: a byte each, the largest in full behind.
    """
    columns, counts = entries
    left = sizes[0] - step
    quotient = min(left, int(len(counts)).bit_length())
    own = (columns[0] & _mask(left)) >> np.uint64(left - quotient)
    seen = np.zeros(1 << quotient, bool)
    seen[own.astype(np.int64)] = True
    more = counts[counts > 1]
    return b"".join([np.array([len(counts), quotient, int(columns[0][0]) >> left], "<i8").tobytes(),
                     np.packbits(seen).tobytes(), np.packbits(np.append(own[1:] != own[:-1], True)).tobytes(),
                     _low_bits(columns[0], left - quotient), *[_low_bits(c, w) for c, w in zip(columns[1:], sizes[1:])],
                     np.packbits(counts > 1).tobytes(), np.minimum(more, 255).astype(np.uint8).tobytes(),
                     more[more >= 255].astype("<i8").tobytes()])


def decode(data: bytes, sizes: list[int], step: int) -> Entries:
    """Reverses :func:`encode`."""
    number, quotient, head = (int(x) for x in np.frombuffer(data, "<i8", 3))
    at, left = 24, sizes[0] - step

    def take(bits: int) -> np.ndarray:
        nonlocal at
        start, at = at, at + (bits + 7) // 8
        return np.unpackbits(np.frombuffer(data, np.uint8, at - start, start), count=bits)

    def numbers(width: int) -> np.ndarray:
        bits = np.zeros((number, 64), np.uint8)
        bits[:, 64 - width:] = take(number * width).reshape(number, width)
        return np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)

    seen, ends = np.flatnonzero(take(1 << quotient)), np.flatnonzero(take(number))
    own = np.repeat(seen, np.diff(ends, prepend=-1)).astype(np.uint64)
    first = numbers(left - quotient) | (own << np.uint64(left - quotient)) | np.uint64(head << left)
    columns = [first, *[numbers(w) for w in sizes[1:]]]
    counts = np.ones(number, np.int64)
    more = np.flatnonzero(take(number))
    few = np.frombuffer(data, np.uint8, len(more), at).astype(np.int64)
    few[few == 255] = np.frombuffer(data, "<i8", offset=at + len(more))
    counts[more] = few
    return columns, counts
