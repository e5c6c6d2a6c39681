"""Suffix arrays by induced sorting, and permuted common prefixes, a bucket at a time in numpy."""

from __future__ import annotations

import numpy as np


def _common(words: np.ndarray, one: np.ndarray, other: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Length of the common prefix at each pair of positions, exact below ``limit``; ``words``
    has the 8 bytes from every position on."""
    length = np.zeros(len(one), dtype=np.int64)
    open_ = np.arange(len(one))
    limit = np.broadcast_to(limit, len(one))
    while len(open_):
        differ = words[one[open_] + length[open_]] ^ words[other[open_] + length[open_]]
        low = differ & (~differ + np.uint64(1))  # lowest differing bit: 0 if all 8 bytes agree
        length[open_] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3)
        open_ = open_[(differ == 0) & (length[open_] < limit[open_])]
    return length


def _classify(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it (the last one is)."""
    n = len(text)
    change = np.append(text[:-1] != text[1:], True)
    after = np.where(change, np.arange(n), n)
    after = np.minimum.accumulate(after[::-1])[::-1]  # the end of the run of equal bytes
    return np.append(text[after[:-1]] < text[np.minimum(after[:-1] + 1, n - 1)], True) | (after == n - 1)


def _induce(text: np.ndarray, smaller: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones (``marks``) in order.

    Buckets are taken from the smallest byte up for larger suffixes, then from the largest byte
    down for smaller ones; what a bucket induces into itself is taken in further waves.
    """
    ups: list[list[np.ndarray]] = [[] for _ in range(256)]
    downs: list[list[np.ndarray]] = [[] for _ in range(256)]

    def hand_on(found: np.ndarray, into: list[list[np.ndarray]], kind: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        letters = text[before]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            into[text[part[0]]].append(part)

    letters = text[marks]
    edges = np.searchsorted(letters, np.arange(257))
    for byte in range(256):
        taken = 0
        while taken < len(ups[byte]):  # grows while larger suffixes of this bucket are found
            wave = ups[byte][taken:]
            taken = len(ups[byte])
            hand_on(np.concatenate(wave), ups, False)
        if edges[byte] < edges[byte + 1]:
            hand_on(marks[edges[byte]:edges[byte + 1]], ups, False)
    for byte in range(255, -1, -1):
        taken = 0
        while taken < len(downs[byte]):
            wave = downs[byte][taken:]
            taken = len(downs[byte])
            hand_on(np.concatenate(wave), downs, True)
        if ups[byte]:
            hand_on(np.concatenate(ups[byte])[::-1], downs, True)
    last = np.array([len(text) - 1])  # the end mark has nothing after it to induce it
    parts = [last]
    for byte in range(256):
        parts += ups[byte]
        if downs[byte]:
            parts.append(np.concatenate(downs[byte])[::-1])
    return np.concatenate(parts)


def _ranks(names: np.ndarray) -> np.ndarray:
    """Rank of each suffix of a string of names, by naming ever longer runs from pairs."""
    step = 1
    while len(names) and names.max() + 1 < len(names):
        follow = np.zeros_like(names)
        follow[:-step] = names[step:] + 1
        _, names = np.unique(names * (len(names) + 1) + follow, return_inverse=True)
        step *= 2
    return names


def _words(text: np.ndarray) -> np.ndarray:
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    return np.ndarray((len(text) + 8,), dtype="<u8", buffer=padded.data, strides=(1,))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order.

    ``text`` is an array of bytes that ends with its only 0. Suffixes are classified, the
    leftmost-smaller substrings are sorted by inducing and named, the string of names is sorted
    by naming pairs recursively, and the rest is induced from that.
    """
    smaller = _classify(text)
    marks = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(marks) < 2:
        return _induce(text, smaller, marks)
    rough = _induce(text, smaller, marks[np.argsort(text[marks], kind="stable")])
    marked = np.zeros(len(text), bool)
    marked[marks] = True
    rough = rough[marked[rough]]
    size = np.zeros(len(text), np.int64)
    size[marks] = np.append(np.diff(marks) + 1, 1)
    one, other = rough[:-1], rough[1:]
    same = size[one] == size[other]
    same[same] = _common(_words(text), one[same], other[same], size[one[same]]) >= size[one[same]]
    name = np.zeros(len(text), np.int64)
    name[rough] = np.cumsum(np.append(0, ~same))
    order = np.empty(len(marks), np.int64)
    order[_ranks(name[marks])] = marks
    return _induce(text, smaller, order)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how long a prefix its suffix shares with the one before it in order.

    Where the bytes before the two agree, the value is one less than at the position before, so
    only the other positions are compared.
    """
    before = np.zeros(len(text), np.int64)
    before[order[1:]] = order[:-1]
    first = order[0]
    previous = text[np.maximum(before, 1) - 1]
    fresh = np.append(True, text[:-1] != previous[1:]) | (before == 0)
    fresh[first] = True
    if first + 1 < len(text):
        fresh[first + 1] = True
    at = np.flatnonzero(fresh)
    found = _common(_words(text), at, before[at], len(text))
    found[at == first] = 0
    runs = np.diff(at, append=len(text))
    return np.repeat(found + at, runs) - np.arange(len(text))


def repeated_windows(text: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes from each position on occur at another position as well."""
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order] >= size
    repeated = np.zeros(len(text), bool)
    repeated[order] = shared | np.append(shared[1:], False)
    return repeated
