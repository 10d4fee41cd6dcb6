"""Suffix arrays by induced sorting, and common prefixes of neighbours by comparing hashes, on numpy arrays."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)


def prefix_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hashes of a text and the powers to compare spans with (see ``span_hashes``)."""
    powers = np.cumprod(np.full(len(text) + 1, _BASE))
    values = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:-1])]), powers


def span_hashes(hashes: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of text[start:end], equal for equal content wherever it stands."""
    running, powers = hashes
    out = (running[end] - running[start]) * powers[len(powers) - 1 - start]
    return out ^ (out >> np.uint64(31))


def _deal(at: np.ndarray, text: np.ndarray, wanted: np.ndarray, queues: list[list[np.ndarray]]) -> None:
    """Append the predecessors of ``at`` that are of the wanted type to the queues of their characters."""
    before = at[at > 0] - 1
    before = before[wanted[before]]
    if len(before):
        chars = text[before]
        order = np.argsort(chars, kind="stable")
        before, chars = before[order], chars[order]
        cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        for part, char in zip(np.split(before, cuts), chars[np.append(0, cuts)], strict=True):
            queues[char].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, n_chars: int) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost-smaller ones."""
    larger = ~smaller
    seeds: list[list[np.ndarray]] = [[] for _ in range(n_chars)]
    order = np.argsort(text[leftmost], kind="stable")
    ends = np.searchsorted(text[leftmost][order], np.arange(n_chars + 1))
    lows: list[list[np.ndarray]] = [[] for _ in range(n_chars)]
    for char in range(n_chars):
        done = 0
        while done < len(lows[char]):
            _deal(lows[char][done], text, larger, lows)
            done += 1
        _deal(leftmost[order[ends[char] : ends[char + 1]]], text, larger, lows)
    seeds[0].append(np.array([len(text) - 1]))
    for char in reversed(range(n_chars)):
        done = 0
        while done < len(seeds[char]):
            _deal(seeds[char][done], text, smaller, seeds)
            done += 1
        for part in reversed(lows[char]):
            _deal(part[::-1], text, smaller, seeds)
    return np.concatenate([x for char in range(n_chars) for x in (*lows[char], *(s[::-1] for s in reversed(seeds[char])))])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` characters at least.

    ``text`` holds small non-negative integers. Suffixes are classified as smaller or larger than their
    successor; the leftmost smaller ones cut the text into pieces, which are sorted by inducing, named,
    and sorted again as a text of names; all other suffixes follow from their order in linear time.
    """
    text = np.append(text.astype(np.int64) + 1, 0)
    n_chars, n = int(text.max()) + 1, len(text)
    step = np.sign(np.diff(text))
    told = np.where(step != 0, np.arange(n - 1), n - 1)
    told = np.minimum.accumulate(told[::-1])[::-1]
    smaller = np.append(step[np.minimum(told, n - 2)] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    pieces = _induce(text, smaller, leftmost, n_chars)
    pieces = pieces[is_leftmost[pieces]]
    number = np.zeros(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    ends = np.minimum(np.append(leftmost[1:], n - 1) + 1, n)[number[pieces]]
    content = span_hashes(prefix_hashes(text), pieces, ends)
    new = (content[1:] != content[:-1]) | (np.diff(ends - pieces) != 0)
    names = np.zeros(len(leftmost), np.int64)
    names[number[pieces]] = np.concatenate([[0], np.cumsum(new)])
    # The text of names has a large alphabet, so it is sorted by doubling; pieces advance by two or more.
    width = 1
    while width * 2 <= depth * 2 and names.max(initial=0) + 1 < len(names):
        after = np.append(names[width:] + 1, np.zeros(min(width, len(names)), np.int64))[: len(names)]
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        width *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")], n_chars)[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each start in ``order``, the characters it shares with the start before it, up to ``most``.

    All starts must have ``most`` characters after them.
    """
    hashes = prefix_hashes(text)
    low, high = np.zeros(len(order) - 1, np.int64), np.full(len(order) - 1, most)
    while (low < high).any():
        half = (low + high + 1) // 2
        same = span_hashes(hashes, order[1:], order[1:] + half) == span_hashes(hashes, order[:-1], order[:-1] + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return np.append(0, low)
