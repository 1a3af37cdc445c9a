"""Suffix arrays by induced sorting, and common prefixes in text order.

Only the leftmost smaller suffixes (those that sort before their right
neighbour, but not their left one) are sorted; all others follow from them in
two linear passes over the buckets of first bytes. A pass takes a bucket in
waves, each being all suffixes induced by the wave before, so that it is a few
array operations rather than one step per suffix.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix: does it sort before the one to its right? The last does not."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    if not len(change):
        return np.zeros(n, bool)
    following = np.searchsorted(change, np.arange(n))
    rising = np.append(text[change] < text[change + 1], False)
    return rising[following]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    n, letters = len(text), 256
    by_letter = leftmost[np.argsort(text[leftmost], kind="stable")]
    bounds = np.searchsorted(text[by_letter], np.arange(letters + 1))
    larger_parts: list[list[np.ndarray]] = [[] for _ in range(letters)]
    larger_parts[text[-1]].append(np.array([n - 1]))

    def deal(found: np.ndarray, parts: list[list[np.ndarray]]) -> None:
        order = np.argsort(text[found], kind="stable")
        found = found[order]
        heads = np.flatnonzero(np.diff(text[found], prepend=-1))
        for part in np.split(found, heads[1:]) if len(found) else ():
            parts[text[part[0]]].append(part)

    larger: list[np.ndarray] = []
    for c in range(letters):
        wave, sorted_part = larger_parts[c], []
        while wave:
            now = np.concatenate(wave)
            sorted_part.append(now)
            before = now[now > 0] - 1
            before = before[~smaller[before]]
            same = text[before] == c
            deal(before[~same], larger_parts)
            wave = [before[same]] if same.any() else []
        larger.append(np.concatenate(sorted_part) if sorted_part else np.zeros(0, np.int64))
        deal(by_letter[bounds[c] : bounds[c + 1]] - 1, larger_parts)

    # From the right, parts are gathered in falling order and turned at the end.
    smaller_parts: list[list[np.ndarray]] = [[] for _ in range(letters)]
    done: list[np.ndarray] = []
    for c in reversed(range(letters)):
        wave, sorted_part = smaller_parts[c], []
        while wave:
            now = np.concatenate(wave)
            sorted_part.append(now)
            before = now[now > 0] - 1
            before = before[smaller[before]]
            same = text[before] == c
            deal(before[~same], smaller_parts)
            wave = [before[same]] if same.any() else []
        done += sorted_part
        falling = larger[c][::-1]
        done.append(falling)
        before = falling[falling > 0] - 1
        deal(before[smaller[before]], smaller_parts)
    return np.concatenate(done)[::-1]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes of the bytes ``data``, ordered by at least ``depth`` bytes."""
    text = data.astype(np.int16)
    smaller = _smaller_than_next(text)
    is_leftmost = smaller.copy()
    is_leftmost[0] = False
    is_leftmost[1:] &= ~smaller[:-1]
    leftmost = np.flatnonzero(is_leftmost)
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    order = _induce(text, smaller, leftmost)
    order = order[is_leftmost[order]]
    # Name the substrings between neighbouring leftmost places; equal ones share a name.
    ends = np.append(leftmost[1:], len(text) - 1)
    end_of = np.zeros(len(text), np.int64)
    end_of[leftmost] = ends
    lengths = end_of[order] - order + 1
    new = np.ones(len(order), bool)
    equal = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    step, live = 0, equal
    while len(live):
        ended = step >= lengths[live]
        new[live[ended]] = False
        live = live[~ended]
        live = live[text[order[live] + step] == text[order[live - 1] + step]]
        step += 1
    names = np.zeros(len(text), np.int64)
    names[order] = np.cumsum(new)
    ranks = names[leftmost]
    # Sort the shorter text of names by doubling the number of names compared; each spans a byte at least.
    span = 1
    while span < depth and ranks.max() < len(ranks):
        following = np.concatenate([ranks[span:], np.zeros(min(span, len(ranks)), np.int64)])[: len(ranks)]
        ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)[1] + 1
        span *= 2
    return _induce(text, smaller, leftmost[np.argsort(ranks, kind="stable")])


def repeats_before(data: np.ndarray, order: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which ``starts`` (a mask) begin ``length`` bytes that also begin at another start.

    ``order`` is the suffix array. The common prefix of each suffix with the
    one sorted before it is compared in text order, eight bytes at a time.
    """
    order = order[starts[order]]
    previous = np.full(len(data), -1)
    previous[order[1:]] = order[:-1]
    here = np.flatnonzero(previous >= 0)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    for at in [*range(0, length - 8, 8), length - 8]:
        here = here[(words[here + at] == words[previous[here] + at]).all(1)]
    found = np.zeros(len(data), bool)
    found[here] = True
    found[previous[here]] = True
    return found
