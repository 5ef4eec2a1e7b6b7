"""Suffix arrays by induced sorting, with whole buckets induced at once, and permuted common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a text of small non-negative integers, in order; a prefix sorts first."""
    if not len(text):
        return np.zeros(0, np.int64)
    text = np.append(text.astype(np.int32) + 1, 0)
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    rough = induced(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    names = substring_names(text, leftmost, rough[is_leftmost[rough]])
    return induced(text, smaller, leftmost[order_of_ranks(names)])[1:]


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last, a lone sentinel, counts as smaller."""
    change = np.append(np.where(text[:-1] != text[1:], np.arange(len(text) - 1), len(text) - 1), len(text) - 1)
    ends = np.minimum.accumulate(change[::-1])[::-1]
    return (ends == len(text) - 1) | (text[ends] < text[np.minimum(ends + 1, len(text) - 1)])


def induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the given order of the leftmost smaller ones induces."""
    counts = np.bincount(text)
    tails = np.cumsum(counts)
    heads = tails - counts
    out = np.full(len(text), -1, np.int64)
    by_letter = leftmost[np.argsort(text[leftmost], kind="stable")]
    cuts = np.searchsorted(text[by_letter], np.arange(len(counts) + 1))
    ends = heads.copy()

    def place(found: np.ndarray, larger: bool) -> None:
        """Put the suffixes that start one letter before those found into their buckets."""
        before = found[found > 0] - 1
        before = before[smaller[before] != larger]
        letters = text[before]
        order = np.argsort(letters.astype(np.uint16), kind="stable")
        before, letters = before[order], letters[order]
        sizes = np.bincount(letters, minlength=len(counts))
        rank = np.arange(len(before)) - (np.cumsum(sizes) - sizes)[letters]
        if larger:
            out[ends[letters] + rank] = before
            ends[:] += sizes
        else:
            out[ends[letters] - 1 - rank] = before
            ends[:] -= sizes

    letters = np.flatnonzero(counts)
    for c in letters:
        done = heads[c]
        while done < ends[c]:
            upto = ends[c]
            place(out[done:upto], True)
            done = upto
        place(by_letter[cuts[c] : cuts[c + 1]], True)
    first_smaller = ends.copy()
    ends[:] = tails
    for c in letters[::-1]:
        done = tails[c]
        while done > ends[c]:
            upto = ends[c]
            place(out[upto:done][::-1], False)
            done = upto
        place(out[heads[c] : first_smaller[c]][::-1], False)
    out[0] = len(text) - 1
    return out


def substring_names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """A rank for each leftmost smaller substring by text position; equal substrings share a rank."""
    sizes = np.append(np.diff(leftmost), 0) + 1
    size_at = np.zeros(len(text), np.int64)
    size_at[leftmost] = sizes
    same = size_at[ordered[1:]] == size_at[ordered[:-1]]
    left = np.flatnonzero(same)
    for k in range(int(sizes.max())):
        left = left[size_at[ordered[left]] > k]
        if not len(left):
            break
        differ = text[ordered[left] + k] != text[ordered[left + 1] + k]
        same[left[differ]] = False
        left = left[~differ]
    ranks = np.zeros(len(text), np.int64)
    ranks[ordered] = np.concatenate([[0], np.cumsum(~same)])
    return ranks[leftmost]


def order_of_ranks(ranks: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a text of ranks, each pass sorting by twice as many ranks as the one before."""
    step = 1
    while True:
        order = np.argsort(ranks, kind="stable")
        ranked = ranks[order]
        if step >= len(ranks) or (ranked[1:] != ranked[:-1]).all():
            return order
        after = np.zeros(len(ranks), np.int64)
        after[:-step] = ranks[step:] + 1
        pair = ranks * (int(ranks.max()) + 2) + after
        order = np.argsort(pair, kind="stable")
        ranks = np.empty(len(pair), np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        step *= 2


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By text position: the suffix before this one in order (-1 for the first), and how many letters both share.

    Only where the letters before both suffixes differ are letters compared; elsewhere the length is one less than at
    the position before.
    """
    size = len(text)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.zeros(size + 8, np.uint64)
    padded[:size] = text.astype(np.uint64) + np.uint64(1)
    fours = np.zeros(size + 1, np.uint64)
    for k in range(4):
        fours[:] |= padded[k : k + size + 1] << np.uint64(16 * k)
    at = np.arange(size)
    compared = (before <= 0) | (at == 0) | (text[at - 1] != text[np.maximum(before, 1) - 1])
    starts = np.flatnonzero(compared)
    shared = np.zeros(len(starts), np.int64)
    open_ = np.flatnonzero(before[starts] >= 0)
    while len(open_):
        a, b = starts[open_] + shared[open_], before[starts[open_]] + shared[open_]
        differ = fours[np.minimum(a, size)] ^ fours[np.minimum(b, size)]
        whole = (differ == 0) & (a < size) & (b < size)
        part = (differ & np.uint64(0xFFFF) == 0).astype(np.int64)
        part += part * (differ & np.uint64(0xFFFFFFFF) == 0)
        part += (part == 2) * (differ & np.uint64(0xFFFFFFFFFFFF) == 0)
        shared[open_] += np.where(whole, 4, np.where(differ == 0, 0, part))
        open_ = open_[whole]
    run = np.cumsum(compared) - 1
    return before, np.maximum(shared[run] - (at - starts[run]), 0)
