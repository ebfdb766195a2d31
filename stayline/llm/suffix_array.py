"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are classed by whether the next one is larger.  The leftmost
smaller ones (LMS) are sorted first, by the substrings between them and,
where these repeat, recursively by pairs of ranks; all other suffixes then
follow from them in one pass up and one pass down the first characters.
"""

from __future__ import annotations

import numpy as np

from stayline.llm.hashing import substring_hashes


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last counts as smaller."""
    n = len(text)
    differs = np.append(text[:-1] != text[1:], True)
    at = np.where(differs, np.arange(n), n)
    at = np.minimum.accumulate(at[::-1])[::-1]  # next place where the character changes
    rises = np.append(text[:-1] < text[1:], True)
    return rises[at]


def _spread(found: np.ndarray, first: np.ndarray, lists: list[list[np.ndarray]]) -> None:
    """Append positions to the list of their first character, keeping their order."""
    order = np.argsort(first, kind="stable")
    found, first = found[order], first[order]
    cuts = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1).tolist(), len(found)]
    for a, b in zip(cuts, cuts[1:]):
        lists[first[a]].append(found[a:b])


def _induce(text: np.ndarray, wanted: np.ndarray, characters: range, lists: list[list[np.ndarray]],
            others: list[np.ndarray]) -> list[np.ndarray]:
    """One pass: every suffix in order passes on the one before it if that is of the wanted type."""
    done: list[np.ndarray] = [others[0][:0]] * len(lists)
    for c in characters:
        waves = lists[c]
        wave = np.concatenate(waves) if waves else others[0][:0]
        whole = []
        while len(wave):  # a run of one character extends its own bucket
            whole.append(wave)
            before = wave[wave > 0] - 1
            wave = before[wanted[before] & (text[before] == c)]
        done[c] = np.concatenate(whole) if whole else wave
        scan = np.concatenate([done[c], others[c]])
        before = scan[scan > 0] - 1
        before = before[wanted[before] & (text[before] != c)]
        if len(before):
            _spread(before, text[before], lists)
    return done


def _from_lms(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    size = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(size)]
    _spread(lms, text[lms], seeds)
    none = lms[:0]
    seeds_flat = [np.concatenate(s) if s else none for s in seeds]
    larger = _induce(text, ~smaller, range(size), [[] for _ in range(size)], seeds_flat)
    downward: list[list[np.ndarray]] = [[] for _ in range(size)]
    downward[text[-1]].append(np.array([len(text) - 1]))
    small = _induce(text, smaller, range(size - 1, -1, -1), downward, [a[::-1] for a in larger])
    return np.concatenate([part for c in range(size) for part in (larger[c], small[c][::-1])])


def rank_names(names: np.ndarray, covered: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, telling apart at least ``depth`` characters.

    Each name stands for ``covered`` characters or more; names are replaced
    by the rank of the pair they form with the next, until all differ.
    """
    if covered >= depth or int(names.max()) + 1 == len(names):
        return names
    reach = covered // 2
    following = np.zeros_like(names)
    following[:-reach] = names[reach:] + 1
    _, pairs = np.unique(names * (len(names) + 1) + following, return_inverse=True)
    return rank_names(pairs, covered * 2, depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of their suffixes' first ``depth`` characters or more.

    ``text`` (uint8) must end with a 0 that occurs nowhere else.
    """
    smaller = _smaller_than_next(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        order = _from_lms(text, smaller, lms)
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        order = order[is_lms[order]]
        ends = np.append(lms[1:] + 1, len(text))
        content = np.empty(len(text), np.uint64)
        content[lms] = substring_hashes(text, lms, ends)
        content = content[order]
        names = np.empty(len(text), np.int64)
        names[order] = np.cumsum(np.append(0, content[1:] != content[:-1]))
        lms = lms[np.argsort(rank_names(names[lms], 2, depth), kind="stable")]
    return _from_lms(text, smaller, lms)


def shares_prefix(text: np.ndarray, order: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each of ``starts`` whether it has ``width`` characters in common with its predecessor in order.

    The common prefixes are compared in text order, eight characters at a
    time; the farthest come first, as few neighbours agree that far.
    """
    before = np.zeros(len(text), np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(width + 8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(padded) - 7,), (1,))
    going = np.flatnonzero(starts != order[0])
    for shift in [width - 8, *range(0, width - 8, 8)]:
        here = starts[going]
        going = going[eight[here + shift] == eight[before[here] + shift]]
    shared = np.zeros(len(starts), bool)
    shared[going] = True
    return shared
