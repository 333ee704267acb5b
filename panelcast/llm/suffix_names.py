"""Name suffixes by their first 50 bytes with the difference cover of {1, 2} modulo 3."""

from __future__ import annotations

import numpy as np

LENGTH = 50
# Bytes that one character of the first triples covers.
WIDE = 8
PADDING = 4 * LENGTH


def _sorted_names(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows by ``keys``, and for every sorted row the number of its distinct value.

    Keys that fit into 64 bits together are sorted as one number; of more keys, the
    first two are replaced by their rank.
    """
    bits = [int(key.max(initial=0)).bit_length() for key in keys]
    if sum(bits) > 64 and len(keys) > 2:
        order, names = _sorted_names(*keys[:2])
        ranks = np.empty_like(names)
        ranks[order] = names
        return _sorted_names(ranks, *keys[2:])
    if sum(bits) <= 64:
        whole = keys[0].astype(np.uint64)
        for key, size in zip(keys[1:], bits[1:]):
            whole = whole << np.uint64(size) | key.astype(np.uint64)
        keys, order = (whole,), np.argsort(whole)
    else:
        order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    return order, np.cumsum(new)


def _name(at: np.ndarray, size: int, *keys: np.ndarray) -> np.ndarray:
    """Names of the positions ``at``, laid out over all ``size`` positions."""
    order, names = _sorted_names(*keys)
    out = np.zeros(size, np.int64)
    out[at[order]] = names
    return out


def _distinct(size: int, *positions: np.ndarray) -> np.ndarray:
    """All ``positions`` below ``size`` once, in order."""
    found = np.zeros(size, bool)
    for at in positions:
        found[at] = True
    return np.flatnonzero(found)


def least_among_equals(data: np.ndarray, at: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each suffix in ``at``, the least ``value`` of all of them with the same first 50 bytes.

    ``data`` must have ``PADDING`` bytes behind the last suffix. Sampled suffixes,
    at positions 1 and 2 modulo 3, are sorted as triples of 8-byte characters,
    which are first replaced by their ranks;
    the names of these triples are sorted in turn, which names 48 bytes. Every
    other suffix is a byte or two followed by a sampled one, so its order follows
    from these names. Equal prefixes are adjacent in the sorted lists.
    """
    size = len(data)
    words = np.ndarray((size - WIDE + 1,), ">u8", np.ascontiguousarray(data), 0, (1,))
    starts = _distinct(size, at, at + 1, at + 2)
    starts = starts[starts % 3 != 0]
    triples = _distinct(size, starts, starts + 3 * WIDE)
    spots = _distinct(size, *(triples + n * WIDE for n in range(3)))
    wide = _name(spots, size, words[spots].astype(np.uint64))
    once = _name(triples, size, *(wide[triples + n * WIDE] for n in range(3)))
    twice = _name(starts, size, once[starts], once[starts + 3 * WIDE])
    least = value.copy()
    rest = at % 3

    def settle(chosen: np.ndarray, *keys: np.ndarray) -> None:
        if len(chosen):
            order, names = _sorted_names(*keys)
            chosen = chosen[order]
            first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            least[chosen] = np.minimum(least[chosen], np.minimum.reduceat(value[chosen], first)[names])

    sampled = np.flatnonzero(rest != 0)
    p = at[sampled]
    settle(sampled, twice[p], data[p + 48], data[p + 49])
    # Each of the other suffixes is merged with either kind of sampled ones.
    with_first = np.flatnonzero(rest != 2)
    p = at[with_first]
    settle(with_first, data[p], twice[p + 1], data[p + 49])
    with_second = np.flatnonzero(rest != 1)
    p = at[with_second]
    settle(with_second, data[p], data[p + 1], twice[p + 2])
    return least
