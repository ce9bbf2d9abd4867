"""Suffix sorting of whole-number strings by difference-cover sampling, in array operations."""

from __future__ import annotations

import numpy as np


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks from 1 of the tuples made of ``keys``, compared from the first key on."""
    packed = keys[0].astype(np.int64)
    for key in keys[1:]:
        if int(packed.max()) * (int(key.max()) + 1) >= 1 << 62:
            packed = np.unique(packed, return_inverse=True)[1].astype(np.int64)
        packed = packed * (int(key.max()) + 1) + key
    if int(packed.max()) < max(1 << 16, 8 * len(packed)):  # few possible values: count, don't sort
        used = np.zeros(int(packed.max()) + 1, bool)
        used[packed] = True
        return np.cumsum(used)[packed]
    order = np.argsort(packed)
    new = np.concatenate([[1], packed[order][1:] != packed[order][:-1]])
    out = np.empty(len(packed), np.int64)
    out[order] = np.cumsum(new)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (positive numbers) in sorted order.

    Suffixes at positions not divisible by 3 are the sample. Their first three symbols are
    sorted and named; if names repeat, the string of names is sorted the same way. The other
    suffixes follow from one symbol and the rank of the sampled suffix behind it, and the
    two orders are merged. Each pass has two thirds of the symbols of the one before.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)  # a sampled end parts the two halves
    sample = np.concatenate([one, two])
    names = _ranks(s[sample], s[sample + 1], s[sample + 2])
    if names.max() < len(names):
        order = suffix_array(names)
    else:  # the names are the order already
        order = np.empty(len(names), np.int64)
        order[names - 1] = np.arange(len(names))
    rank = np.zeros(n + 3, np.int32 if n < 1 << 30 else np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    zero = sampled[sampled % 3 == 1] - 1  # by the rank of what follows, then by their own symbol
    small = np.uint16 if s.max() < 1 << 16 else np.int64
    zero = zero[np.argsort(s[zero].astype(small), kind="stable")]
    sampled = sampled[sampled < n]
    wide = n + 3
    # merge: how many sampled suffixes of either kind come before each of the others
    is_one = sampled % 3 == 1
    first, second = sampled[is_one], sampled[~is_one]
    before = np.searchsorted(s[first] * wide + rank[first + 1], s[zero] * wide + rank[zero + 1])
    pair = _ranks(np.concatenate([s[second], s[zero]]), np.concatenate([s[second + 1], s[zero + 1]])) * wide
    after_two = pair[:len(second)] + rank[second + 2]
    before += np.searchsorted(after_two, pair[len(second):] + rank[zero + 2])
    out = np.empty(n, np.int64)
    at = before + np.arange(len(zero))
    out[at] = zero
    rest = np.ones(n, bool)
    rest[at] = False
    out[rest] = sampled
    return out
