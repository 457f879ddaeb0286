"""Two-stage suffix sorting, to a fixed depth, of a byte array that fits one task."""

from __future__ import annotations

import numpy as np


def _word_names(data: np.ndarray, depth: int) -> np.ndarray:
    """Order-preserving small integers for the 8 bytes at every place (zero bytes beyond the end)."""
    padded = np.concatenate((data, np.zeros(depth + 32, np.uint8)))
    words = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(words)
    ranked = words[order]
    names = np.empty(len(words), np.int64)
    names[order] = np.cumsum(np.concatenate(([0], ranked[1:] != ranked[:-1])))
    return names


def _direct_sort(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` ordered by the ``depth`` bytes that follow each; only ties are compared further."""
    names = _word_names(data, depth)
    bits = np.int64(max(1, int(names.max()).bit_length()))
    per_key = int(min(3, 63 // bits))
    order = starts.copy()
    tied, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for offset in range(0, depth, 8 * per_key):
        at = order[tied]
        key = names[at + offset]
        for k in range(1, per_key):
            key = (key << bits) | names[np.minimum(at + offset + 8 * k, len(names) - 1)]
        by = np.lexsort((key, group)) if offset else np.argsort(key, kind="stable")
        order[tied] = at[by]
        key, group = key[by], group[by]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])))
        group = np.cumsum(new)
        alone = new & np.concatenate((new[1:], [True]))
        tied, group = tied[~alone], group[~alone]
        if not len(tied):
            break
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes in the order of their first ``depth`` bytes.

    Suffixes smaller than their successor are sorted directly. All others
    follow from them: scanning the buckets of first bytes upwards, the place
    before each entry joins the front part of its own bucket, in scan order.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.int64)
    change = np.flatnonzero(data[1:] != data[:-1])  # last place of each run of one byte, but for the final run
    rises = np.concatenate((data[change + 1] > data[change], [False]))
    smaller = np.repeat(rises, np.diff(np.concatenate(([0], change + 1, [n]))))
    direct = _direct_sort(data, np.flatnonzero(smaller), depth) if smaller.any() else np.empty(0, np.int64)
    direct_bytes = data[direct]
    limits = np.searchsorted(direct_bytes, np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[n - 1]].append(np.array([n - 1]))  # the end of the data is smaller than any byte
    out = []
    for byte in range(256):
        front = wave = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        parts = [front]
        while len(wave):  # runs of this byte induce entries of their own bucket
            before = wave[wave > 0] - 1
            wave = before[data[before] == byte]
            parts.append(wave)
        bucket = np.concatenate((*parts, direct[limits[byte]:limits[byte + 1]]))
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        cuts = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1]))) if len(first) else []
        for value, group in zip(first[cuts] if len(first) else [], np.split(before, cuts[1:]) if len(first) else []):
            induced[value].append(group)
    return np.concatenate(out)


def equal_neighbours(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each entry of ``order`` shares ``depth`` bytes with the entry before it.

    Every entry must have ``depth`` bytes of data after it.
    """
    same = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    words = np.ndarray((max(0, len(data) - 7),), np.uint64, data, strides=(1,))
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        if not len(left):
            break
        left = left[words[order[left] + offset] == words[order[left - 1] + offset]]
    same[left] = True
    return same
