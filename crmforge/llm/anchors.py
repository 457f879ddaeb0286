"""Content-defined anchors: which fixed-length strings of a text can repeat elsewhere.

Every string of ``width`` bytes owns one anchor, the smallest-hashed gram of
``GRAM`` bytes inside it (the leftmost of equals). The choice depends on the
string's bytes alone, so equal strings own equal anchors wherever they stand.
Neighbouring strings mostly share their anchor, so a text is described by
short runs of string starts, one run per anchor.
"""

from __future__ import annotations

import numpy as np

GRAM = 24
#: Positions scanned at once; small enough to stay in the processor's cache.
BLOCK = 1 << 15
#: Random odd multipliers; one 64-bit value per byte value spreads the input.
_BYTE_VALUES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_STEPS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9),
          np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``GRAM``-byte gram of the byte array."""
    part = _BYTE_VALUES[data]
    size, sums = 1, {}
    for step in _STEPS[:4]:  # grams of 2, 4, 8 and 16 bytes
        part = part[:-size] * step + part[size:]
        part ^= part >> np.uint64(29)
        size *= 2
        sums[size] = part
    whole = sums[16][:len(data) - GRAM + 1] * _STEPS[4] + sums[8][16:]
    whole ^= whole >> np.uint64(32)
    whole *= _STEPS[0]
    return whole ^ (whole >> np.uint64(29))


def anchor_runs(data: np.ndarray, ends: np.ndarray, width: int):
    """Runs of string starts that share an anchor, over texts laid end to end.

    ``ends`` holds the end of each text in ``data``. Returns, per run, the
    text's index, the anchor's hash, the first start in ``data`` and the number
    of starts. Strings never cross texts; a text shorter than ``width`` has no run.
    """
    n = len(data) - width + 1
    none = np.empty(0, np.int64)
    if n <= 0:
        return none, none.astype(np.uint64), none, none
    span = width - GRAM + 1
    found = []
    for begin in range(0, n, BLOCK):
        starts = min(BLOCK, n - begin)
        grams = gram_hashes(data[begin:begin + starts + width - 1])
        # The hash leads and the place follows, so equal hashes resolve to the leftmost.
        low = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach * 2 <= span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if reach < span:
            low = np.minimum(low[:len(low) - (span - reach)], low[span - reach:])
        place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        found.append((grams[place[first]], place[first] + begin, first + begin))
    hashes, places, firsts = (np.concatenate(x) for x in zip(*found))
    whole = np.concatenate(([True], places[1:] != places[:-1]))  # a run cut by the block limit is one run
    hashes, places, firsts = hashes[whole], places[whole], firsts[whole]
    text = np.searchsorted(ends, places, side="right")
    begins = np.concatenate(([0], ends[:-1]))
    stops = np.minimum(np.append(firsts[1:], n), ends[text] - width + 1)
    firsts = np.maximum(firsts, begins[text])
    kept = stops > firsts
    return text[kept], hashes[kept], firsts[kept], (stops - firsts)[kept]
