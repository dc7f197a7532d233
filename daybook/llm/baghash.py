"""Signatures whose share of equal entries is the weighted Jaccard similarity of two multisets.

Every element of a multiset throws points at random times, at a rate equal to
how often it occurs; each point falls into one of the signature's slots, and a
slot keeps its earliest time. Occurrences are split into intervals that double
in size, [0, 1), [1, 2), [2, 4) ..., each with a Poisson process of its own
whose points also have a height; a text that holds an element w times takes the
points below w. So texts that share occurrences share points, and the work
grows with the logarithm of a count.
"""

from __future__ import annotations

import numpy as np

from daybook.llm.textarrays import fingerprints, mix, sum_by_text, windows, words

_TIME, _HEIGHT, _LEVEL = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3))


def shingles(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of runs of ``length`` words of each text: sorted 48-bit prints, counts, and the first entry of each text.

    A text with fewer words has one run, all of its words.
    """
    start, end, first = words(data, offsets)
    prints = fingerprints(data, start, end)
    path, _, at = windows(prints, first, length)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(at))
    n = np.diff(first)
    short = np.flatnonzero((n > 0) & (n < length))
    if len(short):
        whole = [mix(np.bitwise_xor.reduce(prints[first[k]:first[k + 1]] * np.arange(3, 3 + 2 * n[k], 2, dtype=np.uint64), keepdims=True))[0] for k in short]
        path, text = np.append(path, np.array(whole, np.uint64)), np.append(text, short.astype(np.uint64))
    keys = np.sort((text << np.uint64(48)) | (path >> np.uint64(16)))
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return keys & np.uint64((1 << 48) - 1), counts, np.searchsorted(keys >> np.uint64(48), np.arange(len(offsets), dtype=np.uint64))


def signatures(prints: np.ndarray, counts: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` times for each text; infinite where a text has no element."""
    texts = len(first) - 1
    text = np.repeat(np.arange(texts), np.diff(first))
    weight = sum_by_text(counts, first)
    levels = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 2))).astype(np.int64), 0) + 1
    entry = np.repeat(np.arange(len(prints)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = mix(prints[entry] + level.astype(np.uint64) * _LEVEL)
    rate = np.where(level > 1, 2.0 ** (level - 1), 1.0)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    out = np.full((texts, slots), np.inf)
    open_texts, until = weight > 0, slots * (np.log(slots) + 3) / np.maximum(weight, 1)
    while open_texts.any():
        active = np.flatnonzero(open_texts[text[entry]])
        time, step = np.zeros(len(active)), 0
        while len(active):
            step += 1
            h = mix(seed[active] + np.array([step], np.uint64) * _TIME)
            time = time - np.log(((h >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / rate[active]
            at = text[entry[active]]
            early = time < until[at]
            active, time, h, at = active[early], time[early], h[early], at[early]
            height = low[active] + rate[active] * (mix(h + _HEIGHT) >> np.uint64(11)).astype(np.float64) * 2.0**-53
            inside = height < counts[entry[active]]
            slot = ((h & np.uint64(0x7FF)).astype(np.int64) * slots) >> 11
            np.minimum.at(out.reshape(-1), at[inside] * slots + slot[inside], time[inside])
        open_texts &= np.isinf(out).any(axis=1)  # a slot is still empty: look further ahead
        until = np.where(open_texts, until * 2, until)
    return out


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit number for each group of ``rows`` entries."""
    bits = signature.view(np.uint64).reshape(len(signature), -1, rows)
    h = np.zeros(bits.shape[:2], np.uint64) + np.arange(bits.shape[1], dtype=np.uint64)
    for k in range(rows):
        h = mix(h + bits[:, :, k])
    return h
