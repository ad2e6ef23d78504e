"""Fingerprint texts by their improbable byte windows, in chained Bloom filters.

Windows of 64 bytes are ranked by how far their entropy is from that of ordinary prose.  A
window that ranks first in enough of the neighbourhoods around it is a feature.  Features go
into Bloom filters of 2048 bits; a full filter is followed by another.  Two fingerprints are
alike as far as their filters share more bits than chance would have them share.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

WINDOW = 64
# Neighbourhoods that a window must lead to be a feature.
POPULARITY = 16
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
# Sum of n log2 n over the counts n of a window's bytes, in thousandths; entropy falls with it.
TERMS = np.array([0] + [round(1000 * n * np.log2(n)) for n in range(1, WINDOW + 2)], np.int64)
STEPS = np.diff(TERMS)
ORDINARY = 1000 * WINDOW * 2
# Windows of fewer than two bits of entropy, such as runs of one character, say little.
MONOTONOUS = 1000 * WINDOW * 4
CHUNK_BYTES = 1 << 18


def window_rarity(data: np.ndarray) -> np.ndarray:
    """How rare the entropy of each window of `data` is: 0 for monotonous ones, else from 1."""
    n = len(data)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    first = TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    moves = STEPS[before[WINDOW:]] - STEPS[after[:n - WINDOW]]
    sums = np.concatenate(([first], first + np.cumsum(moves)))
    return np.where(sums > MONOTONOUS, 0, np.abs(sums - ORDINARY) + 1)


def _features(rarity: np.ndarray) -> np.ndarray:
    """Positions of the windows that rank first in enough neighbourhoods of 64 windows."""
    ranks = (rarity << 32) - np.arange(len(rarity))
    if len(ranks) <= WINDOW:
        leaders = np.repeat(ranks.max(), POPULARITY)
    else:
        leaders = ranks
        for width in (1, 2, 4, 8, 16, 32):
            leaders = np.maximum(leaders[:-width], leaders[width:])
    counts = np.bincount((-leaders) & 0xFFFFFFFF, minlength=len(rarity))
    return np.flatnonzero((counts >= POPULARITY) & (rarity > 0))


def _filters(features: list[int]) -> str:
    """Chained Bloom filters of hashed features, as Base64 text."""
    hashes = np.array(features, np.uint64)
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    for i in range(FEATURE_BITS):
        bits[np.arange(len(features)) // FILTER_FEATURES, (hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    return b64encode(np.packbits(bits).tobytes()).decode()


def fingerprints(texts: Iterable[str | None]) -> list[str]:
    """The fingerprint of each text.

    A text under 64 bytes, or without a telling window, is a feature as a whole.  The
    fingerprint of a null or empty text is empty.  Equal texts have equal fingerprints.
    """
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    found: dict[bytes, str] = {b"": ""}
    chunk: list[bytes] = []
    size = 0
    for data in dict.fromkeys(encoded):
        chunk.append(data)
        size += len(data)
        if size >= CHUNK_BYTES:
            found |= _fingerprint_chunk(chunk)
            chunk, size = [], 0
    found |= _fingerprint_chunk(chunk)
    return [found[data] for data in encoded]


def _fingerprint_chunk(chunk: list[bytes]) -> dict[bytes, str]:
    joined = b"".join(chunk)
    rarity = window_rarity(np.frombuffer(joined, np.uint8)) if len(joined) > WINDOW else np.zeros(1, np.int64)
    found, start = {}, 0
    for data in chunk:
        windows = len(data) - WINDOW + 1
        at = _features(rarity[start:start + windows]) if windows > 0 else ()
        features = [xxh3_64_intdigest(data[i:i + WINDOW]) for i in at] or [xxh3_64_intdigest(data)]
        found[data] = _filters(features) if data else ""
        start += len(data)
    return found


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1; two empty ones are alike.

    Each filter of the shorter chain is compared with the filter most like it in the other.
    Only shared bits beyond those that chance explains count, as a part of the most that could
    be shared, and filters count by their bits.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    few, many = sorted((_bits(one), _bits(other)), key=len)
    few_ones, many_ones = few.sum(1, keepdims=True), many.sum(1)
    least, most = np.minimum(few_ones, many_ones), np.maximum(few_ones, many_ones) / FILTER_BITS
    chance = least * most + 3 * np.sqrt(least * most * (1 - most))
    alike = np.clip((few @ many.T - chance) / np.maximum(least - chance, 1), 0, 1).max(1)
    return float(np.average(alike, weights=few_ones[:, 0]))


def _bits(fingerprint: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b64decode(fingerprint), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32)
