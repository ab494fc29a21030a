"""Hashes of word shingles for many texts at a time.

A word's hash is a polynomial over its bytes, taken from running sums, so there is
no loop over words. Words are split at spaces and the ASCII control characters tab
to carriage return; A to Z count as a to z. The running sums need about 40 bytes for
each byte of text, so they cover PIECE bytes at a time; a word that goes on in the
next piece has its hash continued there. What is left are some 50 bytes for each word
of the texts given together, which `slices` keeps to a few texts at a time.
"""

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time.
PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_values[ord("A") : ord("Z") + 1] = _values[ord("a") : ord("z") + 1]
BYTE_VALUES = _values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def slices(texts: list[str], chars: int = PIECE) -> Iterator[slice]:
    """The texts in order, as many together as have about `chars` characters; a longer one is alone."""
    low = total = 0
    for k, text in enumerate(texts):
        if k > low and total + len(text) > chars:
            yield slice(low, k)
            low, total = k, 0
        total += len(text)
    yield slice(low, len(texts))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter((len(t) + 1 for t in encoded), dtype=np.int64, count=len(texts))
    raw = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
    del encoded
    up, down = powers(BASE, min(PIECE, len(raw))), powers(INVERSE, min(PIECE, len(raw)))
    hashes, places, inside = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for low in range(0, len(raw), PIECE):
        piece = raw[low : low + PIECE]
        gap = np.concatenate(([True], (piece == 32) | ((piece >= 9) & (piece <= 13)), [True]))
        edge = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edge[::2], edge[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[piece] * up[: len(piece)], dtype=np.uint64)))
        found = (sums[ends] - sums[starts]) * down[starts]
        goes_on = inside > 0 and len(starts) > 0 and starts[0] == 0
        if goes_on:
            hashes[-1][-1:] += found[:1] * np.uint64(pow(int(BASE), inside, 1 << 64))
        if len(ends) and ends[-1] == len(piece):
            inside = len(piece) - int(starts[-1]) + (inside if goes_on and len(starts) == 1 else 0)
        else:
            inside = 0
        if len(found) > goes_on:
            hashes.append(found[int(goes_on) :])
            places.append(starts[int(goes_on) :] + low)
    counts = np.diff(np.searchsorted(np.concatenate(places), np.concatenate(([0], np.cumsum(sizes)))))
    return mixed(np.concatenate(hashes)), counts


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted within it, and their number.

    A text with fewer words than `width` has one shingle of them all; one without words has none.
    """
    found = [shingles_of(texts[part], width) for part in slices(texts)]
    return np.concatenate([h for h, _ in found]), np.concatenate([n for _, n in found])


def shingles_of(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    joined, place = np.zeros(len(words), np.uint64), np.arange(len(words))
    last = np.repeat(ends, counts)
    for k in range(width):
        there = np.flatnonzero(place + k < last)
        joined[there] = (joined[there] + words[there + k]) * BASE
    whole = (place + width <= last) | (place == np.repeat(ends - counts, counts))
    del place, last, words
    joined, owner = mixed(joined[whole]), np.repeat(np.arange(len(texts), dtype=np.int32), counts)[whole]
    order = np.lexsort((joined, owner)) if len(texts) > 1 else np.argsort(joined)
    joined, owner = joined[order], owner[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
    return joined[new], np.bincount(owner[new], minlength=len(texts))
