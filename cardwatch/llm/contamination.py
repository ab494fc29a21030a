"""Benchmark items inside documents, also when some of their words were changed.

Every stretch of a document that is as long as an item is compared with it by edit
distance over words, which would be slow for all pairs. A random walk (CGK) embeds
stretch and item: at each step it notes the current word and moves on or stays,
as a random function of the word tells. Few edits then change few of the notes, so
edit distance becomes Hamming distance. Sampling a few notes gives a key that
similar strings often share; TABLES of such keys find nearly all. What they find
is confirmed by the exact edit distance.

The walks of two strings drift apart with every edit, so long items are embedded
as pieces. One piece at least has no more than its share of the edits; where any
piece is found, the whole item is compared.

Stretches that can't be within the distance are left out first. An edit breaks two
pairs of neighbouring words at most, so over half of an item's pairs would have to
be there; pairs that the benchmark has are counted for all stretches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import BASE, word_hashes

#: Edits allowed per word of the item, and the fewest words of an item that may have any; shorter ones are found as they are.
EDITS, FEWEST_WORDS = 0.2, 5
WALKS, TABLES_PER_WALK, SAMPLED = 10, 4, 3
#: The fewest words of a piece; items of twice as many are cut.
PIECE_WORDS = 30
#: Items that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS = 20_000
CHARS_AT_A_TIME = 2_000_000
#: Words of text that are compared with an item at a time.
WORDS_COMPARED = 2_000_000


class LengthClass:
    """Pieces of similar length, embedded by as many words as the shortest has.

    `owners` and `offsets` tell of which item each is a piece, and from which word on.
    """

    def __init__(self, items: list[np.ndarray], owners: np.ndarray, offsets: np.ndarray, seed: int):
        self.owners, self.offsets = owners, offsets
        self.size = min(map(len, items))
        self.edits = int(EDITS * max(map(len, items)))  # all of them can be in the embedded words
        random = np.random.default_rng(seed)
        steps = 2 * self.size
        self.turns = random.integers(1, 1 << 63, (WALKS, steps), dtype=np.uint64) | np.uint64(1)
        self.samples = [[set(random.choice(steps, SAMPLED, False)) for _ in range(TABLES_PER_WALK)] for _ in range(WALKS)]
        padded = np.concatenate([np.concatenate((i, np.zeros(steps, np.uint64))) for i in items])
        starts = np.cumsum([0, *(len(i) + steps for i in items[:-1])])
        self.tables = []
        for keys in self.keys(padded, starts):
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], order))

    def keys(self, words: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """One array of keys per table, for the strings that begin at `starts`."""
        for turns, samples in zip(self.turns, self.samples):
            at, keys = starts.copy(), [np.zeros(len(starts), np.uint64) for _ in samples]
            for step, turn in enumerate(turns[: 1 + max(map(max, samples))]):
                word = words[at]
                for key, sample in zip(keys, samples):
                    if step in sample:
                        key += word
                        key *= turn
                at += ((word * turn) >> np.uint64(63)).astype(np.int64)
            yield from keys

    def candidates(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and pieces (by place in the class) that share a key."""
        reach = self.size + self.edits
        starts = np.flatnonzero(counts[reach:] - counts[:-reach] >= self.size - 1 - 2 * self.edits)
        found = [np.zeros((0, 2), np.int64)]
        if len(starts):
            for (known, order), keys in zip(self.tables, self.keys(words, starts)):
                low, high = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
                hit = np.flatnonzero(high > low)
                times = (high - low)[hit]
                offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                found.append(np.column_stack((np.repeat(starts[hit], times), order[np.repeat(low[hit], times) + offset])))
        pairs = np.concatenate(found)
        pairs[:, 0] -= pairs[:, 0] % (self.edits + 1)  # neighbours meet the same item
        pairs = np.unique(pairs, axis=0)
        return pairs[:, 0], pairs[:, 1]


def edit_distances(words: np.ndarray, starts: np.ndarray, item: np.ndarray, slack: int) -> np.ndarray:
    """The fewest word edits between the item and any part of the text near each start."""
    reach = np.arange(-slack, len(item) + 2 * slack)
    text = words[np.clip(starts[:, None] + reach, 0, len(words) - 1)]
    columns = np.arange(len(reach) + 1)
    row = np.zeros((len(starts), len(columns)), np.int64)
    for k, word in enumerate(item):
        best = np.minimum(row[:, :-1] + (text != word), row[:, 1:] + 1)
        row = np.concatenate((np.full((len(starts), 1), k + 1), best), axis=1) - columns
        row = np.minimum.accumulate(row, axis=1) + columns
    return row.min(axis=1)


class Benchmark:
    """Items prepared for search; those with one text count once, with the lowest id."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        hashes, counts = word_hashes([t for _, t in items])
        self.items = np.split(hashes, np.cumsum(counts)[:-1])
        classes: dict[int, list[tuple[np.ndarray, int, int]]] = {}
        for k, item in enumerate(self.items):
            if len(item) >= FEWEST_WORDS:
                offset = 0
                for piece in np.array_split(item, max(1, len(item) // PIECE_WORDS)):
                    classes.setdefault(int(np.log(len(piece)) / np.log(1.25)), []).append((piece, k, offset))
                    offset += len(piece)
        self.classes = []
        for seed, found in sorted(classes.items()):
            pieces, owners, offsets = zip(*found)
            self.classes.append(LengthClass(list(pieces), np.array(owners), np.array(offsets), seed))
        self.short: dict[int, dict[int, list[int]]] = {}
        for k, item in enumerate(self.items):
            if 0 < len(item) < FEWEST_WORDS:
                key = int(self.sequences(item, len(item))[0])
                self.short.setdefault(len(item), {}).setdefault(key, []).append(self.ids[k])
        self.longest = int(counts.max(initial=0))
        self.known = np.zeros(1 << 22, bool)
        self.known[self.pairs(hashes)] = True

    @staticmethod
    def sequences(words: np.ndarray, size: int) -> np.ndarray:
        """A hash of each `size` words in a row."""
        keys = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            keys = (keys + words[k : k + len(keys)]) * BASE
        return keys

    @staticmethod
    def pairs(words: np.ndarray) -> np.ndarray:
        """A slot of `known` for each word and the next."""
        return ((words[:-1] * np.uint64(3) + words[1:]) * BASE >> np.uint64(42)).astype(np.int64)

    def find(self, texts: list[str]) -> list[list[dict]]:
        """For each text, the items in it with the fewest edits that make them equal."""
        hashes, counts = word_hashes(texts)
        gap = 3 * self.longest + 1  # so that nothing is found across two texts
        begins = np.cumsum(counts) - counts + gap * np.arange(1, len(texts) + 1)
        words = np.zeros(len(hashes) + gap * (len(texts) + 1), np.uint64)
        words[np.arange(len(hashes)) + np.repeat(gap * np.arange(1, len(texts) + 1), counts)] = hashes
        is_known = self.known[self.pairs(words)] & (words[1:] != 0)
        seen = np.concatenate(([0], np.cumsum(is_known, dtype=np.int32)))
        best: list[dict[int, int]] = [{} for _ in texts]
        for c in self.classes:
            places, which = c.candidates(words, seen)
            texts_at = np.maximum(np.searchsorted(begins, places + c.edits, "right") - 1, 0)
            starts = places - c.offsets[which]
            starts -= starts % (c.edits + 1)
            # Pieces of one item mostly lead to the same few starts.
            met = np.unique(np.column_stack((c.owners[which], texts_at, starts)), axis=0)
            firsts = np.flatnonzero(np.diff(met[:, 0], prepend=-1))
            for low, high in zip(firsts, [*firsts[1:], len(met)]):
                item, number = self.items[met[low, 0]], self.ids[met[low, 0]]
                slack = int(EDITS * len(item)) + 2 * c.edits + 1
                at_a_time = max(1, WORDS_COMPARED // (len(item) + 3 * slack))
                for first in range(low, high, at_a_time):
                    some = met[first : min(high, first + at_a_time)]
                    edits = edit_distances(words, some[:, 2], item, slack)
                    near = edits <= EDITS * len(item)
                    for owner, n in zip(some[near, 1], edits[near]):
                        best[owner][number] = min(int(n), best[owner].get(number, int(n)))
        for size, ids in self.short.items():
            keys = self.sequences(words, size)
            places = np.flatnonzero(np.isin(keys, np.array(list(ids), np.uint64)))
            owners = np.searchsorted(begins, places, "right") - 1
            for owner, key in set(zip(owners.tolist(), keys[places].tolist())):
                best[owner].update(dict.fromkeys(ids[key], 0))
        return [[{"item_id": i, "edits": n} for i, n in sorted(found.items())] for found in best]


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, edits) for each benchmark item that a document holds.

    An item is held if at most EDITS of its words have to be changed, added or taken
    away; those of under FEWEST_WORDS words have to be there as they are. Case of A to Z
    and white space don't count. Items without a word or an id are not looked for. Null texts hold nothing; rows with
    one key are reported once.
    """
    out = docs.where(F.lit(False)).select(key, F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("int").alias("edits"))
    rows = benchmark.where("item_id is not null and text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    for items in batched(((r.item_id, r.text) for r in rows.orderBy("item_id").toLocalIterator()), ITEMS_PER_PASS):
        out = out.union(held(docs, list(items), key))
    return out


def held(docs: DataFrame, items: list[tuple[int, str]], key: str) -> DataFrame:
    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        benchmark = Benchmark(items)
        for texts in batches:
            found, some, chars = [], [], 0
            for text in texts.fillna(""):
                some.append(text)
                chars += len(text)
                if chars > CHARS_AT_A_TIME:
                    found += benchmark.find(some)
                    some, chars = [], 0
            yield pd.Series(found + (benchmark.find(some) if some else []), dtype=object)

    each = docs.select(key, F.explode(find("text")).alias("found"))
    return each.groupBy(key, "found.item_id").agg(F.min("found.edits").alias("edits"))
