"""Stretches of text that repeat themselves, and texts with each repeat said once.

A run is a longest stretch of words with a smallest period q (words q apart are
equal) that holds its period at least four times and has six words or more. A run of
period q matches itself over at least 3 * q words, so some word whose place is a
multiple of 3 * q lies in it. All these places, about n * ln(n) / 3 for n words, are
tried; how far a match extends from there to both sides gives the run's exact ends.

Extensions are answered by a run-length grammar of the words. Its levels are made in
turn by writing each block of one symbol as a new symbol, and each pair of a left and
a right symbol as another, until one symbol is left. Equal stretches are grouped
alike but for their ends, so two places are compared by going up the levels while they
agree and down again where they differ, with one step on each level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import mixed, slices

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Places whose extensions are looked up at a time.
PLACES = 500_000


class Level(NamedTuple):
    """Symbols in order, where the groups that make up the next level's symbols
    start, with the end, and whether a group is a block of one symbol."""

    symbols: np.ndarray
    bounds: np.ndarray
    blocks: bool

    def mirrored(self) -> "Level":
        return Level(self.symbols[::-1], len(self.symbols) - self.bounds[::-1], self.blocks)


def grammar(symbols: np.ndarray) -> list[Level]:
    """The levels above a text of which the first and last symbol occur once."""
    levels, free, turn = [], int(symbols.max()) + 1, 0

    def group(first: np.ndarray, parts: np.ndarray, blocks: bool) -> None:
        """Groups start at `first`; those of several symbols are named by the symbol there and `parts`."""
        nonlocal symbols, free
        levels.append(Level(symbols, np.append(first, len(symbols)), blocks))
        several = np.flatnonzero(np.diff(levels[-1].bounds) > 1)
        symbols = symbols[first]
        names, named = np.unique(symbols[several] * (parts.max() + 1) + parts, return_inverse=True)
        symbols[several] = free + named
        free += len(names)

    while len(symbols) > 1:
        first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        if len(first) < len(symbols):
            sizes = np.diff(np.append(first, len(symbols)))
            group(first, sizes[sizes > 1], True)
        turn += 1
        left = mixed(symbols.astype(np.uint64) + np.uint64(turn << 40)) >> np.uint64(63) == 1
        pair = np.flatnonzero(left[:-1] & ~left[1:])
        if len(pair):
            group(np.delete(np.arange(len(symbols)), pair + 1), symbols[pair + 1], False)
    return levels


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from place a on equal those from place b on, for a != b."""
    at, p, q, parted = np.arange(len(a)), a, b, []
    for symbols, bounds, _ in levels:
        same = symbols[p] == symbols[q]
        apart = [(at[~same], p[~same], q[~same])]
        at, p, q = at[same], p[same], q[same]
        over_p, over_q = np.searchsorted(bounds, p, "right") - 1, np.searchsorted(bounds, q, "right") - 1
        inside = (bounds[over_p] != p) | (bounds[over_q] != q)
        left_p, left_q = bounds[over_p + 1] - p, bounds[over_q + 1] - q
        step = np.where(inside, np.minimum(left_p, left_q), 0)
        over_p, over_q, p, q = over_p + (step == left_p), over_q + (step == left_q), p + step, q + step
        level = (bounds[over_p] == p) & (bounds[over_q] == q)
        apart.append((at[~level], p[~level], q[~level]))
        parted.append([np.concatenate(x) for x in zip(*apart)])
        at, p, q = at[level], over_p[level], over_q[level]
    at, p, q = parted.pop()
    for (symbols, bounds, blocks), more in zip(levels[-2::-1], parted[::-1]):
        sizes = np.minimum(bounds[p + 1] - bounds[p], bounds[q + 1] - bounds[q]) if blocks else 1
        p, q = bounds[p], bounds[q]
        step = (symbols[p] == symbols[q]) * sizes
        at, p, q = (np.concatenate(x) for x in zip((at, p + step, q + step), more))
    out = np.empty(len(a), np.int64)
    out[at] = p
    return out - a


def smallest_periods(found: list[np.ndarray]) -> np.ndarray:
    """Rows of (start, end, period), each stretch once with its smallest period, in order."""
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[: len(rows)]]


def runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of all runs in stretches of up to `longest` symbols; symbols
    that occur once part the stretches, begin the first and end the last."""
    levels, n, found = None, len(symbols), []
    places: list[np.ndarray] = []
    periods: list[int] = []
    waiting, last = 0, longest // LEAST_PERIODS
    for q in range(1, last + 1):
        step = (LEAST_PERIODS - 1) * q
        hits = np.flatnonzero(symbols[: n - q : step] == symbols[q::step])
        if len(hits):
            places.append(hits * step)
            periods.append(q)
            waiting += len(hits)
        if waiting > PLACES or (waiting and q == last):
            if levels is None:
                levels = grammar(symbols)
                back = [level.mirrored() for level in levels]
            i, period = np.concatenate(places), np.repeat(periods, [len(p) for p in places])
            end = i + period + common_length(levels, i, i + period)
            start = i - common_length(back, n - i, n - i - period)
            whole = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found = [smallest_periods([*found, np.stack((start, end, period), axis=1)[whole]])]
            places, periods, waiting = [], [], 0
    return smallest_periods(found)


def runs_of_texts(texts: list[str]) -> Iterator[tuple[list[dict], str]]:
    """For each text, its runs and its words without repeats."""
    words = [t.encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    ids, _ = pd.factorize(np.array([w for text in words for w in text], dtype=object))
    # A symbol of its own before each text and after the last one.
    starts = np.cumsum(sizes + 1) - sizes
    symbols = np.arange(int(sizes.sum()) + len(texts) + 1, dtype=np.int64) + len(ids)
    symbols[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))] = ids
    found = runs(symbols, int(sizes.max()))
    low = np.searchsorted(found[:, 0], starts)
    high = np.append(low[1:], len(found))
    for text, start, i, j in zip(words, starts, low, high):
        if i < j:
            own = found[i:j] - (start, start, 0)
            repeats = np.zeros(len(text) + 1, np.int64)
            np.add.at(repeats, own[:, 0] + own[:, 2], 1)
            np.add.at(repeats, own[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
            listed = [{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()]
            yield listed, b" ".join([text[k] for k in kept]).decode("utf-8", "replace")
        else:
            yield [], b" ".join(text).decode("utf-8", "replace")


def runs_in(texts: pd.Series) -> pd.DataFrame:
    texts = texts.fillna("").tolist()
    rows = [row for part in slices(texts) if texts for row in runs_of_texts(texts[part])]
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` with `runs` and `collapsed`; columns of these names are replaced.

    `runs` lists start, length and period in words, numbered from 0, by start and then
    period. `collapsed` has the words that no run holds after its first period, with
    single spaces between them. Words part at spaces and ASCII control characters tab to
    carriage return, and compare exactly. A null, empty or blank text has no runs and an
    empty `collapsed`. No text is cut: a task needs some 300 bytes for each word of its
    longest one. Each row stands for itself, so null and repeated ids don't matter.
    """
    given = [c for c in docs.columns if c not in ("runs", "collapsed")]
    found = F.pandas_udf(runs_in, "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return docs.select(*given, found(text).alias("_runs")).select(*given, "_runs.*")


def longest_repeat(runs: Column) -> Column:
    """The run that holds its period most often, by exact comparison; the first of equal ones, null without runs."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")

    def longer(best: Column, run: Column) -> Column:
        return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])

    return F.reduce(runs, none, lambda best, run: F.when(longer(best, run), run).otherwise(best))


def digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and hashes of all
    runs and of the text without repeats, to compare two corpora by."""
    found = with_runs(docs.select("doc_id", "text")).withColumn("best", longest_repeat(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
