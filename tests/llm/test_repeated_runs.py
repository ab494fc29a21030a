"""Runs in texts against a plain search of every period, and the hashing of long texts in pieces."""

import hashlib
import random
import re
import tracemalloc

import pytest

from cardwatch.llm import repeated_runs, shingles, texts


def plain(words):
    """(start, end, period) of every run, and the words without repeats."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    runs = sorted((s, e, q) for (s, e), q in found.items())
    repeats = {k for s, e, q in runs for k in range(s + q, e)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in repeats)


def repeating(chance):
    words = [chance.choice("abcdé"[: chance.choice([1, 2, 5])]) for _ in range(chance.choice([0, 1, 5, 30, 120]))]
    if words and chance.random() < 0.5:
        a, p = chance.randrange(len(words)), chance.randint(1, 20)
        words = [w if i < a else words[min(a + (i - a) % p, len(words) - 1)] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("places", [1, 500_000])
def test_runs_equal_plain_search(monkeypatch, places):
    monkeypatch.setattr(repeated_runs, "PLACES", places)
    chance = random.Random(places)
    for _ in range(200):
        batch = [repeating(chance) for _ in range(chance.randint(1, 5))]
        for words, (runs, collapsed) in zip(batch, repeated_runs.runs_of_texts([" \n".join(w) for w in batch])):
            listed = [(r["start"], r["start"] + r["length"], r["period"]) for r in runs]
            assert (listed, collapsed) == plain(words)


def test_digests_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "\t\n"), (None, "a " * 9), (4, "x " + "a b " * 5 + "c " * 8), (4, "one word"), (5, "la " * 300_000)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, runs string, period int")
    kept = repeated_runs.with_runs(docs)
    assert kept.columns == ["doc_id", "text", "period", "runs", "collapsed"] and kept.count() == len(rows)
    got = repeated_runs.digests(docs).collect()
    assert len(got) == len(rows)
    want = []
    for key, text in rows[:-1]:
        runs, collapsed = plain(re.findall(texts.WORD, text or ""))
        lines = "".join(f"{s},{e - s},{q}\n" for s, e, q in runs)
        best = min(runs, key=lambda r: (-(r[1] - r[0]) / r[2], r[0], r[2]), default=None)
        figures = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
        want.append((key, len(runs), *figures, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, collapsed))))
    assert sorted(map(tuple, got[:-1]), key=str) == sorted(want, key=str)
    assert tuple(got[-1])[:6] == (5, 1, 0, 300_000, 1, 300_000_000)
    assert repeated_runs.digests(docs.where("doc_id > 9")).count() == 0


def test_hashing_in_pieces(monkeypatch):
    chance = random.Random(1)
    batch = ["".join(chance.choice(" \nabé") for _ in range(chance.choice([0, 1, 40, 300]))) for _ in range(60)]
    want = [list(x) for x in shingles.shingles_of(batch, 3)]
    for size in (3, 16, 100):
        monkeypatch.setattr(shingles, "PIECE", size)
        assert [list(x) for x in shingles.shingles_of(batch, 3)] == want


def test_long_text_needs_bounded_memory():
    text = " ".join(random.Random(3).choices([f"word{k}" for k in range(3000)], k=2_400_000))
    assert len(text) > 20_000_000
    tracemalloc.start()
    shingles.shingle_sets([text], 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text)
