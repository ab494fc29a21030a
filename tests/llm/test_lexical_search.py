"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

from cardwatch.llm import lexical_search

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [f"{a}{b}" for a in "abcdeéя" for b in "xyz0"]


def terms(text):
    return Counter(re.findall(lexical_search.TERM, (text or "").translate(UPPER)))


def plain(docs, items, k):
    counts = [(key, terms(text)) for key, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for key, c in counts:
            m = 25 + (75 * c.total() * n_docs) // max(1, total)
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, times in terms(text).items()
                if t in c
            )
            if score and key is not None:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up():
    chance = random.Random(6)
    docs = [(k, " ".join(chance.choices(WORDS, k=chance.randint(1, 30)))) for k in range(200)]
    docs += [(500 - k, "Ax, AY! az") for k in range(40)] + [(600, None), (601, ""), (602, "?!"), (None, "ax ay"), (7, "ax"), (7, "ax")]
    items = [(k, " ".join(chance.choices(WORDS, k=chance.randint(1, 8)))) for k in range(12)]
    return docs, items + [(50, "ax ay az"), (51, None), (52, "..."), (53, "unknown"), (54, "ax AX")]


def frames(spark, docs, items):
    """Documents and items, with columns whose names could clash."""
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, terms string, rank int")
    return docs, spark.createDataFrame([(k, t, 1) for k, t in items], "item_id long, text string, score int")


def test_ranks_equal_plain_scores(spark, monkeypatch):
    docs, items = made_up()
    got = lexical_search.search(*frames(spark, docs, items))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(docs, items, 10)
    # The same in several blocks of items and with few scores at a time.
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    monkeypatch.setattr(lexical_search, "SCORES", 50)
    assert sorted(map(tuple, lexical_search.search(*frames(spark, docs, items), k=3).collect())) == plain(docs, items, 3)


def test_no_documents_no_items_and_a_long_text(spark):
    docs, items = made_up()
    assert lexical_search.search(*frames(spark, [], items)).count() == 0
    assert lexical_search.search(*frames(spark, docs, [])).count() == 0
    docs.append((900, "ax filler " * 300_000 + "needle"))
    got = lexical_search.search(*frames(spark, docs, [(1, "needle")])).collect()
    assert [(r["rank"], r.doc_id) for r in got] == [(1, 900)]
