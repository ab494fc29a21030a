"""Documents linked by overlapping shingle sets, against all pairs compared in plain Python."""

import random
import re

import pytest

from cardwatch.llm import set_join, texts


def plain(rows, width, percent):
    sets = []
    for key, text in rows:
        words = re.findall(texts.WORD, (text or "").lower())
        shingles = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        sets.append((key, shingles))
    first = {key: key for key, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if x and y and a is not None and b is not None and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((first[a], first[b]))
                first = {k: low if v == high else v for k, v in first.items()}
    return sorted(((k, len(s), first[k]) for k, s in sets), key=str)


def near_copies():
    """Groups of texts of many sizes with up to a tenth of their words changed."""
    chance = random.Random(8)
    words, rows = [f"w{k}" for k in range(300)], []
    for size in (1, 2, 3, 8, 12, 19, 20, 60, 61, 400):
        base = chance.choices(words, k=size)
        for _ in range(9):
            changed = list(base)
            for _ in range(chance.randint(0, size // 20 + 1)):
                changed[chance.randrange(size)] = chance.choice(words)
            rows.append((100 + len(rows), " ".join(changed)))
    return rows


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "a b c"), (4, "A b C"), (5, "a  b\nc"), (5, "a  b\nc"), (6, "é b c"), (7, "word")]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 55)])
def test_links_equal_all_pairs(spark, width, percent):
    rows = ODD + near_copies()
    docs = spark.createDataFrame([(t, k, "x", 1) for k, t in rows], "text string, doc_id long, part string, n_shingles int")
    got = set_join.linked_documents(docs, width, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, width, percent)


def test_blocks_of_large_groups_lose_no_link(spark, monkeypatch):
    for name in ("BLOCK_ROWS", "BLOCK_TEXTS"):
        monkeypatch.setattr(set_join, name, 3)
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, set_join.linked_documents(docs, 3, 80).collect()), key=str) == plain(rows, 3, 80)


def test_no_rows_and_one_long_text(spark):
    assert set_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    long = " ".join(random.Random(2).choices([f"w{k}" for k in range(5000)], k=400_000))
    docs = spark.createDataFrame([(1, long), (2, long.replace("w17 ", "x ")), (3, "w1 w2")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in set_join.linked_documents(docs, 3, 90).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
