"""Ranked search for stated items in all documents, by the rarity of the words they share.

Only the words of the items matter, so each document is reduced to how often it has
those, and to its length. Documents that agree in these counts and in the length factor
m get equal scores whatever their texts; they form one class, which is scored once. Each
item keeps its best classes, and only these are expanded into documents, by ascending id.

Items are searched for in blocks of about BLOCK_TERMS words, one after another, so that
the words sent to all tasks have a known size however many items there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.shingles import slices
from cardwatch.storage import materialize

BLOCK_TERMS = 200_000
#: Scores that a task holds at a time.
SCORES = 2_000_000
#: A term is a run of letters and digits; every character beyond ASCII counts as a letter.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(LOWER).split()


def counted(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) -> (id, n, terms, times): the length in terms, and which words of the vocabulary occur how often."""
    width = max(1, len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for part in slices(texts):
                n, known = [], []
                for text in texts[part]:
                    words = terms(text)
                    n.append(len(words))
                    known.append([vocabulary[w] for w in words if w in vocabulary])
                sizes = [len(k) for k in known]
                flat = np.fromiter((i for k in known for i in k), np.int64, sum(sizes))
                seen, times = np.unique(np.repeat(np.arange(len(n)), sizes) * width + flat, return_counts=True)
                ends = np.searchsorted(seen, np.arange(len(n) + 1) * width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[part],
                        pa.array(n, pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array((seen % width).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    ],
                    ["id", "n", "terms", "times"],
                )

    return count


def scored(weights: np.ndarray, postings: pd.DataFrame, n_items: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(row, first, m, terms, times) -> (item, score, first, row) of each item's k best classes in a partition."""
    items, repeats = postings["item"].to_numpy(), postings["n"].to_numpy()
    from_, to = (np.searchsorted(postings["term"], np.arange(len(weights)), side) for side in ("left", "right"))

    def best(rows: np.ndarray) -> np.ndarray:
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        return rows[:, np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0]) < k]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, least = np.zeros((4, 0), np.int64), np.ones(n_items, np.int64)
        step = max(1, SCORES // n_items)
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                part = batch.slice(low, step)
                row, first, m = (part.column(c).to_numpy() for c in ("row", "first", "m"))
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                owner = np.repeat(np.arange(len(row)), np.diff(part.column("terms").offsets.to_numpy()))
                worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[owner]))
                scores = np.zeros(len(row) * n_items, np.int64)
                found = to[term] - from_[term]
                ends = np.cumsum(found)
                for start in range(0, int(ends[-1]) if len(ends) else 0, SCORES):
                    # The start-th meeting of a word with an item that has it, and those after it.
                    at = np.arange(start, min(start + SCORES, int(ends[-1])))
                    word = np.searchsorted(ends, at, "right")
                    posting = from_[term[word]] + at - (ends - found)[word]
                    np.add.at(scores, owner[word] * n_items + items[posting], worth[word] * repeats[posting])
                scores = scores.reshape(len(row), n_items)
                if len(row) > k:
                    least = np.maximum(least, np.partition(scores, len(row) - k, axis=0)[len(row) - k])
                c, item = np.nonzero(scores >= least)
                top = best(np.concatenate((top, np.stack((item, scores[c, item], first[c], row[c]))), axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in top], ["item", "score", "first", "row"])

    return score


def search_block(docs: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """`docs` (id, text) for the items whose words (item_id, term, n) are given."""
    spark = docs.sparkSession
    item_ids, items["item"] = np.unique(items["item_id"], return_inverse=True)
    words, items["term"] = np.unique(items["term"], return_inverse=True)
    vocabulary = {w.encode(): i for i, w in enumerate(words)}
    counts = docs.mapInArrow(counted(vocabulary), "id long, n long, terms array<int>, times array<int>")
    counts = materialize(counts.where("n > 0").withColumn("row", F.monotonically_increasing_id()))

    n_docs, n_terms = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(words), np.int64)
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    alike = ["m", "terms", "times"]
    length = F.expr(f"25L + (75L * n * {n_docs}L) div {max(1, n_terms)}L")
    members = counts.where("id is not null and size(terms) > 0").select("id", "row", length.alias("m"), "terms", "times")
    classes = members.groupBy(*alike).agg(F.min("row").alias("row"), F.min("id").alias("first"))
    score = scored(weights, items.sort_values("term")[["item", "term", "n"]], len(item_ids), k)
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "first", "row")
    best = classes.mapInArrow(score, "item long, score long, first long, row long").withColumn("_n", F.row_number().over(by_item))
    best = materialize(best.where(F.col("_n") <= k).select("item", "score", F.col("row").alias("class")))

    # At most k classes for each item of the block, so these tables can go to every task.
    heads = F.broadcast(best.select(F.col("class").alias("row")).distinct())
    heads = members.join(heads, "row").select(F.col("row").alias("class"), *alike)
    nth = F.row_number().over(Window.partitionBy("class").orderBy("id", "row"))
    firsts = members.join(F.broadcast(heads), alike).select("class", "id", "row").withColumn("_n", nth).where(F.col("_n") <= k)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id", "row"))
    ranked = firsts.join(F.broadcast(best), "class").withColumn("rank", rank).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, v) for i, v in enumerate(item_ids.tolist())], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The k best documents for each item (item_id, text): (item_id, rank, key, score), scores above 0 only.

    A word that df of N documents hold weighs floor(1000 * ln((2N + 2) / (2df + 1))), times
    a factor that grows with its occurrences tf and falls with the document's length; words
    that an item repeats count as often. Equal scores go by ascending key. Keys are whole
    numbers. Texts that are null or without terms, on either side, find nothing; documents
    with a null key count in the statistics only; rows with one key are ranked each, items
    with one id are taken together. No text is cut, and other columns are not read.
    """
    given = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    listed = items.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")
    )
    listed = materialize(listed.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n")))
    blocks = -(-listed.count() // BLOCK_TERMS)
    found = []
    for block in range(blocks):
        own = listed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if len(own):
            found.append(search_block(given, own, k))
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, id long, score long")
    return reduce(DataFrame.unionByName, found, none).withColumnRenamed("id", key)
