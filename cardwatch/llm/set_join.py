"""Documents whose sets of word shingles overlap, found in tiles of like size.

Two sets can only be similar if their sizes are close. A tile takes all pairs of which
the larger set has a size in its band. In a tile, similar sets differ in at most d
shingles. So when all shingles are dealt into d + 1 parts by their hash, two similar
sets agree in some part altogether, and only sets that do are compared.

They are compared by bitmaps first: each shingle flips one of BITS bits. Two sets differ
in at least as many shingles as their bitmaps do in bits, which bounds the overlap from
above. Sets that this bound allows form clusters. In a cluster, pairs of different groups
that the bound allows are intersected as sorted arrays, which settles the matter.

Documents with equal sets are one class from the start. Parts and clusters too large for
one task are dealt out as pairs of blocks, so every pair still meets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.near_duplicates import dealt, groups, joined, links
from cardwatch.llm.shingles import mixed, shingle_sets, slices
from cardwatch.storage import materialize

BITS = 512
#: Bitmaps that one task compares at a time, and texts and their characters.
BLOCK_ROWS, BLOCK_TEXTS, BLOCK_CHARS = 4_000, 8_000, 8_000_000
SEEDS = np.random.default_rng(13).integers(1, 1 << 63, 4, dtype=np.uint64)
#: Largest set of each band.
TOPS = [4]
while TOPS[-1] < 1 << 40:
    TOPS.append(TOPS[-1] * 3 // 2)
TOPS = np.array(TOPS)


def bitmaps(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of BITS / 64 words for each of n sets."""
    flips = np.bincount(owner * BITS + (mixed(hashes ^ SEEDS[0]) % np.uint64(BITS)).astype(np.int64), minlength=n * BITS)
    return np.packbits((flips & 1).astype(bool)).view(np.uint64).reshape(n, BITS // 64)


def parts(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, a hash of each of its parts in each of its tiles; and how many these are."""
    owners, keys = [], []
    band = np.searchsorted(TOPS, sizes)
    for tile in range(len(TOPS)):
        n_parts = int(2 * TOPS[tile] * (100 - percent) // (100 + percent)) + 1
        smaller = (band < tile) & (100 * sizes >= percent * (TOPS[tile - 1] + 1))
        here = (sizes > 0) & ((band == tile) | smaller)
        if n_parts == 1 or not here.any():
            continue  # with one part, only equal sets are similar
        place = np.cumsum(here) - 1
        own = np.repeat(here, sizes)
        h, at = hashes[own], np.repeat(place, sizes)[own]
        # The arrays are sorted, so a part is a stretch of each.
        part = ((h >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(int(here.sum()) * n_parts, np.uint64)
        np.add.at(sums, at * n_parts + part, mixed(h ^ SEEDS[1]))
        number = np.arange(len(sums), dtype=np.uint64) % np.uint64(n_parts) + np.uint64(tile << 48)
        keys.append(mixed(sums + mixed(number ^ SEEDS[2])))
        owners.append(np.repeat(np.flatnonzero(here), n_parts))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(sizes), np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.bincount(owner, minlength=len(sizes))


def signed(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) -> size, 128-bit hash, bitmap and parts of each text's shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for part in slices(texts):
                hashes, sizes = shingle_sets(texts[part], width)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                whole = np.zeros((2, len(sizes)), np.uint64)
                for k in (0, 1):
                    np.add.at(whole[k], owner, mixed(hashes ^ SEEDS[2 + k]))
                keys, n_keys = parts(hashes, sizes, percent)
                bits = bitmaps(hashes, owner, len(sizes))
                columns = {
                    "id": batch.column("id")[part],
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "set_a": pa.array(whole[0].view(np.int64)),
                    "set_b": pa.array(whole[1].view(np.int64)),
                    "bits": listed(bits.view(np.int64).ravel(), np.full(len(sizes), bits.shape[1])),
                    "parts": listed(keys.view(np.int64), n_keys),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return sign


def listed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values))


def allowed(a: np.ndarray, b: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes a and b that differ in at least `differ` shingles can be similar."""
    fits = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
    return fits & ((a + b - differ) * (100 + percent) >= 2 * percent * (a + b))


def close_bitmaps(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between sets with an equal part whose bitmaps allow them to be similar."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part", kind="stable")
        last = np.searchsorted(rows["part"], rows["part"], "right")
        bits, size = np.stack(rows["bits"].to_numpy()).view(np.uint64), rows["n_shingles"].to_numpy()
        least, at, step = np.arange(len(rows)), np.arange(len(rows)), 1
        while len(at := at[at + step < last[at]]):
            to_do = at[least[at] != least[at + step]]
            differ = np.bitwise_count(bits[to_do] ^ bits[to_do + step]).sum(axis=1, dtype=np.int64)
            near = to_do[allowed(size[to_do], size[to_do + step], differ, percent)]
            if len(near):
                known = np.flatnonzero(least != np.arange(len(rows)))
                least = groups(len(rows), np.concatenate((known, near)), np.concatenate((least[known], near + step)))
            step += 1
        return links(rows["id"].to_numpy(), least)

    return compare


def similar_sets(width: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between texts of one cluster whose sets are similar, enough to hold each group together."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cluster", kind="stable")
        hashes, sizes = shingle_sets(rows["text"].tolist(), width)
        bits = bitmaps(hashes, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        last = np.searchsorted(rows["cluster"], rows["cluster"], "right")
        group = np.arange(len(rows))
        for k, own in enumerate(sets):
            others = np.arange(k + 1, last[k])
            others = others[group[others] != group[k]]
            if not len(others):
                continue
            differ = np.bitwise_count(bits[others] ^ bits[k]).sum(axis=1, dtype=np.int64)
            for other in others[allowed(sizes[others], sizes[k], differ, percent)]:
                if group[other] == group[k]:
                    continue
                place = np.searchsorted(own, sets[other])
                common = int((own[np.minimum(place, len(own) - 1)] == sets[other]).sum())
                if 100 * common >= percent * (len(own) + len(sets[other]) - common):
                    both = sorted((group[k], group[other]))
                    stretch = group[: last[k]]
                    stretch[stretch == both[1]] = both[0]
        return links(rows["id"].to_numpy(), group)

    return compare


def linked_documents(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each row.

    Documents link if their sets of `width`-word shingles have at least `percent` in common
    of what either has; component_id is the smallest key that a document reaches over links,
    its own included. Keys are whole numbers. A text with fewer words is one shingle; one
    that is null or without words is linked with nothing, and neither is a row with a null
    key, whose component is null. Rows with one key are taken as versions of one document.
    Texts are used whole: a task needs some 50 bytes for each word of its longest one. Other
    columns are not read.
    """
    given = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    same = ["n_shingles", "set_a", "set_b"]
    schema = "id long, n_shingles long, set_a long, set_b long, bits array<long>, parts array<long>"
    sets = materialize(given.mapInArrow(signed(width, percent), schema))
    whole = sets.where("id is not null and n_shingles > 0")
    classes = materialize(whole.groupBy(*same).agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("parts").alias("parts")))

    # Of parts that the same sets agree in, one is enough. Both uses of `held` share its shuffle.
    held = classes.select("id", F.explode("parts").alias("part")).repartition("part")
    who = [F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"who{k}") for k in (0, 1)]
    shared = held.groupBy("part").agg(F.count(F.lit(1)).alias("n"), *who).where("n > 1")
    shared = shared.groupBy("n", "who0", "who1").agg(F.min("part").alias("part")).select("part", "n")
    met = materialize(held.join(shared, "part"))
    rows = met.join(classes.select("id", "n_shingles", "bits"), "id")
    near = dealt(rows, "part", F.ceil(F.col("n") / BLOCK_ROWS), 1 + met.count() // 20_000, close_bitmaps(percent), "long")

    clusters = materialize(joined(near).withColumnRenamed("group_id", "cluster"))
    lengths = given.select("id", F.length("text").alias("n")).join(clusters, "id")
    sizes = materialize(lengths.groupBy("cluster").agg(F.sum("n").alias("chars"), F.count(F.lit(1)).alias("texts")))
    bins = 1 + (sizes.agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("chars") / BLOCK_CHARS))
    # Written, so that Spark knows how few they are and leaves the other texts where they lie.
    texts = given.join(materialize(clusters.join(sizes, "cluster")), "id")
    similar = dealt(texts, "cluster", blocks, bins, similar_sets(width, percent), "long")

    linked = joined(similar).withColumnRenamed("group_id", "first")
    components = classes.select(*same, "id").join(linked, "id", "left").select(*same, F.coalesce("first", "id").alias("first"))
    return sets.select("id", *same).join(components, same, "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("component_id")
    )
