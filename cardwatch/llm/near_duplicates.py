"""Near duplicates by word shingles, through an index over MinHash signatures.

A signature has POSITIONS minima of PART_BITS bits, packed in chunks of four.
If two signatures differ in at most 2 * CHUNKS - 1 positions, some chunk differs in
at most one. So each chunk is indexed four times, each time with one position
masked, and every pair within that distance shares an entry. Two documents at the
threshold differ more than that two or three times in ten thousand, and even
then share an entry nearly always.

Documents with equal shingle sets are one class from the start. Classes that share
an entry and have close signatures form clusters, in which all pairs are then
compared on their full shingle sets. Only the links needed to hold a group
together leave a task. Entries and clusters too large for one task are dealt out
as pairs of blocks, so every pair still meets once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import mixed, shingle_sets, slices
from cardwatch.operators.components import link_groups
from cardwatch.storage import materialize

CHUNKS, PART_BITS = 5, 16
POSITIONS = 4 * CHUNKS
#: Signatures differing in more positions aren't compared further; a pair at the threshold does so once in a million times.
FAR = 12
#: Signatures, and characters of text, that one task compares at a time.
BLOCK_ROWS, BLOCK_CHARS = 4_000, 4_000_000
#: Texts of one cluster in a block. Those of two blocks are compared in square tables, which this bounds.
BLOCK_TEXTS = 1_000
SEEDS = np.random.default_rng(11).integers(1, 1 << 63, POSITIONS + 2, dtype=np.uint64)
PARTS = [f"part{c}" for c in range(CHUNKS)]


def signatures(texts: pd.Series, width: int) -> pd.DataFrame:
    """Size and a 128-bit hash of each text's shingle set, and its signature in chunks."""
    texts = texts.fillna("").tolist()
    return pd.concat([signed(texts[part], width) for part in slices(texts)], ignore_index=True)


def signed(texts: list[str], width: int) -> pd.DataFrame:
    hashes, sizes = shingle_sets(texts, width)
    some = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[some]
    out = {"n_shingles": sizes.astype(np.int64)}
    for name, seed in zip(("set_a", "set_b"), SEEDS[POSITIONS:]):
        out[name] = np.zeros(len(texts), np.uint64)
        out[name][some] = np.add.reduceat(mixed(hashes ^ seed), starts) if some.any() else 0
    for c, part in enumerate(PARTS):
        out[part] = np.zeros(len(texts), np.uint64)
        for k in range(4 * some.any()):
            least = np.minimum.reduceat(mixed(hashes ^ SEEDS[4 * c + k]), starts)
            out[part][some] |= mixed(least) >> np.uint64(64 - PART_BITS) << np.uint64(PART_BITS * k)
    return pd.DataFrame({k: v.view(np.int64) for k, v in out.items()})


def groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place linked to each of n places, given links between a and b."""
    least = np.arange(n)
    while len(a):
        x, y = least[a], least[b]
        apart = x != y
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (least[least] != least).any():
            least = least[least]
    return least


def merged(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`least` of `groups` after further links between a and b."""
    apart = least[a] != least[b]
    if not apart.any():
        return least
    own = np.flatnonzero(least != np.arange(len(least)))
    return groups(len(least), np.concatenate((own, a[apart])), np.concatenate((least[own], b[apart])))


def blocks_of(rows: pd.DataFrame) -> np.ndarray:
    """The block of each row where two blocks meet; links inside one are found where it is alone. Else, all differ."""
    own = rows["_own"].to_numpy()
    return np.where(own != rows["_other"].to_numpy(), own, -1 - np.arange(len(rows)))


def links(ids: np.ndarray, least: np.ndarray, known: np.ndarray | None = None) -> pd.DataFrame:
    """One link for each place that isn't the first of its group, nor linked to an earlier one by what is `known`.

    If rows come in order of their ids, links lead to the smallest id and mostly are the same ones from every task.
    """
    place = np.arange(len(ids))
    own = least != place
    if known is not None:
        own &= known == place
    return pd.DataFrame({"a": ids[own], "b": ids[least[own]]})


def close_signatures(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between rows of one entry whose signatures are close."""
    rows = rows.sort_values(["entry", "id"])
    entry, parts = rows["entry"].to_numpy(), rows[PARTS].to_numpy().view(np.uint64)
    first = np.searchsorted(entry, entry, "left")
    last = np.searchsorted(entry, entry, "right")
    least = known = at = np.arange(len(rows))
    block, step = blocks_of(rows), 1
    while len(at := at[at + step < last[at]]):
        differ = parts[at] ^ parts[at + step]
        for shift in (8, 4, 2, 1):  # brings any set bit of a part down to its lowest
            differ |= differ >> np.uint64(shift)
        far = np.bitwise_count(differ & np.uint64(0x0001_0001_0001_0001)).sum(axis=1)
        near = at[far <= FAR]
        least = merged(least, near, near + step)
        inside = near[block[near] == block[near + step]]
        known = merged(known, inside, inside + step)
        step += 1
    assert (least >= first).all()
    return links(rows["id"].to_numpy(), least, known)


def similar_sets(width: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between texts of one cluster of which the full shingle sets are similar."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "id"])
        hashes, sizes = shingle_sets(rows["text"].tolist(), width)
        ends = np.cumsum(sizes)
        bounds = np.flatnonzero(np.diff(rows["cluster"].to_numpy(), prepend=np.nan, append=np.nan) != 0)
        block, least, known = blocks_of(rows), np.arange(len(rows)), np.arange(len(rows))
        for low, high in zip(bounds[:-1], bounds[1:]):
            n = sizes[low:high]
            common = shared(hashes[ends[low] - n[0] : ends[high - 1]], np.repeat(np.arange(high - low), n), high - low)
            alike = 100 * common >= percent * (n[:, None] + n[None, :] - common)
            a, b = np.nonzero(np.triu(alike, 1))
            inside = block[low + a] == block[low + b]
            least[low:high] = low + groups(high - low, a, b)
            known[low:high] = low + groups(high - low, a[inside], b[inside])
        return links(rows["id"].to_numpy(), least, known)

    return compare


def shared(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many hashes each two of n sets share."""
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    owner, column = owner[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, wide = np.zeros((n, n), np.int64), max(1, 4_000_000 // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        low, high = np.searchsorted(column, (start, start + wide))
        if low < high:
            seen, place = np.unique(column[low:high], return_inverse=True)
            has = np.zeros((n, len(seen)), np.float32)
            has[owner[low:high], place] = 1
            total += (has @ has.T).astype(np.int64)
    return total


def text_blocks(texts: Column, chars: Column) -> Column:
    """Into how many blocks a cluster goes."""
    return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(chars / BLOCK_CHARS))


def dealt(rows: DataFrame, by: str, blocks: Column, bins: int, run: Callable, link: str) -> DataFrame:
    """Runs `run` on groups of whole values of `by`; values of several blocks go out as pairs of blocks."""
    several = F.col("_blocks") > 1
    own = F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("_blocks"))
    return (
        rows.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .groupBy(
            several.alias("s"),
            F.when(several, F.col(by)).otherwise(F.pmod(F.xxhash64(by), F.lit(bins))).alias("g"),
            F.least("_own", "_other").alias("i"),
            F.greatest("_own", "_other").alias("j"),
        )
        .applyInPandas(run, f"a {link}, b {link}")
    )


def joined(pairs: DataFrame) -> DataFrame:
    """(id, group_id) of everything that the links (a, b) connect; group_id is the smallest id.

    Most ids only have links to smaller ones. Such an id joins the group of the smallest, its
    hub, and its other links then lead from there. So groups are sought among few ids only.
    """
    ends = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    stars = materialize(ends.groupBy("a").agg(F.min("b").alias("hub"), F.collect_set("b").alias("smaller")))
    inner = materialize(stars.select(F.explode("smaller").alias("id"), F.col("hub").alias("value")).distinct())
    up = stars.select(F.col("a").alias("id"), F.col("hub").alias("value")).join(inner, "id", "left_semi")
    groups = materialize(link_groups(inner.select("id"), inner.unionByName(up)).select("id", "group_id"))
    outer = stars.join(groups, F.col("a") == F.col("id"), "left_anti")
    return groups.unionByName(outer.join(groups, F.col("hub") == F.col("id")).select(F.col("a").alias("id"), "group_id"))


def perhaps_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows whose `id` is one of `ids`, and about one in sixteen of the others.

    A join by id would send the text of every row to another task. A bitmap with two bytes
    for each of `ids` goes to all tasks instead, and most other rows stay where they lie.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(16 * (1 + ids.count()))) + 1
    bit = F.bitmap_bit_position(place)
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = (F.bitmap_bucket_number(place) == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(maps), held).select(*rows.columns)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each row.

    Documents are linked if their sets of `width`-word shingles have at least
    `percent` in common of what either has; component_id is the smallest key that a
    document reaches over links, its own included. Keys are whole numbers. A document
    without words is linked with nothing; neither is a row with a null key, whose
    component is null. Rows with one key are taken as versions of one document.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in ["n_shingles", "set_a", "set_b", *PARTS]))
    def sign(texts: pd.Series) -> pd.DataFrame:
        return signatures(texts, width)

    given = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = materialize(given.select("id", sign("text").alias("s")).select("id", "s.*"))
    same = ["n_shingles", "set_a", "set_b"]
    whole = sets.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = materialize(whole.groupBy(*same).agg(F.min("id").alias("id"), *[F.first(p).alias(p) for p in PARTS]))

    masks = [~(0xFFFF << PART_BITS * k) & (1 << 64) - 1 for k in range(4)]
    entries = F.array(
        *[
            F.xxhash64(F.lit(4 * c + k), F.col(part).bitwiseAND(F.lit(mask - (1 << 64) * (mask >> 63))))
            for c, part in enumerate(PARTS)
            for k, mask in enumerate(masks)
        ]
    )
    # Few entries are shared, so signatures move for those only. Both uses of `held` share its shuffle.
    held = classes.select("id", F.explode(entries).alias("entry")).repartition("entry")
    shared_entries = held.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(held.join(shared_entries, "entry")).join(classes.select("id", *PARTS), "id")
    n_classes = classes.count()
    near = dealt(met, "entry", F.ceil(F.col("n") / BLOCK_ROWS), 1 + n_classes // 20_000, close_signatures, "long")

    clusters = materialize(joined(near).withColumnRenamed("group_id", "cluster"))
    texts = perhaps_among(given, clusters)
    lengths = texts.select("id", F.length("text").alias("n")).join(clusters, "id")
    chars = materialize(lengths.groupBy("cluster").agg(F.sum("n").alias("chars"), F.count(F.lit(1)).alias("texts")))
    bins = 1 + (chars.agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS
    sized = texts.join(materialize(clusters.join(chars, "cluster")), "id")
    similar = dealt(sized, "cluster", text_blocks(F.col("texts"), F.col("chars")), bins, similar_sets(width, percent), "long")

    linked = joined(similar)
    components = classes.select(*same, "id").join(linked, "id", "left").select(*same, F.coalesce("group_id", "id").alias("c"))
    return sets.join(components, same, "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("c", "id")).alias("component_id")
    )
