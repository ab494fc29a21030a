"""Previous and next row of a sequence, without sending a whole sequence to one task.

`lag`/`lead` over `Window.partitionBy(card)` put every row of a card into one
task; a card holding a tenth of all transactions would make that task a
straggler that no skew handling can split. So only short sequences are ordered
as a whole, and each long one is cut into time buckets. Inside a bucket the window works as usual; a bucket's first row
takes its predecessor from the last row of the nearest earlier non-empty
bucket (and its last row the successor from the next bucket's first), found
from a per-bucket summary with one row per (key, bucket). The result equals
the plain window exactly, because buckets are a monotone function of the
first ordering column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import scalars as S

# Bucket width in seconds. An hour keeps a hot card's rows spread over many
# tasks while the summary stays at most one row per card and hour.
DEFAULT_BUCKET_SECONDS = 3600
# Rows that one task takes at a time, and the longest sequence that it takes whole.
TASK_ROWS, SEQUENCE_ROWS = 50_000, 200_000


def with_neighbours(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    time_col: str,
    prev_cols: dict[str, str],
    next_cols: dict[str, str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    sequence_rows: int = SEQUENCE_ROWS,
) -> DataFrame:
    """Add `prev_cols` (output name -> column of the previous row) and
    `next_cols` (output name -> column of the next row), within `key`, in
    `order`. `order[0]` must be `time_col`, a timestamp; rows with a null key or
    time have no neighbours. Sequences of more than `sequence_rows` rows are cut by time.
    `df` is read several times.
    """
    if order[0] != time_col:
        raise ValueError("the first ordering column must be the bucketed time column")
    keys = [key] if isinstance(key, str) else list(key)
    placed = F.col(time_col).isNotNull()
    for k in keys:
        placed = placed & F.col(k).isNotNull()
    long_keys = _long_keys(df, keys, sequence_rows)
    long = _in_buckets(df.filter(placed).join(long_keys, keys, "left_semi"), keys, order, time_col, prev_cols, next_cols, bucket_seconds)
    w = Window.partitionBy(*keys).orderBy(*order)
    short = df.filter(placed).join(long_keys, keys, "left_anti").select(
        *df.columns,
        *[F.lag(c).over(w).alias(name) for name, c in prev_cols.items()],
        *[F.lead(c).over(w).alias(name) for name, c in next_cols.items()],
    )
    return short.select(*long.columns).unionByName(long).unionByName(df.filter(~placed), allowMissingColumns=True)


def _long_keys(df: DataFrame, keys: list[str], sequence_rows: int) -> DataFrame:
    """Keys with more than `sequence_rows` rows; no more than there are rows divided by that."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return F.broadcast(counts.filter(F.col("_n") > sequence_rows).select(*keys))


def _in_buckets(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_col: str,
    prev_cols: dict[str, str],
    next_cols: dict[str, str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """`with_neighbours` of rows with keys and times, each sequence cut into time buckets."""
    b = "_bucket"
    data = df.withColumn(b, F.floor(S.epoch_seconds(F.col(time_col)) / F.lit(bucket_seconds)))
    w = Window.partitionBy(*keys, b).orderBy(*order)
    prev_src = sorted(set(prev_cols.values()))
    next_src = sorted(set(next_cols.values()))
    inner = data.select(
        "*",
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in prev_src],
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in next_src],
    )
    # Per bucket: its first row (for the bucket before) and its last row (for the one after).
    summary = data.groupBy(*keys, b).agg(
        F.min(F.struct(*order, *[F.col(c).alias(f"n_{c}") for c in next_src])).alias("_head"),
        F.max(F.struct(*order, *[F.col(c).alias(f"p_{c}") for c in prev_src])).alias("_tail"),
    )
    ws = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(
        *keys,
        b,
        F.lag("_tail").over(ws).alias("_before"),
        F.lead("_head").over(ws).alias("_after"),
    )
    joined = inner.join(summary, on=[*keys, b], how="left")

    def pick(edge: str, inner_col: str, outer: Column) -> Column:
        return F.when(F.col(edge), outer).otherwise(F.col(inner_col))

    return joined.select(
        *df.columns,
        *[
            pick("_first", f"_lag_{src}", F.col("_before").getField(f"p_{src}")).alias(name)
            for name, src in prev_cols.items()
        ],
        *[
            pick("_last", f"_lead_{src}", F.col("_after").getField(f"n_{src}")).alias(name)
            for name, src in next_cols.items()
        ],
    )


def with_neighbours_by_run(
    df: DataFrame,
    key: str,
    order: list[str],
    prev_cols: dict[str, str],
    next_cols: dict[str, str],
    sequence_rows: int = SEQUENCE_ROWS,
) -> DataFrame:
    """`with_neighbours` after each of a series of runs, for rows that hold from `_first_run` to `_last_run`.

    A row is repeated only where its neighbours change, with the span of runs over which
    they stay. One more row in a sequence changes those of two others at most, so the
    result grows with the rows and not with rows times runs. `df` is read several times.
    Keys with more than `sequence_rows` rows are too long for one task. Their rows are told
    apart by run, and their sequences cut by time.
    """
    long_keys = _long_keys(df, [key], sequence_rows)
    own = df.columns
    names = [*own, *prev_cols, *next_cols]

    placed = F.col(key).isNotNull() & F.col(order[0]).isNotNull()
    each_run = df.filter(placed).join(long_keys, key, "left_semi").withColumn("_run", F.explode(F.sequence("_first_run", "_last_run")))
    long = _in_buckets(each_run, [key, "_run"], order, order[0], prev_cols, next_cols)
    long = long.withColumns({"_first_run": F.col("_run"), "_last_run": F.col("_run")}).select(*names)

    def cut(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in (key, *order)]))
        row, first, last, before, after = _spans(
            pc.equal(table[key][1:], table[key][:-1]).to_numpy(), table["_first_run"].to_numpy(), table["_last_run"].to_numpy()
        )
        spans = {"_first_run": first, "_last_run": last}
        columns = {c: pa.array(spans[c], pa.int32()) if c in spans else table[c].take(pa.array(row)) for c in own}
        for cols, place in ((prev_cols, before), (next_cols, after)):
            columns |= {name: table[c].take(pa.array(place, mask=place < 0)) for name, c in cols.items()}
        return pa.table(columns)

    bins = 1 + df.count() // TASK_ROWS
    short = df.filter(placed).join(long_keys, key, "left_anti")
    schema = df.select("*", *[F.col(c).alias(name) for name, c in [*prev_cols.items(), *next_cols.items()]]).schema
    short = short.select(*own).groupBy(F.pmod(F.xxhash64(key), F.lit(bins))).applyInArrow(cut, schema)
    alone = df.filter(~placed)
    return short.unionByName(long).unionByName(alone, allowMissingColumns=True)


def _spans(same_key: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place, first run, last run, place before and place after (-1: none) of each stretch of
    runs over which a row keeps its neighbours. Rows are in order; `same_key` tells whether
    each but the first has the key of the one before it."""
    sequence = np.append(0, np.cumsum(~same_key.astype(bool)))
    since, before, after = first.copy(), np.full(len(first), -1), np.full(len(first), -1)
    found = []
    for run in range(int(first.min()), int(last.max()) + 1):
        here = np.flatnonzero((first <= run) & (run <= last))
        left, right = np.full(len(here), -1), np.full(len(here), -1)
        joined = np.flatnonzero(sequence[here[1:]] == sequence[here[:-1]])
        left[joined + 1], right[joined] = here[joined], here[joined + 1]
        changed = here[(first[here] < run) & ((left != before[here]) | (right != after[here]))]
        found.append((changed, since[changed], np.full(len(changed), run - 1), before[changed], after[changed]))
        since[changed], before[here], after[here] = run, left, right
        ending = here[last[here] == run]
        found.append((ending, since[ending], last[ending], before[ending], after[ending]))
    return tuple(np.concatenate(c) for c in zip(*found))
