"""Neighbours in a sequence after each of many runs."""

import datetime as dt
import random

import pytest

from cardwatch.operators.neighbours import with_neighbours, with_neighbours_by_run


@pytest.mark.parametrize("sequence_rows", [1000, 20])
def test_neighbours_by_run_equal_each_run_alone(spark, sequence_rows):
    rng, rows = random.Random(5), []
    for k in range(120):
        card, first = rng.choice(["a", "b", "b", "b", None]), rng.randrange(40)
        at = None if k % 30 == 7 else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(9000))
        rows.append((f"t{k:03}", card, at, rng.choice(["X", "Y", None]), first, rng.choice([39, 39, rng.randrange(first, 40)])))
    df = spark.createDataFrame(rows, "id string, card string, at timestamp_ntz, city string, _first_run int, _last_run int")
    found = with_neighbours_by_run(df, "card", ["at", "id"], {"prev_city": "city"}, {"next_at": "at"}, sequence_rows).collect()

    expected = set()
    for run in range(40):
        here = [r for r in rows if r[4] <= run <= r[5]]
        expected |= {(run, r[0], None, None) for r in here if r[1] is None or r[2] is None}
        for card in "ab":
            line = sorted((r for r in here if r[1] == card and r[2]), key=lambda r: (r[2], r[0]))
            for before, r, after in zip([None, *line], line, [*line[1:], None]):
                expected.add((run, r[0], before and before[3], after and after[2]))
    by_run = [(run, r.id, r.prev_city, r.next_at) for r in found for run in range(r._first_run, r._last_run + 1)]
    assert len(by_run) == len(expected) and set(by_run) == expected
    if sequence_rows == 1000:
        assert len(found) <= 5 * len(rows)


def test_long_sequences_have_the_neighbours_of_short_ones(spark):
    rng = random.Random(3)
    rows = [(f"t{k:03}", rng.choice("abbbb"), dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(900))) for k in range(150)]
    df = spark.createDataFrame([*rows, ("x", None, rows[0][2]), ("y", "b", None)], "id string, card string, at timestamp_ntz")
    whole, cut = (
        with_neighbours(df, "card", ["at", "id"], "at", {"before": "id"}, {"after": "id"}, sequence_rows=n).collect() for n in (1000, 50)
    )
    expected = {("x", None, None), ("y", None, None)}
    for card in "ab":
        line = [r[0] for r in sorted((r for r in rows if r[1] == card), key=lambda r: (r[2], r[0]))]
        expected |= set(zip(line, [None, *line], [*line[1:], None]))
    for found in (whole, cut):
        assert len(found) == 152 and {(r.id, r.before, r.after) for r in found} == expected
