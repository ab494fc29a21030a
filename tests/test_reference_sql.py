"""DataFrame queries against their reference SQL, run by DuckDB on the same tables."""

from collections import Counter
import decimal

import duckdb
import pytest

from cardwatch import jobs
from cardwatch.plans import reference_sql

from conftest import tables

TABLES = ["txn_feed", "terminal_feed", "blacklist_feed", "src_accounts", "src_cards", "src_clients"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.all_queries()))
def test_query_matches_reference_sql(spark, sf, name):
    d = tables(sf)
    got = getattr(jobs, name)(spark, d)
    want = duck_rows(d, reference_sql.all_queries()[name])
    assert bag(got.collect()) == bag(want)
