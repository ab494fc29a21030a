"""Results don't depend on the session's time zone."""

from collections import Counter

from cardwatch import jobs

from conftest import tables


def test_results_are_equal_in_another_zone(spark):
    def all_results():
        d = tables("sf0.001")
        found = [jobs.load_accounts(spark, d), jobs.watermark_table(spark, d), jobs.fraud_report(spark, d)]
        return [Counter(tuple(map(str, r)) for r in df.selectExpr(*[f"cast({c} as string)" for c in df.columns]).collect()) for df in found]

    want = all_results()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert all_results() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
