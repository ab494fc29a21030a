"""Tables that already have columns named like those an operator adds."""

from pyspark.sql import functions as F

from cardwatch.llm import mixing, quality, secret_scan, texts

ROWS = [(1, "one two three", "a", "old"), (2, None, "b", "old"), (3, "four five", None, "old")]


def table(spark, *names):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string, other string")
    return rows.withColumns({name: F.lit("old") for name in names})


def test_added_columns_replace_those_of_the_same_name(spark):
    cases = [
        (lambda d: mixing.mix(d, texts.n_words(F.col("text")), [5.0, 2.0, 1.0]), ["size", "source_size", "target", "copies"]),
        (quality.measured, list(quality.MEASURES)),
        (secret_scan.scan, ["forms", "secrets"]),
    ]
    for operator, added in cases:
        got = operator(table(spark, *added))
        plain = operator(table(spark))
        assert sorted(got.columns) == sorted(plain.columns) == sorted(["doc_id", "text", "source", "other", *added])
        assert got.select(plain.columns).orderBy("doc_id").collect() == plain.orderBy("doc_id").collect()
