"""Secrets in text: credentials by form, and random strings by entropy.

Three forms are found by pattern: values assigned to a name such as `password`,
access keys, and long hexadecimal strings. Other secrets show by their
randomness: a window slides over every long string of key characters, and where
the Shannon entropy of the window is high for its character class, the string is
reported. The window's character counts are updated by the character that
enters and the one that leaves. Strings that are random but harmless, such as
UUIDs, or that hold a listed placeholder, are let pass.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind -> pattern, group that holds the secret, and its least length.
FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
#: Tells quickly that a text can't hold a kind, which most texts don't.
HINTS = {"assign": r"""(?i)(word|passwd|secret|token|key)["']?\x20*[:=]""", "access": "AKIA", "hex": "[0-9a-f]{32}"}

#: Long strings of key characters with digits and letters; words and rulers have only one of them.
#: Only the first character of a string is tried, which keeps very long ones cheap.
MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]+"
WINDOW = 20
#: The codes of those characters, from + to z.
FIRST_CODE, CODES = 43, 80
#: Class -> the characters it is made of and the bits per character from which a window counts as random.
CLASSES = {"hexadecimal": ("^[0-9a-fA-F]+$", 3.0), "base 64": ("", 3.7)}
#: Random by nature or stand-ins for a secret, neither of which gives anything away.
ALLOWED = [
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|dummy|x{6}|0123456789|abcdefghij",
]


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that don't overlap, as structs (start, end, kind, value), without the short ones."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("all"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        one = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        long = F.length(part["value"]) >= least
        return F.struct(
            F.coalesce(end, start).alias("at"), F.when(long, F.concat(state["out"], F.array(one))).otherwise(state["out"]).alias("out")
        )

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("out")), step, lambda s: s["out"])


def form_spans(text: Column) -> Column:
    """Spans of all three forms, in order of start, then of kind as listed."""
    kinds = [
        F.when(text.rlike(HINTS[kind]), F.transform(spans(text, kind, *how), ranked(rank)))
        for rank, (kind, how) in enumerate(FORMS.items())
    ]
    return F.sort_array(F.concat(*[F.coalesce(k, F.array()) for k in kinds]))


def ranked(rank: int) -> Callable[[Column], Column]:
    """Puts the place of a span's kind after its start, so that spans sort by both."""
    return lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], s["kind"], s["value"])


def highest_entropy(value: Column) -> Column:
    """The most bits per character that any window of WINDOW characters has.

    With n characters of each kind in a window of w, the entropy is
    log2(w) - sum(n log2 n) / w. One step changes two of the counts.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CODE)
    return F.transform(F.array(codes), lowest_sum)[0] * (-1.0 / WINDOW) + F.log2(F.lit(float(WINDOW)))


def lowest_sum(codes: Column) -> Column:
    """The least sum of n log2 n over the windows of an array of character codes."""

    def bits(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        came = codes[i]
        went = F.when(i >= WINDOW, codes[i - WINDOW]).otherwise(F.lit(-1))
        counts = state["counts"]
        same = came == went
        more, less = F.get(counts, came), F.get(counts, went)
        total = state["sum"] + F.when(same, 0.0).otherwise(
            bits(more + 1) - bits(more) + F.when(went >= 0, bits(less - 1) - bits(less)).otherwise(0.0)
        )
        changed = F.transform(
            counts, lambda n, c: n + F.when(c == came, 1).otherwise(0) - F.when(c == went, 1).otherwise(0)
        )
        full = i >= WINDOW - 1
        return F.struct(
            changed.alias("counts"), total.alias("sum"), F.when(full, F.least(state["low"], total)).otherwise(state["low"]).alias("low")
        )

    start = F.struct(F.array_repeat(F.lit(0), CODES).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["low"])


def random_spans(text: Column) -> Column:
    """Strings with a window too random for their class, outside the allow-list."""

    def random(s: Column) -> Column:
        value = s["value"]
        allowed = reduce(lambda a, b: a | b, [value.rlike(p) for p in ALLOWED])
        hexadecimal, limit = CLASSES["hexadecimal"]
        least = F.when(value.rlike(hexadecimal), limit).otherwise(CLASSES["base 64"][1])
        return F.when(allowed, False).otherwise(highest_entropy(value) >= least)

    return F.when(text.rlike(MIXED), F.filter(spans(text, "random", MIXED, 0, WINDOW), random))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds `forms`, the spans found by form, and `secrets`, these and the random strings that none of them covers.

    Both are arrays of (start, rank, end, kind, value) in order of start, empty for
    null and empty texts. Spans can overlap. Columns that had these names are replaced.
    """
    given = F.coalesce(F.col(text), F.lit(""))

    def uncovered(s: Column) -> Column:
        def covers(f: Column) -> Column:
            before = F.substring(s["value"], F.lit(1), f["start"] - s["start"])
            named = (f["kind"] == "assign") & before.rlike("^[A-Za-z_-]*$")  # as in db_password=
            return (s["end"] <= f["end"]) & (s["start"] < f["end"]) & ((f["start"] <= s["start"]) | named)

        return ~F.exists("forms", covers)

    others = F.transform(F.filter(F.coalesce("_random", F.array()), uncovered), ranked(len(FORMS)))
    return (
        docs.withColumn("forms", form_spans(given))
        .withColumn("_random", random_spans(given))
        .withColumn("secrets", F.when(F.size("_random") > 0, F.sort_array(F.concat("forms", others))).otherwise(F.col("forms")))
        .drop("_random")
    )


def listed(found: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, found: Column) -> Column:
    """The text with each span (start, end, kind) replaced by its kind in brackets; overlapping spans merge."""
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        label = F.concat(F.lit("["), s["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(new, F.concat(state["out"], F.array(gap, label))).otherwise(state["out"]).alias("out"),
        )

    rest = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, first, step, rest)).otherwise(text)
