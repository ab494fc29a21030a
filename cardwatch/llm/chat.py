r"""Conversations as training text, with the spans that a loss should cover.

A template is any function that turns a list of (role, text) into one string.
Nothing is assumed about it: the conversation is rendered turn by turn, each
output is compared with the one before, and what was added is the new turn's
span. Rendering the turn once more with a marker for its text tells the text
from what the template puts around it. A template that changes earlier turns
when a new one comes is found this way too; its spans would be wrong, so such a
conversation gets none.

The template given here marks turns with `###` and `</turn>` and puts a backslash
into control strings inside texts, so that each turn can be read back exactly.
"""

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A private-use character; stands for a turn's text.
MARKER = "\ue0ff"
OPEN, CLOSE = "### ", " </turn>\n"
CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/")

Template = Callable[[list[tuple[str, str]]], str]


def escaped(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """One `### role: text </turn>` line per turn."""
    return "".join(f"{OPEN}{escaped(role).replace(':', chr(92) + ':')}: {escaped(text)}{CLOSE}" for role, text in turns)


def rendered(turns: list[tuple[str, str]], template: Template, learned: set[str]) -> tuple[str, list[dict], bool]:
    """The whole text, the span of each learned turn's own text, and whether the template rewrote history."""
    before, spans = template([]), []
    for k, (role, _) in enumerate(turns):
        now = template(turns[: k + 1])
        if not now.startswith(before):
            return template(turns), [], True
        if role in learned:
            probe = template([*turns[:k], (role, MARKER)])
            start = probe.find(MARKER, len(before))
            if start < 0 or not now.startswith(probe[:start]):
                return template(turns), [], True
            spans.append({"start": start, "end": len(now) - (len(probe) - start - len(MARKER))})
        before = now
    return before, spans, False


def format_conversations(turns: DataFrame, template: Template = marked_turns, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, turn, role, text) -> (conv_id, n_turns, formatted, loss, rewrites_history).

    `loss` holds the spans of the learned roles' texts in code points, ends
    exclusive. Null roles and texts count as empty; turns with one number are
    ordered by role and text; repeated rows stay; rows with a null conv_id form one
    conversation. A conversation is rendered in one task, once for each of its
    turns, so the time for it grows with the square of its length.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    @F.pandas_udf("formatted string, loss array<struct<start:int,end:int>>, rewrites_history boolean")
    def render(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, texts in batches:
            rows = [rendered([*zip(r, t)], template, set(learned)) for r, t in zip(roles, texts)]
            yield pd.DataFrame(rows, columns=["formatted", "loss", "rewrites_history"])

    return whole.withColumn("_r", render(F.col("turns.role"), F.col("turns.text"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), "_r.*"
    )


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_of(formatted: Column) -> Column:
    """The turns that `marked_turns` wrote, read back as an array of (role, text)."""
    whole = F.filter(F.split(formatted, CLOSE), lambda t: t != "")
    part = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return F.transform(
        whole,
        lambda t: F.struct(
            unescaped(F.regexp_extract(t, part, 1)).alias("role"), unescaped(F.regexp_extract(t, part, 2)).alias("text")
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped, in order and with nothing between."""
    pieces = F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(pieces, "")


def digests(conversations: DataFrame) -> DataFrame:
    """What a formatted corpus holds, read back from its text: one row per conversation
    with hashes of all turns and of the learned text, to compare with the source."""
    listed = F.transform(turns_of(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.withColumn("_learned", learned_text(F.col("formatted"), F.col("loss"))).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "rewrites_history",
    )
