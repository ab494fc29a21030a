"""What lies far into a long text, or is very short, counts as much as anything else."""

import random

from cardwatch.llm import contamination, languages, toxicity

CHANCE = random.Random(21)
WORDS = ["".join(CHANCE.choice("bcdfglmnprst") + CHANCE.choice("aeiou") for _ in range(3)) for _ in range(500)]


def prose(n):
    return " ".join(CHANCE.choices(WORDS, k=n))


def test_insults_at_the_end_of_long_texts_are_learned(spark):
    # Made-up insult; every toxic example has it only after thousands of characters.
    labelled = [(k, prose(600) + (". You blockhead" if k % 2 else "."), k % 2) for k in range(160)]
    table, bias = toxicity.fit(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
    assert toxicity.highest(f"{prose(20)}. Such a blockhead", table) + bias > 0 > toxicity.highest(prose(300), table) + bias


def test_language_is_learned_from_all_of_a_text(spark):
    far = {"x": "zork", "y": "quim"}
    rows = [(k, f"{'1 2 3 ' * 2_000} {far[lang]} {prose(5)}", lang) for k in range(10) for lang in far]
    learned = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(word.encode() in learned[lang] for lang, word in far.items())


def test_short_benchmark_items_are_found_as_they_are(spark):
    items = [(1, "three word item"), (2, "Three  Word\nITEM"), (3, "solo"), (4, " "), (5, None)]
    docs = [(1, f"{prose(50)} three word item {prose(9)}"), (2, "three word"), (3, "item solo three"), (4, None), (5, "word item")]
    found = contamination.leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (1, 2, 0), (3, 3, 0)]


def test_template_travels_to_workers_by_value():
    """A cached wrapper would make workers import the library, which they may not have."""
    from cardwatch.llm import chat

    assert type(chat.escaped) is type(chat.marked_turns)
