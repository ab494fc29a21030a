"""How many tokens a text costs, without making the tokens.

A byte-pair tokenizer starts from single symbols and merges adjacent pairs,
lowest rank first. Each merge takes one symbol away, so the count is the
number of first symbols less the number of merges. The pairs wait in a heap and
the symbols form a linked list, so a word of n symbols costs n log n, however
long it is. Words repeat, so each task remembers the counts of those it has met.
"""

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stretches of text a task remembers before it starts afresh; bounds its memory.
REMEMBERED = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in kept else next(others)) for b in range(256)]


class WordCounts(dict):
    """Word -> number of tokens, worked out when first asked for.

    Symbols are numbered. `pairs` maps two neighbours, as one number, to the
    rank of their merge and the symbol it makes, also as one number, so that
    the smallest comes first in the heap.
    """

    def __init__(self, merges: list, end_of_word: str):
        number: dict[str, int] = {}
        first = byte_symbols()
        self.inner = [number.setdefault(s, len(number)) for s in first]
        self.final = [number.setdefault(s + end_of_word, len(number)) for s in first]
        split = [m.split(" ") if isinstance(m, str) else m for m in merges]
        for a, b in split:
            for s in (a, b, a + b):
                number.setdefault(s, len(number))
        self.base = len(number)
        self.pairs = {number[a] * self.base + number[b]: r * self.base + number[a + b] for r, (a, b) in enumerate(split)}

    def __missing__(self, word: str) -> int:
        text = word.encode("utf-8", "replace")
        symbols = [*map(self.inner.__getitem__, text[:-1]), self.final[text[-1]]]
        self[word] = count = len(symbols) - self.merges(symbols)
        return count

    def merges(self, symbols: list[int]) -> int:
        """How many merges it takes until no two neighbours have a rank."""
        pairs, base, end = self.pairs, self.base, len(symbols)
        #: What the symbol at each place makes with the next one; a heap entry that says otherwise is out of date.
        makes = [pairs.get(a * base + b) for a, b in zip(symbols, symbols[1:])]
        heap = [(m, i) for i, m in enumerate(makes) if m is not None]
        makes.append(None)
        heapq.heapify(heap)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        done = 0
        while heap:
            m, i = heapq.heappop(heap)
            if makes[i] != m:
                continue
            done += 1
            symbols[i], gone = m % base, after[i]
            makes[gone] = None
            after[i] = k = after[gone]
            makes[i] = None
            if k < end:
                before[k] = i
                makes[i] = m = pairs.get(symbols[i] * base + symbols[k])
                if m is not None:
                    heapq.heappush(heap, (m, i))
            h = before[i]
            if h >= 0:
                makes[h] = m = pairs.get(symbols[h] * base + symbols[i])
                if m is not None:
                    heapq.heappush(heap, (m, h))
        return done


class TokenCounter(dict):
    """Counts for a tokenizer file whose words end in a marker and are lower-cased.

    Remembers the count of each stretch between spaces, since no token crosses
    one. The special strings of the file count as one token each wherever a text
    holds them, as its library counts them by default.
    """

    def __init__(self, tokenizer: str):
        given = json.loads(tokenizer)
        model = given["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("a byte-pair tokenizer with an end-of-word marker is needed")
        split = next(p for p in given["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        special = sorted((t["content"] for t in given["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.words = WordCounts(model["merges"], model["end_of_word_suffix"])

    def __missing__(self, stretch: str) -> int:
        self[stretch] = count = sum(map(self.words.__getitem__, self.pieces.findall(plain(stretch))))
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        for known in (self, self.words):
            if len(known) > REMEMBERED:
                known.clear()
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, p.replace("\n", " ").split(" "))) for p in parts)


def plain(text: str) -> str:
    """Composed and lower-cased one character at a time, so that a final sigma is like any other."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens in each text by the tokenizer file; 0 for null and empty texts.

    The driver reads the file, a few megabytes, and sends it along with the
    code, so executors need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return count(text)
