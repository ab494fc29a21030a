"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares two strings by the sequences of ORDER letters that both hold,
also with gaps, where each skipped character lowers the weight. So `i.d.i.o.t`,
`idxiot` and `1d10t` stay close to the plain word. The machine works in the space that a
bounded set of landmark words spans (Nyström), which leaves one weight per landmark.
As the kernel is a sum over letter sequences, these weights fold into a single table
with a value per sequence, and a text is scored in one pass over its characters.

Labels are given for documents, though mostly one sentence makes a document toxic.
Training starts with the sentences that hold a telling word, then keeps, of
toxic documents, those that the machine itself finds toxic and the worst of each.
Each round adds the documents that it misjudges worst. Long sentences are taken in
pieces, as a few words suffice. A document scores as high as its worst piece.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import bounded_sample

ORDER, SPAN, DECAY = 4, 7, 0.7
BITS = 5
#: Places of a sequence's letters after its first, for every way to skip within the span.
GAPS = [g for g in combinations(range(1, SPAN), ORDER - 1)]
#: Documents of each label that the machine is fitted on, about how much of one it weighs, and the landmarks of two kinds.
SAMPLED_DOCUMENTS, SAMPLED_CHARS, TELLING, ALIKE = 2_000, 1_500, 160, 96
#: Documents of each label to start from, and how many of the worst misjudged others each round adds.
FIRST, ADDED = 600, 250
SENTENCE_CHARS = 30
ROUNDS, RIDGE = 4, 1.0


def letter_table() -> np.ndarray:
    """Numbers of the characters up to 0x2FF: a to z, look-alikes as the letter, other letters in the rest, 0 between words."""
    table = np.zeros(0x300, np.int32)
    for c in range(0x300):
        small = chr(c).lower()[0]
        if "a" <= small <= "z":
            table[c] = ord(small) - 96
        elif small.isalpha():
            table[c] = 27 + ord(small) % 5
    for sign, letter in zip("013457@$", "oieastas"):
        table[ord(sign)] = ord(letter) - 96
    return table


LETTERS = letter_table()
#: Letters spelled out one by one with something between; they are drawn together.
SPELLED, NOT_WORD = re.compile(r"\b\w(?:[\W_]\w){3,}\b"), re.compile(r"[\W_]+")


def letters(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 0x300, LETTERS[np.minimum(points, 0x2FF)], 27 + (points % 5).astype(np.int32))


def sequences(numbers: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip: the code of the sequence that begins at each character, and its weight."""
    padded = np.concatenate((numbers, np.zeros(SPAN, np.int32)))
    shifted = [padded << BITS * k for k in range(ORDER)]
    n = len(numbers)
    for gaps in GAPS:
        code = shifted[0][:n].copy()
        for k, g in enumerate(gaps, 1):
            code += shifted[k][g : g + n]
        yield code, DECAY ** (gaps[-1] - ORDER + 1)


def no_break(codes: np.ndarray) -> np.ndarray:
    """True for codes all of whose characters are letters."""
    return np.logical_and.reduce([codes >> BITS * k & (1 << BITS) - 1 for k in range(ORDER)])


def sentence_starts(text: str) -> np.ndarray:
    """Sentences end at full stops, question and exclamation marks and line ends; long ones are cut at spaces."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    ends = np.flatnonzero(np.isin(points, [10, 33, 46, 63])) + 1
    ends = ends[(ends < len(points)) & ((points[np.minimum(ends, len(points) - 1)] == 32) | (points[ends - 1] == 10))]
    spaces = np.flatnonzero(points == 32)
    long = spaces[np.diff(spaces // SENTENCE_CHARS, prepend=0) > 0]
    return np.unique(np.concatenate(([0], ends, long)))


class Features:
    """The kernel of sentences with each landmark, in the space that the landmarks span."""

    def __init__(self, landmarks: list[str]):
        rows = []
        for word in landmarks:
            own: Counter = Counter()
            for codes, weight in sequences(letters(word)):
                for code in codes[no_break(codes)]:
                    own[int(code)] += weight
            size = sum(v * v for v in own.values()) ** 0.5 or 1.0
            rows.append({c: v / size for c, v in own.items()})
        self.codes = np.array(sorted({c for row in rows for c in row}), np.int64)
        place = {c: i for i, c in enumerate(self.codes.tolist())}
        values = np.zeros((len(self.codes), len(rows)), np.float32)
        for j, row in enumerate(rows):
            for code, value in row.items():
                values[place[code], j] = value
        power, axes = np.linalg.eigh((values.T @ values).astype(np.float64))
        kept = power > 1e-4 * power[-1]
        self.values = (values @ (axes[:, kept] / np.sqrt(power[kept]))).astype(np.float32)
        self.slot = np.full(1 << BITS * ORDER, -1, np.int32)
        self.slot[self.codes] = np.arange(len(self.codes))

    def of(self, text: str) -> np.ndarray:
        """One row for each sentence of the text."""
        starts, numbers = sentence_starts(text), letters(text)
        slots, places, weights = [], [], []
        for codes, weight in sequences(numbers):
            found = self.slot[codes]
            at = np.flatnonzero(found >= 0)
            slots.append(found[at])
            places.append(at)
            weights.append(np.full(len(at), weight))
        seen, column = np.unique(np.concatenate(slots), return_inverse=True)
        sentence = np.searchsorted(starts, np.concatenate(places), "right") - 1
        flat = np.bincount(sentence * len(seen) + column, np.concatenate(weights), len(starts) * len(seen))
        return flat.reshape(len(starts), -1).astype(np.float32) @ self.values[seen]

    def table(self, weights: np.ndarray) -> np.ndarray:
        table = np.zeros(1 << BITS * ORDER, np.float32)
        table[self.codes] = self.values @ weights
        return table


def landmark_words(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """The words that tell toxic documents from others best, and the words of others that the kernel takes for them."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for text, label in zip(texts, toxic):
        counts[int(label)].update({w for w in words(text) if 2 < len(w) < 30})
    clean, bad = (max(1, int((toxic == k).sum())) for k in (0, 1))
    worth = {w: n / bad * np.log((n / bad) / ((counts[0][w] + 0.5) / clean)) for w, n in counts[1].items() if n > 1}
    telling = [w for w in sorted(worth, key=lambda w: (-worth[w], w)) if worth[w] > 0 and not counts[0][w]][:TELLING]
    near = Features(telling or [""])
    table = near.table(near.values.T @ near.values.sum(axis=1))
    others = [w for w in sorted(counts[0]) if counts[0][w] > 1]
    alike = {w: sum(float(weight * table[codes].sum()) for codes, weight in sequences(letters(w))) for w in others}
    return telling, sorted(others, key=lambda w: (-alike[w] * np.log(counts[0][w]), w))[:ALIKE]


def words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def machine(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    rows = np.column_stack((rows, np.ones(len(rows), np.float32)))
    ridge = np.diag([RIDGE] * (rows.shape[1] - 1) + [1e-3])
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        inside = labels * (rows @ weights.astype(np.float32)) < 1
        part = rows[inside]
        new = np.linalg.solve((part.T @ part).astype(float) + ridge, part.T @ labels[inside])
        if np.allclose(new, weights, atol=1e-3):
            break
        weights = new
    return weights


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """A table of sequence values and a bias from rows of (doc_id, text, toxic 0 or 1).

    Fitted on about SAMPLED_DOCUMENTS documents of each label. The landmarks come from
    their whole texts. Of a long text the machine then weighs all sentences with a word
    that tells toxic documents, and some SAMPLED_CHARS of others from all its parts. Rows without text or label teach nothing; without
    examples of both labels every text scores 0.
    """
    sample = bounded_sample(labelled, "doc_id", "toxic", SAMPLED_DOCUMENTS).where("text is not null")
    rows = sample.select("text", "toxic", "doc_id").collect()
    rows.sort(key=lambda r: (r[2], r[0]))
    texts, toxic = [r[0] for r in rows], np.array([r[1] for r in rows], int)
    if len(set(toxic)) < 2:
        return np.zeros(1 << BITS * ORDER, np.float32), -10.0
    telling, alike = landmark_words(texts, toxic)
    features = Features(telling + alike)
    told = set(telling)
    texts = [excerpt(t, told) for t in texts]
    start = np.concatenate([np.flatnonzero(toxic == k)[:FIRST] for k in (0, 1)])
    used, rows, owner, chosen = np.zeros(len(texts), bool), [], [], []
    for _ in range(ROUNDS):
        used[start] = True
        for k in start:
            rows.append(features.of(texts[k]))
            owner.append(np.full(len(rows[-1]), k))
            chosen.append(holds(texts[k], told) if toxic[k] else np.ones(len(rows[-1]), bool))
        every, of = np.concatenate(rows), np.concatenate(owner)
        bad, kept = toxic[of] == 1, np.concatenate(chosen)
        weights = machine(every[kept], np.where(bad[kept], 1, -1).astype(np.float32))
        table = features.table(weights[:-1])
        worst = np.array([highest(t, table) for t in texts])
        cut = best_cut(worst, toxic)
        wrong = np.where(toxic == 1, cut - worst, worst - cut)
        start = np.argsort(np.where(used, -np.inf, wrong))[::-1][:ADDED]
        start = start[~used[start]]
        scores = every @ weights[:-1]
        again = ~bad | (scores > cut) | np.isclose(scores, worst[of], atol=1e-3)
        chosen = np.split(again, np.cumsum([len(r) for r in rows])[:-1])
    return table, float(-cut)


def highest(text: str, table: np.ndarray) -> float:
    """The sum of sequence values in the text's worst piece; 0 for an empty text."""
    if not text:
        return 0.0
    text = SPELLED.sub(lambda m: NOT_WORD.sub("", m[0]), text)
    value = np.zeros(len(text), np.float32)
    for codes, weight in sequences(letters(text)):
        value += weight * table.take(codes)
    return float(np.add.reduceat(value, sentence_starts(text)).max())


def holds(text: str, telling: set[str]) -> np.ndarray:
    """For each sentence, whether it has one of the words."""
    starts = sentence_starts(text)
    return np.array([not telling.isdisjoint(words(text[a:b])) for a, b in zip(starts, [*starts[1:], len(text)])])


def excerpt(text: str, telling: set[str]) -> str:
    """A text of up to SAMPLED_CHARS as it is; of a longer one, in order, the sentences
    with one of the words and others evenly from all its parts."""
    if len(text) <= SAMPLED_CHARS:
        return text
    starts = [*sentence_starts(text), len(text)]
    kept = holds(text, telling)
    kept[:: -(-len(text) // SAMPLED_CHARS)] = True
    return "".join(text[a:b] for a, b, keep in zip(starts, starts[1:], kept) if keep)


def best_cut(worst: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts toxic and other documents with the fewest errors, halfway to the next on either side."""
    order = np.argsort(worst)
    share = np.where(toxic[order] == 1, 1 / max(1, (toxic == 1).sum()), -1 / max(1, (toxic == 0).sum()))
    k = int(np.cumsum(share).argmin())
    return float(worst[order][k : k + 2].mean())


def toxicity(text: Column, table: np.ndarray, bias: float) -> Column:
    """From 0 to 1, how likely the text is toxic: 0.3 at the cut that `fit` found. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(0.847 - 4 * np.clip([highest(t, table) + bias for t in texts], -9, 9))))

    return score(text)
