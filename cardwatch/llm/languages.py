"""Language identification by compression.

Text compresses best after text of its own language. Each language gets a
zstandard dictionary of raw content: its commonest words, the most frequent
last, where references to them are cheapest. A document is compressed with each
dictionary and takes the language that gives the fewest bytes. Documents are
encoded in blocks, so that a long one can't serve as its own dictionary, and all
blocks count. Where two languages come close, the document is rejected.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import bounded_sample

UNDETERMINED = "und"
#: Sample documents per language, and the bytes of a dictionary.
SAMPLED_DOCUMENTS = 400
DICTIONARY_BYTES = 30_000
BLOCK_CHARS = 2_000
LEVEL = 7
#: A document is accepted if the runner-up needs over this share more bytes.
MARGIN = 0.004

NOT_LETTERS = regex.compile(r"[^\p{L}]+")


def normal(text: str) -> str:
    """Lower-case words with single spaces around them; a lone space if there is no letter."""
    return f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ".replace("  ", " ")


def fit(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionaries by language from rows of (doc_id, text, lang).

    Fitted on the whole texts of about SAMPLED_DOCUMENTS documents per language. Rows without a letter or a language teach nothing.
    """
    sample = bounded_sample(labelled, "doc_id", "lang", SAMPLED_DOCUMENTS).where(F.col("text").rlike(r"\p{L}"))
    seen: dict[str, Counter] = {}
    for lang, text in sample.select("lang", "text").toLocalIterator():
        seen.setdefault(lang, Counter()).update(normal(text).split())
    return {lang: dictionary(words) for lang, words in seen.items()}


def dictionary(words: Counter) -> bytes:
    chosen, size = [], 0
    for word in sorted(words, key=lambda w: (-words[w], w)):
        size += len(word.encode()) + 1
        if size > DICTIONARY_BYTES:
            break
        chosen.append(word)
    return f" {' '.join(reversed(chosen))} ".encode()


class Sizes:
    """Compressed bytes of a text after each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.encoders = []
        for lang in self.languages:
            how = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_CHARS, dict_size=DICTIONARY_BYTES, min_match=3, window_log=18, write_content_size=0
            )
            known = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=how)
            self.encoders.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))

    def of(self, text: str) -> list[int]:
        """Of a text in its normal form."""
        blocks = [text[i : i + BLOCK_CHARS].encode("utf-8", "replace") for i in range(0, len(text), BLOCK_CHARS)]
        return [sum(len(e.compress(b)) for b in blocks) for e in self.encoders]


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of `lang` (UNDETERMINED where the text is null or has no letter,
    or where nothing was learned), `score` from 0 to 1, and `accepted`.

    The score is the probability of the language if each byte saved counts as
    evidence. Ties go to the first language by name and are not accepted.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sizes = Sizes(dictionaries)

        def one(text: str | None) -> tuple[str, float, bool]:
            words = normal(text or "")
            if not sizes.languages or words == " ":
                return UNDETERMINED, 0.0, False
            found = np.array(sizes.of(words), dtype=float)
            best = int(found.argmin())
            others = np.delete(found, best)
            gap = others.min() - found[best] if len(others) else found[best]
            score = 1 / (1 + np.exp(-np.minimum(others - found[best], 50) / 2).sum())
            return sizes.languages[best], float(score), bool(gap > MARGIN * found[best])

        for texts in batches:
            yield pd.DataFrame(map(one, texts), columns=["lang", "score", "accepted"])

    # Else, a filter on the result would decide each text once for itself and once for the rows it keeps.
    return decide.asNondeterministic()(text)
