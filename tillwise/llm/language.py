"""Guessing the language of a text by words, then by letters.

A word seen in training counts by its log frequency in each language.  An
unseen word falls back to its character n-grams, the longest ones that training
has seen, down to single letters.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.words import values
from tillwise.session import ship_package

#: Labelled documents per language that a model is fitted on, on average.
SAMPLE_DOCS = 1000
LONGEST_GRAM = 4
UNKNOWN = "und"
#: Scores of unseen words that a worker keeps at a time.
KEPT_WORDS = 1 << 17
# ASCII other than letters becomes a space.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letter_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS).split()


def _grams(word: str, n: int) -> list[str]:
    word = f" {word} "
    return [word[i : i + n] for i in range(max(1, len(word) - n + 1))]


class LanguageModel:
    """Per word and n-gram, how strongly each language speaks for it: the log
    of the language's share in the (smoothed) relative frequencies.

    Each table is a dictionary of row numbers and one array, which keeps a
    worker's copy small.
    """

    def __init__(self, counts: dict[str, dict[bytes, int]]):
        self.languages = sorted(counts)
        self.words, self.word_rows = self._evidence([counts[lang] for lang in self.languages])
        self.grams = []
        for n in range(LONGEST_GRAM, 0, -1):
            seen: list[dict[str, int]] = [defaultdict(int) for _ in self.languages]
            for own, lang in zip(seen, self.languages):
                for word, count in counts[lang].items():
                    for gram in _grams(word.decode(errors="replace"), n):
                        own[gram] += count
            self.grams.append((n, *self._evidence(seen)))

    def _evidence(self, seen: list[dict]) -> tuple[dict, np.ndarray]:
        keys = sorted({key for own in seen for key in own})
        counts = np.array([[own.get(key, 0) for own in seen] for key in keys], float).reshape(len(keys), len(seen))
        logs = np.log(counts + 0.5) - np.log([sum(own.values()) + 1 for own in seen])
        logs -= np.logaddexp.reduce(logs, axis=1, keepdims=True) if len(keys) else 0
        return {key: i for i, key in enumerate(keys)}, logs.astype(np.float32)

    def unseen(self, word: bytes) -> np.ndarray:
        """Evidence of the longest n-grams of a word that are known."""
        text = word.decode(errors="replace")
        for n, known, rows in self.grams:
            if hits := [known[gram] for gram in _grams(text, n) if gram in known]:
                return rows[hits].mean(axis=0)
        return np.zeros(len(self.languages))

    @cached_property
    def _scorer(self) -> WordScorer:
        return WordScorer(self)

    def guess(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        words = letter_words(text)
        if not self.languages or not (text.isascii() and words or any(map(str.isalpha, text))):
            return UNKNOWN, 0.0
        scores = self._scorer.total(words)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


class WordScorer:
    """The evidence of known and recently met words in one array."""

    def __init__(self, model: LanguageModel):
        self.model, self.known = model, model.words
        self.rows = np.vstack([model.word_rows, np.zeros((KEPT_WORDS, len(model.languages)), np.float32)])
        self.met: dict[bytes, int] = {}

    def total(self, words: list[bytes]) -> np.ndarray:
        """Summed evidence of the words, in parts that the array can hold."""
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), KEPT_WORDS):
            part = words[start : start + KEPT_WORDS]
            if len(self.met) + len(part) > KEPT_WORDS:
                self.met.clear()
            at = np.fromiter(map(self.known.get, part, repeat(-1)), np.int64, len(part))
            for i in np.flatnonzero(at < 0):
                word = part[i]
                if (row := self.met.get(word)) is None:
                    row = self.met[word] = len(self.known) + len(self.met)
                    self.rows[row] = self.model.unseen(word)
                at[i] = row
            total += self.rows[at].sum(axis=0, dtype=float)
        return total


def fit_languages(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """A model of the languages in ``lang``.

    Rows with a null text or language are left out.  Of each language about
    ``sample_docs`` documents are read, chosen by a hash of ``key``, so the
    choice doesn't depend on order or partitions.  All their words count.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_docs / n))])[F.col(lang)]
    drawn = labelled.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share * 1_000_000)
    counted = drawn.select(F.col(lang).alias("lang"), F.explode(_split(F.col(text).cast("binary"))).alias("word"))
    counted = counted.groupBy("lang", "word").count()
    counts: dict[str, dict[bytes, int]] = {name: {} for name in sizes}
    for row in counted.collect():
        counts[row["lang"]][bytes(row["word"])] = row["count"]
    return LanguageModel(counts)


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _split(texts: pa.Array) -> pa.Array:
    return pa.array([letter_words(text.decode()) for text in values(texts)], pa.list_(pa.binary()))


def guess_language(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """A struct of ``lang``, a language of the model, and ``score``, its
    probability.  A text that is null or has no letter gives ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def guess(texts: pa.Array) -> pa.Array:
        found = [shared.value.guess(text.decode()) for text in values(texts)]
        columns = [pa.array([row[0] for row in found], pa.string()), pa.array([row[1] for row in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    return guess(text.cast("binary"))
