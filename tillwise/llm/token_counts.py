"""Counting the tokens of a text without producing them.

Works for byte-pair vocabularies that end words with a suffix and drop white
space.  The symbols of a word form a linked list, its adjacent pairs wait in a
heap by merge rank, and each merge removes one symbol, so the count is the
number of first symbols minus the number of merges.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.words import values
from tillwise.session import ship_package

#: Words whose counts a worker keeps; the least recently used ones go first.
KEPT_WORDS = 1 << 18


def symbols_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain once all merges have been made, lowest rank
    first and leftmost first among equal ranks."""
    count = len(symbols)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapify(heap)
    left_over = count
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j == count or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has been merged with another since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        if after[i] < count:
            before[after[i]] = i
        left_over -= 1
        for x, y in ((before[i], i), (i, after[i])):
            if x >= 0 and y < count and (new := (symbols[x], symbols[y])) in ranks:
                heappush(heap, (ranks[new], x, new))
    return left_over


class TokenCounter:
    """Counts by one ``tokenizers`` file, whose own rules normalise and split."""

    def __init__(self, definition: str):
        rules, model = Tokenizer.from_str(definition), json.loads(definition)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        if self._pieces("Ab c.") != ["ab", "c", "."]:
            raise ValueError("counts need a tokenizer that drops white space and case and splits off punctuation")
        self.vocabulary = model["model"]["vocab"]
        self.ending = model["model"]["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        special = [re.escape(t["content"].encode()) for t in model["added_tokens"]]
        self.special = re.compile(b"|".join(special) if special else rb"(?!)")
        self.count_word = lru_cache(maxsize=KEPT_WORDS)(self._count_word)
        self.count_letters = lru_cache(maxsize=KEPT_WORDS)(self._count_letters)

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self.split(self.normalize(text))]

    def _count_letters(self, text: bytes) -> int:
        total = 0
        for piece in [text.decode()] if text.isalpha() else self._pieces(text.decode()):
            symbols = [*piece[:-1], piece[-1] + self.ending]
            total += symbols_left([s for s in symbols if s in self.vocabulary], self.ranks)
        return total

    def _count_word(self, word: bytes) -> int:
        """Sentence marks after a word are counted apart, so that the word is
        merged once for all marks."""
        letters = word.rstrip(b".,;:!?")
        if not letters[-1:].isalpha():
            return self._count_letters(word)
        return self.count_letters(letters) + (self.count_letters(word[len(letters) :]) if len(letters) < len(word) else 0)

    def count(self, text: bytes) -> int:
        """Tokens of a UTF-8 text; each special string in it is one token."""
        found = len(self.special.findall(text))
        if found:
            text = b" ".join(self.special.split(text))
        return found + sum(map(self.count_word, text.lower().split()))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each text; 0 for null.

    ``tokenizer_file`` is read here and its content sent to the executors.
    """
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(definition.value)
        return pa.array(map(counter.count, values(texts)), pa.int64())

    return count(text.cast("binary"))
