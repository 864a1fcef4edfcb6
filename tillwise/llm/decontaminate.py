"""Finding and removing passages of benchmark items in training documents.

The items are cut into windows of ``n`` consecutive words (an item with fewer
words is one window) and sent to all executors as a hash set.  Each document is
read once: its words become word numbers of the benchmark's vocabulary, places
where ``n`` known words follow each other are looked up in the set, and every hit
is compared with the words of the item.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.words import plain_words, values
from tillwise.session import ship_package

WINDOW = 10
#: Benchmark text that one hash set may cover.  A larger benchmark is split
#: into several sets, each looked up on its own.
SET_BYTES = 32 << 20
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class WindowSet:
    """The windows of some benchmark items as sorted hashes of word numbers, with the
    place of each window in the items' words, against which hits are checked.  Takes
    about five times the size of the items' texts."""

    def __init__(self, items: list[tuple[int | None, bytes]], n: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        parts = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)], np.uint32) for _, text in items]
        self.words = np.concatenate([*parts, np.empty(0, np.uint32)])
        sizes = np.array([len(part) for part in parts], np.int64)
        ends = np.cumsum(sizes)
        self.tables = {}
        for size in sorted({min(n, length) for length in sizes.tolist() if length}):
            own = np.flatnonzero(np.minimum(sizes, n) == size)
            starts = np.concatenate([np.arange(ends[i] - sizes[i], ends[i] - size + 1) for i in own])
            owners = np.repeat(own, sizes[own] - size + 1)
            keys = _hashes(self.words, starts, size)
            order = np.lexsort((owners, keys))
            keys, starts, owners = keys[order], starts[order].astype(np.int64), owners[order].astype(np.int32)
            # Each key's first window stands for all that have the key, unless they differ.
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
            differs = np.flatnonzero(~_equal(self.words, starts, self.words, starts[first][group], size))
            self.tables[size] = keys[first], starts[first], np.append(first, len(keys)), owners, (starts, {*group[differs].tolist()})

    def scan(self, text: bytes) -> tuple[int, list[int], list[int]]:
        """Number of words, places of the hit words, and items found."""
        words = plain_words(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint32, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        hit, found = np.zeros(len(words) + 1, np.int64), set()
        for size, (keys, starts, bounds, owners, (places, mixed)) in self.tables.items():
            at = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(at):
                continue
            own = _hashes(ids, at, size)
            group = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            same = (keys[group] == own) & _equal(ids, at, self.words, starts[group], size)
            for g in np.unique(group[same]).tolist():
                if g not in mixed:
                    found.update(owners[bounds[g] : bounds[g + 1]].tolist())
            for i in np.flatnonzero(np.isin(group, [*mixed]) & (keys[group] == own)) if mixed else ():
                window = range(bounds[group[i]], bounds[group[i] + 1])
                fitting = [k for k in window if (ids[at[i] : at[i] + size] == self.words[places[k] : places[k] + size]).all()]
                found.update(owners[fitting].tolist())
                same[i] = bool(fitting)
            hit[at[same]] += 1
            np.subtract.at(hit, at[same] + size, 1)
        return len(words), np.flatnonzero(np.cumsum(hit[:-1]) > 0).tolist(), sorted({self.items[i] for i in found} - {None})


def _hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(size):
        total = (total ^ words[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _equal(a: np.ndarray, at: np.ndarray, b: np.ndarray, there: np.ndarray, size: int) -> np.ndarray:
    same = np.ones(len(at), bool)
    for i in range(size):
        same &= a[at + i] == b[there + i]
    return same


def benchmark_hits(text: Column, benchmark: DataFrame, n: int = WINDOW, set_bytes: int = SET_BYTES) -> Column:
    """A struct per text: ``n_words``; ``words``, the sorted places (from 0) of
    words inside any benchmark window; ``items``, the ids of the items found.

    A null text has no words.  Benchmark rows without words have no windows,
    rows with a null id mark words but are not listed, and rows with equal ids
    count as one item.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    rows = benchmark.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // set_bytes
    found = []
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        windows = WindowSet([(r.item_id, bytes(r.text)) for r in own], n)
        found.append(_scan(text, spark.sparkContext.broadcast(windows)))
    if parts == 1:
        return found[0]
    merged = {
        name: F.array_sort(F.array_distinct(F.flatten(F.array(*[hits[name] for hits in found]))))
        for name in ("words", "items")
    }
    return F.struct(found[0]["n_words"].alias("n_words"), *[column.alias(name) for name, column in merged.items()])


def _scan(text: Column, windows: Broadcast[WindowSet]) -> Column:
    @F.arrow_udf("struct<n_words: bigint, words: array<int>, items: array<bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        seen = [windows.value.scan(t) for t in values(texts)]
        kinds = {"n_words": pa.int64(), "words": pa.list_(pa.int32()), "items": pa.list_(pa.int64())}
        columns = [pa.array([row[i] for row in seen], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, list(kinds))

    return scan(text.cast("binary"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", n: int = WINDOW, text: str = "text"
) -> DataFrame:
    """Documents without benchmark passages, in the columns of ``docs``.

    ``remove="documents"`` leaves out every document with a hit,
    ``remove="spans"`` keeps all documents and cuts the hit words out of their
    texts.  Texts without a hit, null ones included, stay as they are.
    """
    found = docs.withColumn("_hits", benchmark_hits(F.col(text), benchmark, n))
    clean = F.size("_hits.words") == 0
    if remove == "documents":
        return found.where(clean).drop("_hits")
    if remove != "spans":
        raise ValueError("remove is 'documents' or 'spans'")
    cut = F.when(clean, F.col(text)).otherwise(_without(F.col(text).cast("binary"), F.col("_hits.words")))
    return found.withColumn(text, cut).drop("_hits")


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    return pa.array([without_words(t, set(p.as_py() or ())) for t, p in zip(values(texts), places)], pa.string())


def without_words(text: bytes, places: set[int]) -> str:
    """The text without the words at ``places`` and what follows each of them
    up to the next word."""
    kept, start, cutting = [], 0, False
    for number, word in enumerate(_WORD.finditer(text)):
        if (number in places) != cutting:
            if not cutting:
                kept.append(text[start : word.start()])
            start, cutting = word.start(), not cutting
    if not cutting:
        kept.append(text[start:])
    return b"".join(kept).decode()
