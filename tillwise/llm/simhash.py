"""Near-duplicate texts by 64-bit fingerprints of their word shingles.

Two fingerprints that differ in at most ``8 - m`` bits share at least ``m`` of
their eight bytes at equal positions.  An inverted index of single bytes would
have lists as long as a 256th of the corpus, so its keys are three positional
bytes each, chosen so that any four shared positions contain one of the 20
keys.  Within a list the shared positional bytes are tallied, pairs below the
guaranteed number are dropped, and the rest is verified bit by bit.

Equal texts, and all texts of one fingerprint, are one entry of the index, and
a list yields a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.words import values
from tillwise.session import ensure_checkpoint_dir, ship_package

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
BYTES = 8
#: Hashes whose bits are counted at a time, which bounds memory on long texts.
HASH_BLOCK = 1 << 16


def text_fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 for a
    text without words.  A text of fewer words than a shingle is one shingle."""
    words = text.lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-size].tolist()] if len(words) > size else [0]
    ends = (ends[min(size, len(words)) - 1 :] - 1).tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASH_BLOCK):
        shingles = zip(starts[at : at + HASH_BLOCK], ends[at : at + HASH_BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in shingles], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big", signed=True)


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number; 0 for null."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, size) for t in values(texts)], pa.int64())

    return hashed(text.cast("binary"))


def index_positions() -> list[tuple[int, ...]]:
    """Triples of byte positions such that any four positions contain one.

    The positions are dealt to three groups in a ring; a triple lies within one
    group, or has two positions in one group and one in the next.
    """
    group = [position % 3 for position in range(BYTES)]
    chosen = []
    for triple in combinations(range(BYTES), 3):
        counts = [sum(group[p] == g for p in triple) for g in range(3)]
        if 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3)):
            chosen.append(triple)
    return chosen


def list_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints (unsigned) of one index list that are
    connected through pairs of at most ``most_bits`` differing bits."""
    links, rest = [], prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            differing = rest ^ reached.pop()
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - most_bits
            near[near] = np.bitwise_count(differing[near]) <= most_bits
            links += [(found, root) for found in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of ``fingerprint``
    exactly as all pairs of at most ``most_bits`` differing bits would.

    One task holds one index list at a time: 8 bytes for each distinct
    fingerprint that has three given bytes.
    """
    if not 0 <= most_bits <= BYTES - 4:
        raise ValueError("the index guarantees to find pairs of at most 4 differing bits")

    def positional_bytes(triple: tuple[int, ...]) -> Column:
        mask = sum(0xFF << 8 * position for position in triple)
        return F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))

    keys = [
        F.struct(F.lit(i).cast("bigint").alias("triple"), positional_bytes(triple).alias("shared"))
        for i, triple in enumerate(index_positions())
    ]
    index = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint").select("key.*", "fingerprint")
    index = index.repartition("triple", "shared").sortWithinPartitions("triple", "shared", "fingerprint")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.hstack([held, [column.to_numpy() for column in batch.columns]])
            starts = np.flatnonzero((np.diff(rows[:2], prepend=rows[:2, :1] - 1) != 0).any(axis=0))
            if batch is not None and len(starts):  # the last list may go on in the next batch
                held, rows, starts = rows[:, starts[-1] :], rows[:, : starts[-1]], starts[:-1]
            ends = np.append(starts[1:], rows.shape[1]) if len(starts) else starts
            prints = np.ascontiguousarray(rows[2]).view(np.uint64)
            links = [
                link for i in np.flatnonzero(ends - starts > 1)
                for link in list_links(prints[starts[i] : ends[i]], most_bits)
            ]
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return index.mapInArrow(linked, "a bigint, b bigint")


def _components(printed: DataFrame, first: Column, most_bits: int) -> DataFrame:
    """One row per ``fingerprint`` with its ``component`` and ``first``, the
    smallest value of ``first`` among its rows."""
    groups = printed.groupBy("fingerprint").agg(F.min(first).alias("first"))
    found = connected_components(fingerprint_links(groups.select("fingerprint"), most_bits))
    groups = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return groups.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_texts(
    docs: DataFrame, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``key`` reachable through links between
    fingerprints that differ in at most ``most_bits`` bits.

    Null texts and texts without words all have fingerprint 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    printed = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), size).alias("fingerprint")).checkpoint()
    groups = _components(printed, F.col("key"), most_bits)
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(firsts, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return printed.join(groups, "fingerprint").select(
        F.col("key").alias(key), digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of each group of near copies: the one with the smallest ``key``,
    nulls last, and of different texts with that ``key`` the one with the
    smallest digest.

    ``key`` only ranks rows.  Rows without one, and different texts that share
    one, are compared by their texts like all others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    digest = F.coalesce(F.md5(F.col(text).cast("binary")), F.lit(""))
    printed = docs.select(
        F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), digest.alias("digest")).alias("row"),
        fingerprint(F.col(text), size).alias("fingerprint"),
    ).checkpoint()
    kept = _components(printed, F.col("row"), most_bits).groupBy("component").agg(F.min("first").alias("_kept"))
    same = F.col(key).eqNullSafe(F.col("_kept.key")) & (F.col("_digest") == F.col("_kept.digest"))
    found = docs.withColumn("_digest", digest).join(kept.select("_kept"), same, "left_semi")
    copy = Window.partitionBy(key, "_digest").orderBy("_digest")
    return found.withColumn("_copy", F.row_number().over(copy)).where("_copy = 1").drop("_copy", "_digest")
