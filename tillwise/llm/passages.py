"""Removing passages that occur in several documents.

Texts are cut where a rolling gear hash of the last bytes says so.  The cuts
depend on the nearby text only, so a passage is cut alike wherever it stands,
also after insertions before it.  From every cut on, a chunk of a few pieces is
compared with all others by its digest.  Where chunks that an earlier document
has too lie side by side and together have enough words, they are removed; the
first document keeps its passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.words import values
from tillwise.session import ship_package

#: Words that are removed at least.  A dozen words or so at the edges of a
#: passage belong to pieces that reach beyond it, so this finds passages of over
#: 50 words but no repeated sentence.
PASSAGE_WORDS = 25
#: Words of a piece between two cuts, on average.
PIECE_WORDS = 4
LONGEST_PIECE = 64
#: Pieces that are compared together, so that everyday phrases don't match.
CHUNK_PIECES = 3
#: Bytes that a cut depends on, the width of the hash in bits.
WINDOW = 16
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 1) & 0xFFFF for b in range(256)], np.uint16)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def cuts(text: bytes) -> np.ndarray:
    """Where pieces end: after the white space that follows a word, if the hash
    of the bytes before it is among the lowest of ``1 / PIECE_WORDS``.  Where the
    hash finds no place for long, as in one word repeated over and over, pieces
    end at the first word after ``LONGEST_PIECE`` bytes."""
    if not text:
        return np.empty(0, np.int64)
    data = np.frombuffer(text, np.uint8)
    gear = _GEAR[data]
    width = 1
    while width < WINDOW:  # the hash of 2n bytes from two hashes of n bytes
        gear[width:] += gear[:-width] << np.uint16(width)
        width *= 2
    space = _SPACE[data]
    words = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.append(words[gear[words - 1] < (1 << WINDOW) // PIECE_WORDS], len(text))
    forced = []
    for gap in np.flatnonzero(np.diff(ends, prepend=0) > LONGEST_PIECE):
        at, last = ends[gap - 1] if gap else 0, ends[gap]
        while (next_word := np.searchsorted(words, at + LONGEST_PIECE)) < len(words) and words[next_word] < last:
            forced.append(at := words[next_word])
    return np.sort(np.append(ends, forced)).astype(np.int64) if forced else ends


def chunks(text: bytes) -> list[tuple[int, int]]:
    """Start and end of each chunk: ``CHUNK_PIECES`` consecutive pieces from
    every cut on, or the whole text if it has fewer."""
    ends = cuts(text).tolist()
    return [*zip([0, *ends], ends[CHUNK_PIECES - 1 :] or ends[-1:])]


def without_repeats(text: bytes, repeated: set[int], least_words: int) -> tuple[str, int]:
    """The text without runs of chunks whose digests are ``repeated``, if they have at
    least ``least_words`` words, and the number of words removed."""
    spans: list[list[int]] = []
    for start, end in chunks(text):
        if _digest(text[start:end]) not in repeated:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    kept, at, removed = [], 0, 0
    for start, end in spans:
        if (words := len(text[start:end].split())) >= least_words:
            kept.append(text[at:start])
            at, removed = end, removed + words
    return b"".join([*kept, text[at:]]).decode(), removed


def _digest(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([[_digest(text[a:b]) for a, b in chunks(text)] for text in values(texts)], pa.list_(pa.int64()))


def remove_repeated_passages(
    docs: DataFrame, least_words: int = PASSAGE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without passages that a document with a smaller ``key`` has too,
    and with ``words_removed`` (which replaces an input column of that name).

    ``key`` names a document.  Rows that share one don't count as repetitions of each
    other, and each loses only what it has itself.  A document without a key comes
    after all that have one.  Null texts, and texts without such passages, stay as they
    are.  A passage without any white space is never cut.
    """
    ship_package(docs.sparkSession)
    digests = docs.select(F.col(key).alias("key"), F.explode(_digests(F.col(text).cast("binary"))).alias("digest"))
    known = digests.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count_if(F.col("key").isNull()).alias("unnamed"))
    known = known.where("first < last or first is not null and unnamed > 0").select("digest", "first")
    repeated = digests.join(known, "digest").where("key > first or key is null")
    repeated = repeated.groupBy(F.col("key").alias("of")).agg(F.collect_set("digest").alias("repeated"))

    @F.arrow_udf("struct<text: string, words_removed: bigint>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        found = [without_repeats(t, {*r.as_py()}, least_words) if len(r) else (None, 0) for t, r in zip(values(texts), repeated)]
        columns = [pa.array([row[0] for row in found], pa.string()), pa.array([row[1] for row in found], pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "words_removed"])

    row = F.col("row")
    given = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"))
    joined = given.join(repeated, F.col("key").eqNullSafe(F.col("of")), "left")
    found = cut(row[text].cast("binary"), F.coalesce("repeated", F.array().cast("array<bigint>")))
    changed = joined.select("row", found.alias("cut"))
    own = {c: row[c] for c in docs.columns if c != "words_removed"}
    own[text] = F.when(F.col("cut.words_removed") > 0, F.col("cut.text")).otherwise(row[text])
    return changed.select(*[value.alias(c) for c, value in own.items()], F.col("cut.words_removed").alias("words_removed"))
