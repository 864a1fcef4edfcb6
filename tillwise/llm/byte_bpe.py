"""Byte-level byte-pair encoding and decoding.

A text is split by a pattern and every piece is merged on its own.  A segment
tree over the piece's byte positions holds, for each part, the rank of joining
it with the next part; its root names the lowest rank and, among equal ranks,
the leftmost place.  A merge changes three leaves and the nodes above them, so a
piece of n bytes takes O(n log n) steps, also where one "word" is a whole file.
All new pieces of a stretch of text are merged side by side, each in its own row
of the same arrays; the few of an unusual length are merged one after the other.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.words import values
from tillwise.session import ship_package

#: Splits a text into contractions, words and numbers with the space before
#: them, runs of other signs, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a worker remembers before it starts afresh.
KEPT_PIECES = 1 << 18
#: Characters of text that are split before their new pieces are merged.
STRETCH = 1 << 20
#: Tree leaves of the pieces that are merged side by side.
LEAVES = 1 << 18
#: Pieces of one size from which merging side by side pays.
LEAST_ROWS = 12
_NONE = np.int64(1 << 62)
_PLACE = np.int64((1 << 32) - 1)


class MergeForest:
    """Segment trees of many pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        joined = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None:
                    joined[a << 32 | b] = rank
        self.table = joined
        self.pairs = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[pair] for pair in self.pairs.tolist()], np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaves for the pairs ``a``, ``b``: rank and place, or none."""
        pair = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (b >= 0), self.joined[at] << 32 | place, _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, packed; pieces have at most as many bytes as
        the next power of two of the first one."""
        rows, leaves = len(pieces), 1 << (len(pieces[0]) - 1).bit_length()
        width = leaves + 1  # the place after the last byte belongs to no part
        sizes = np.fromiter(map(len, pieces), np.int64, rows)
        places = np.arange(width)
        ids = np.full((rows, width), -1, np.int64)
        ids[places < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((rows, 2 * leaves), _NONE)
        tree[:, leaves:] = self.ranks(ids[:, :-1], ids[:, 1:], places[:-1])
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(places + 1, (rows, 1)).ravel()
        before = np.tile(places - 1, (rows, 1)).ravel()
        ids, tree = ids.ravel(), tree.ravel()  # views, addressed by row start plus place

        def update(row: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
            node = row * (2 * leaves) + leaves + place
            tree[node] = value
            base, node = row * (2 * leaves), leaves + place
            while node[0] > 1:  # all leaves are equally deep
                value = np.minimum(value, tree[base + (node ^ 1)])
                node = node >> 1
                tree[base + node] = value

        active = np.arange(rows)
        while len(active := active[tree[active * (2 * leaves) + 1] < _NONE]):
            lowest, base = tree[active * (2 * leaves) + 1], active * width
            left = lowest & _PLACE
            right = after[base + left]
            stop = after[base + right]
            ids[base + left], ids[base + right] = lowest >> 32, -1
            after[base + left], before[base + stop] = stop, left
            update(active, right, np.full(len(active), _NONE))
            update(active, left, self.ranks(lowest >> 32, ids[base + stop], left))
            inner = np.flatnonzero(before[base + left] >= 0)
            if len(inner):
                prior = before[base + left][inner]
                update(active[inner], prior, self.ranks(ids[base[inner] + prior], lowest[inner] >> 32, prior))
        ids = ids.reshape(rows, width)
        packed, ends = ids[ids >= 0].astype("<u4").tobytes(), 4 * np.cumsum((ids >= 0).sum(axis=1))
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


    def merge_alone(self, piece: bytes) -> bytes:
        """The same for one piece, one merge after the other."""
        none, size = int(_NONE), len(piece)
        leaves = 1 << (size - 1).bit_length()
        ids = [*self.bytes[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before = [*range(1, size + 2)], [*range(-1, size + 1)]

        def rank(a: int, b: int, place: int) -> int:
            found = self.table.get(a << 32 | b) if b >= 0 else None
            return none if found is None else found << 32 | place

        tree = [none] * leaves + [rank(ids[i], ids[i + 1], i) for i in range(size)] + [none] * (leaves - size)
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(place: int, value: int) -> None:
            node = leaves + place
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other
                if tree[node] == value:
                    return
                tree[node] = value

        while (lowest := tree[1]) < none:
            left, made = lowest & 0xFFFFFFFF, lowest >> 32
            right = after[left]
            stop = after[right]
            ids[left], ids[right] = made, -1
            after[left], before[stop] = stop, left
            update(right, none)
            update(left, rank(made, ids[stop], left))
            if (prior := before[left]) >= 0:
                update(prior, rank(ids[prior], made, prior))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


class ByteEncoder:
    """Encodes and decodes by a rank file: lines of a base64 token and its id."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.whole = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.forest = MergeForest(ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of new pieces to ``known``."""
        unknown = []
        for piece in pieces:
            if (ids := self.whole.get(data := piece.encode())) is not None:
                self.known[piece] = ids
            else:
                unknown.append((len(data), data, piece))
        unknown.sort(reverse=True)
        at = 0
        while at < len(unknown):
            leaves = 1 << (unknown[at][0] - 1).bit_length()
            part = [p for p in unknown[at : at + max(1, LEAVES // leaves)] if 2 * p[0] > leaves]
            merged = self.forest.merge([p[1] for p in part]) if len(part) >= LEAST_ROWS else [self.forest.merge_alone(p[1]) for p in part]
            self.known.update(zip([p[2] for p in part], merged))
            at += len(part)

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        waiting, length = [], 0
        for text in chain(texts, [None]):
            if text is not None:
                waiting.append(self.split(text.decode()))
                length += len(text)
            if text is None or length > STRETCH:
                if len(self.known) > KEPT_PIECES:
                    self.known.clear()
                self._learn(set(chain.from_iterable(waiting)).difference(self.known))
                for pieces in waiting:
                    yield b"".join(map(self.known.__getitem__, pieces))
                waiting, length = [], 0

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes, pattern: str) -> ByteEncoder:
    return ByteEncoder(rank_lines, pattern)


class TokenCodec:
    """``encode`` and ``decode`` as column functions.

    Ids are stored as binary, four bytes each (little-endian, unsigned), the
    layout training jobs map into memory.  The rank file is read here and its
    content sent to the executors.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT):
        ship_package(spark)
        with open(rank_file, "rb") as source:
            ranks = spark.sparkContext.broadcast(source.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(_encoder(ranks.value, pattern).encode(values(texts)), pa.binary())

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return pa.array(map(_encoder(ranks.value, pattern).decode, values(ids)), pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Ids of a text column; null is encoded as an empty text."""
        return self._encode(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that ``ids`` stand for."""
        return self._decode(ids)
