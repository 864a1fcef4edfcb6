"""Repairing the turns of conversations at the least cost.

A good conversation may start with a system turn and then alternates between user
and assistant, with the assistant last.  An *audit* is the list of edits that leads
there, one letter each: K keeps a turn, R gives it the role that fits, D deletes it,
I inserts an empty turn.  The cheapest audit is found in one pass over the turns:
for each role that the repaired part may end with, only the best audit is kept.

These audits share their beginnings, so they are linked nodes that point back.  Each
node also knows its ancestors 1, 2, 4, ... steps back and a rolling hash of its
letters.  Of two equally cheap audits the first by letter wins; where they part is
found by jumping back over stretches with equal hashes.  Equal hashes are
confirmed letter by letter.  What all audits have in common is put away from time
to time, and the repaired text is hashed as it goes, so a task never holds the
texts of a conversation: only a letter and a digest per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import ship_package

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What the repaired part ends with: nothing yet, or the role's first letter; and
#: the role that an edit can add then.
NEXT_ROLE = {"": "user", "s": "user", "a": "user", "u": "assistant"}
GOOD_PAIRS = ("su", "ua", "au")
#: Turns after which the common part of all audits is put away.
PUT_AWAY = 1024
_MODULUS = (1 << 61) - 1
_SPACE = " \t\n\x0b\x0c\r"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
TEXTS = ["audit", "repaired_sha256"]


class Audit:
    """A list of edits: the last one, and what was before it."""

    __slots__ = ("edit", "length", "hash", "back")

    def __init__(self, before: Audit | None = None, edit: str = ""):
        self.edit = edit
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(edit)) % _MODULUS if before else 0
        back = [before] if before else []
        while back and len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.back = tuple(back)

    def start(self, length: int) -> Audit:
        """The first ``length`` edits."""
        node = self
        while over := node.length - length:
            node = node.back[over.bit_length() - 1]
        return node

    def letters(self, since: int = 0) -> str:
        found, node = [], self
        while node.length > since:
            found.append(node.edit)
            node = node.back[0]
        return "".join(reversed(found))


def same(x: Audit, y: Audit) -> bool:
    """Whether two audits of equal length have the same letters."""
    if x.hash != y.hash:
        return False
    while x is not y:
        if x.edit != y.edit:
            return False
        x, y = x.back[0], y.back[0]
    return True


def parting(x: Audit, y: Audit) -> tuple[Audit, Audit]:
    """The ends of the shortest different beginnings of two different audits of
    equal length."""
    for step in reversed(range(len(x.back))):
        if step < len(x.back) and not same(x.back[step], y.back[step]):
            x, y = x.back[step], y.back[step]
    return x, y


def comes_first(x: Audit, y: Audit) -> bool:
    """Whether ``x`` comes before ``y`` by letter."""
    shorter = min(x.length, y.length)
    a, b = x.start(shorter), y.start(shorter)
    if same(a, b):
        return x.length < y.length
    a, b = parting(a, b)
    return a.edit < b.edit


def _shared(x: Audit, y: Audit) -> Audit:
    shorter = min(x.length, y.length)
    a, b = x.start(shorter), y.start(shorter)
    return a if same(a, b) else parting(a, b)[0].back[0]


class Conversation:
    """The faults and the cheapest repair of the turns given so far."""

    def __init__(self) -> None:
        self.turns: list[int] = []  # lowest, highest, last and number of different ones
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.seen: set[bytes] = set()
        self.last_role: str | None = None
        self.since = 0
        self.done = ""
        # For each end: cost, audit, and the hash of the repaired text.
        self.best = {"": (0, Audit(), hashlib.sha256())}
        self._insert()

    def _offer(self, best: dict, end: str, cost: int, origin: tuple, edit: str, line: str | None = None, first: bool = False) -> bool:
        if end in best and best[end][0] < cost:
            return False
        audit = Audit(origin[1], edit)
        if end in best and best[end][0] == cost and not comes_first(audit, best[end][1]):
            return False
        text = origin[2]
        if line is not None:
            text = text.copy()
            text.update((line if first else f"\n{line}").encode())
        best[end] = cost, audit, text
        return True

    def _insert(self) -> None:
        waiting = [*self.best]
        while waiting:
            end = waiting.pop()
            role, origin = NEXT_ROLE[end], self.best[end]
            if self._offer(self.best, role[0], origin[0] + INSERT, origin, "I", f"{role}:", end == ""):
                waiting.append(role[0])

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, turn, 1]
            elif turn != self.turns[2]:
                self.turns = [self.turns[0], turn, turn, self.turns[3] + 1]
        if self.last_role is not None and self.last_role[:1] + role[:1] not in GOOD_PAIRS:
            self.faults["illegal"] += 1
        self.last_role = role
        digest = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
        last = text.rstrip(_SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if digest in self.seen else "truncated" if last not in ".!?" else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        more = TRUNCATED if fault == "truncated" else 0
        best: dict[str, tuple] = {}
        for end, origin in self.best.items():
            cost, first = origin[0], end == ""
            self._offer(best, end, cost + DELETE, origin, "D")
            if fault in ("blank", "duplicate"):
                continue
            fits = NEXT_ROLE[end]
            if role[:1] == fits[0] or first and role[:1] == "s":
                self._offer(best, role[0], cost + more, origin, "K", f"{role}:{text}", first)
            self._offer(best, fits[0], cost + REROLE + more, origin, "R", f"{fits}:{text}", first)
        self.best = best
        self._insert()
        self.since += 1
        if self.since == PUT_AWAY:
            self.put_away()

    def put_away(self) -> None:
        """Keep the edits that all audits share as text and go on without them."""
        self.since = 0
        shared = reduce(_shared, (audit for _, audit, _ in self.best.values()))
        self.done += shared.letters()
        start = Audit()
        self.best = {
            end: (cost, reduce(Audit, audit.letters(shared.length), start), text)
            for end, (cost, audit, text) in self.best.items()
        }

    def result(self) -> dict[str, int | str]:
        cost, audit, text = self.best[""]
        if "a" in self.best:
            other = self.best["a"]
            if other[0] < cost or other[0] == cost and comes_first(other[1], audit):
                cost, audit, text = other
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[3] if self.turns else 0
        return {
            "gaps": gaps, **self.faults, "cost": cost, "audit": self.done + audit.letters(), "repaired_sha256": text.hexdigest(),
        }


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, each with its number."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns are taken by ``turn``, nulls first, equal ones by role and text.  A
    null role or text counts as empty.  A null ``conv_id`` is a conversation of its
    own.  ``conversations`` may name (in ``conv_id``) conversations to list even when
    they have no turn; they get zeros, an empty audit and the hash of no text.

    Returns ``conv_id`` and: ``gaps``, missing numbers between the first and last
    turn; ``blank``, ``duplicate`` and ``truncated``, turns with that first fault (no
    character, role and text seen before, no end mark); ``illegal``, neighbours
    whose roles don't follow each other; ``cost`` and ``audit`` of the repair; and
    ``repaired_sha256``, the hash of its lines ``role:text``.
    """
    ship_package(turns.sparkSession)
    columns = [*[T.StructField(c, T.LongType()) for c in COUNTS], *[T.StructField(c, T.StringType()) for c in TEXTS]]

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, ready = None, None, []

        def packed() -> pa.RecordBatch:
            arrays = zip(*[(conv_id, *found.values()) for conv_id, found in ready])
            return pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, types)], ["conv_id", *COUNTS, *TEXTS])

        for batch in batches:
            types = [batch.schema.types[0], *[pa.int64()] * len(COUNTS), *[pa.string()] * len(TEXTS)]
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv_id != current:
                    if state:
                        ready.append((current, state.result()))
                    current, state = conv_id, Conversation()
                state.add(*turn)
            if len(ready) > 1000:
                yield packed()
                ready = []
        if state:
            ready.append((current, state.result()))
            yield packed()

    found = _in_order(turns).mapInArrow(audits, T.StructType([*turns.select("conv_id").schema, *columns]))
    if conversations is None:
        return found
    listed = conversations.select(F.col("conv_id").alias("listed")).distinct()
    none = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    joined = listed.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("listed").alias("conv_id"), *[F.coalesce(c, F.lit(v)).alias(c) for c, v in none.items()])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv_id``, ``turn`` numbered
    from 0, ``role`` and ``text``.  ``audits`` comes from ``audit_conversations``."""
    def so_far(condition: Column) -> Column:
        window = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        return F.count_if(condition).over(window)

    edits = audits.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    edits = edits.withColumns({"number": so_far(F.col("edit") != "I"), "place": so_far(F.col("edit") != "D") - 1})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = _in_order(turns).select(F.col("conv_id").alias("of"), F.col("role").alias("given"), "text", F.row_number().over(order).alias("own"))
    same_turn = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("number") == F.col("own")) & (F.col("edit") != "I")
    joined = edits.where("edit <> 'D'").join(numbered, same_turn, "left")
    # A system turn can only be kept first; it moves the others by one.
    system = F.max((F.col("place") == 0) & (F.col("edit") == "K") & F.startswith("given", F.lit("s"))).over(Window.partitionBy("conv_id"))
    fits = F.when((F.col("place") - F.coalesce(system, F.lit(False)).cast("int")) % 2 == 0, "user").otherwise("assistant")
    return joined.select(
        "conv_id", F.col("place").cast("int").alias("turn"), F.when(F.col("edit") == "K", F.col("given")).otherwise(fits).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
