"""Repair and prefix tree of conversations against brute force.  All turns are
made up for the tests, most of them broken on purpose."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillwise.llm import conversation_repair as repair
from tillwise.llm import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "system", "tool", None, ""]
TEXTS = ["Hello.", "Why?", "cut off", "", None, "  \n", "Yes! ", "Ünï?"]


def random_turns(seed: int, conversations: int, most: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, most)):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.6 else rng.choice(ROLES)
            rows.append((conv_id, None if rng.random() < 0.05 else turn + 2 * (rng.random() < 0.1), role, rng.choice(TEXTS)))
    rng.shuffle(rows)
    return rows


def ordered(rows: list[tuple]) -> dict[int, list[tuple]]:
    found: dict[int, list[tuple]] = {}
    for conv_id, turn, role, text in rows:
        found.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {c: sorted(turns, key=lambda t: (t[0] is not None, t[0], t[1].encode(), t[2].encode())) for c, turns in found.items()}


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """The least (cost, audit) of all edits, each tried out."""
    seen, faults = set(), []
    for _, role, text in turns:
        plain = text.strip(" \t\n\r\x0b\x0c")
        faults.append("gone" if not plain or (role, text) in seen else "cut" if plain[-1] not in ".!?" else "")
        seen.add((role, text))
    best = (10**9, "", "")
    waiting = [(0, 0, "", "", ())]
    while waiting:
        cost, at, audit, letters, lines = waiting.pop()
        if cost > best[0]:
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", letters):
            best = min(best, (cost, audit, "\n".join(lines)))
        if not re.fullmatch("s?(ua)*u?", letters):
            continue
        for role in ("user", "assistant"):
            if not audit.endswith("II"):
                waiting.append((cost + 5, at, audit + "I", letters + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            _, given, text = turns[at]
            waiting.append((cost + 2, at + 1, audit + "D", letters, lines))
            if faults[at] != "gone":
                more = 5 * (faults[at] == "cut")
                waiting.append((cost + more, at + 1, audit + "K", letters + (given[:1] or "-"), (*lines, f"{given}:{text}")))
                for role in ("user", "assistant"):
                    waiting.append((cost + more + 1, at + 1, audit + "R", letters + role[0], (*lines, f"{role}:{text}")))
    return best


@pytest.mark.parametrize("put_away", [2, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, put_away):
    monkeypatch.setattr(repair, "PUT_AWAY", put_away)
    for turns in ordered(random_turns(1, 150, 6)).values():
        state = repair.Conversation()
        for turn in turns:
            state.add(*turn)
        found = state.result()
        cost, audit, text = cheapest(turns)
        assert (found["cost"], found["audit"]) == (cost, audit)
        assert found["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repaired_turns_have_the_hash_of_the_audit(spark):
    rows = random_turns(2, 60, 9)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "No number?"), (None, 1, "assistant", "None.")], SCHEMA)
    listed = spark.createDataFrame([(999,), (5,)], "conv_id bigint").union(turns.select("conv_id"))
    audits = repair.audit_conversations(turns, listed)
    found = {row.conv_id: row.asDict() for row in audits.collect()}
    assert len(found) == audits.count() == 62
    assert found[999]["audit"] == "" and found[999]["cost"] == found[999]["gaps"] == 0
    assert found[None]["audit"] == "KK"
    lines: dict = {}
    for row in repair.repaired_turns(turns, audits).orderBy("conv_id", "turn").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for conv_id, row in found.items():
        assert hashlib.sha256("\n".join(lines.get(conv_id, [])).encode()).hexdigest() == row["repaired_sha256"]


def test_faults_are_counted_once_per_turn(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 4, "user", " "), (1, 7, "assistant", "well")]
    found = repair.audit_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal) == (5, 1, 1, 1, 2)
    assert repair.audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_tree(conversations: dict[int, list[tuple]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv_id, path in conversations.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(tuple(path[:depth]), []).append(conv_id)
    children = {node: [other for other in nodes if other[:-1] == node and other] for node in nodes}

    def below(node: tuple) -> list[tuple]:
        return [node, *[x for child in children[node] for x in below(child)]]

    found = set()
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        saved = sum((len(nodes[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below(node) if x)
        parent = min(nodes[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in below(node))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((min(members), len(node), parent, len(members), len(children[node]), leaves, saved, digest))
    return found


@pytest.mark.parametrize("ranges", [1, 8, 60])
def test_tree_equals_brute_force(spark, ranges):
    """Many conversations are alike or begin alike, so their nodes lie in several
    ranges."""
    rng = random.Random(3)
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], rng.choice(["a", "b c"]) if turn else "same")
        for conv_id in range(120) for turn in range(rng.randint(0, 6))
    ]
    turns = spark.createDataFrame([*rows, (500, 0, None, None), (501, 0, "", "")], SCHEMA)
    listed = spark.createDataFrame([(c,) for c in [*range(120), 500, 501]], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = [tuple(row) for row in prefix_tree.conversation_tree(turns, listed).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    paths: dict[int, list] = {c: [] for c in [*range(120), 500, 501]}
    for conv_id, turns_of in ordered([tuple(r) for r in turns.collect()]).items():
        paths[conv_id] = [turn[1:] for turn in turns_of]
    want = brute_tree(paths)
    assert len(found) == len(want) and set(found) == want


def test_no_conversation_has_no_node(spark):
    assert prefix_tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
