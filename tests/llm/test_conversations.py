"""Conversation repair and the prefix trie against plain versions. All turns are made up for these tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from ripplog.llm import digests, jobs, list_ranking, turn_repair

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """Search all edits of one conversation (role, text, fault) in order of cost and audit."""
    waiting, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(waiting)
        if at == len(turns) and state in (0, 3):
            return cost, audit, out
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(2, "I", at, letter, (role, "")) for letter, role in ROLES.items()]
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 3, audit + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                steps.append((late, "K", at + 1, role[:1], (role, text)))
                steps += [(2 + late, "R", at + 1, letter, (name, text)) for letter, name in ROLES.items()]
        for more, edit, to, letter, turn in steps:
            if (state, letter) in NEXT:
                heapq.heappush(waiting, (cost + more, audit + edit, to, NEXT[state, letter], (*out, turn)))


def faults_of(turns):
    seen = set()
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        yield role, text, "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "none"
        seen.add((role, text))


@pytest.mark.parametrize("block_bits", [1, 12])
def test_repairs_cost_least(spark, monkeypatch, block_bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    rows = []
    for conversation in [*range(60), None]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conversation, turn * 2, rng.choice(["system", "user", "assistant", "tool", None]), rng.choice(["Yes.", "No!", "so", " \n", "Ünd 😀", "why?", None]), "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    found = {r["conv_id"]: r for r in jobs.repaired_conversations(turns).collect()}
    grouped = defaultdict(list)
    for conversation, _, role, text, _ in rows:
        grouped[conversation].append((role or "", text or ""))
    assert set(found) == set(grouped)
    for conversation, said in grouped.items():
        judged, row = list(faults_of(said)), found[conversation]
        cost, audit, out = cheapest_repair(judged)
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == len(said) - 1
        pairs = zip(judged, judged[1:])
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)


def test_odd_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, 0, "assistant", "Hello."), (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (3, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: (r["gaps"], r["duplicate"], r["cost"], r["audit"]) for r in jobs.repaired_conversations(turns).collect()}
    assert found == {1: (0, 0, 0, "KK"), 2: (0, 1, 5, "KDI"), 3: (0, 0, 3, "D")}
    assert jobs.repaired_conversations(turns.limit(0)).count() == 0


def test_trie_equals_plain_count(spark):
    rng = random.Random(4)
    said = {c: [(rng.choice(["user", None]), rng.choice(["a b", "c", None])) for _ in range(rng.randint(0, 5))] for c in range(80)}
    turns = spark.createDataFrame([(c, i + 1, *t, 1) for c, ts in said.items() for i, t in enumerate(ts)] + [(None, 1, "user", "a", 1)],
                                  "conv_id long, depth int, role string, text string, node int")
    conversations = spark.createDataFrame([(c,) for c in [*said, None]], "conv_id long")
    members = defaultdict(list)
    for c, ts in said.items():
        clean = tuple((r or "", t or "") for r, t in ts)
        for depth in range(len(clean) + 1):
            members[clean[:depth]].append((c, len(clean)))
    expected = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c, length in inside if length == len(node))
        parent = members[node[:-1]][0][0] if node else None
        expected.add((inside[0][0], len(node), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    assert {tuple(r) for r in jobs.conversation_trie(turns, conversations).collect()} == expected
    assert jobs.conversation_trie(turns.limit(0), conversations.limit(0)).count() == 0


@pytest.mark.parametrize("last_links", [0, 10, 10_000])
def test_sums_along_scattered_lists(spark, last_links):
    order = random.Random(1).sample(range(300), 300)
    lists = [order[:1], order[1:100], order[100:]]
    rows, expected = [], {}
    for nodes in lists:
        total = 0
        for node, after in reversed(list(zip(nodes, [*nodes[1:], -1]))):
            total += node
            expected[node] = total
            rows.append((node, after, node, node % 7))
    links = spark.createDataFrame(rows, "node long, after long, weight long, place long")
    found = list_ranking.suffix_sums(links, ["weight"], ["place"], part_rows=50, last_links=last_links)
    assert {r["node"]: r["weight"] for r in found.collect()} == expected


def test_digests_of_joined_texts(spark):
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, None), (None, 1, "é")], "k long, at long, t string")
    found = {r["k"]: r["sha256"] for r in digests.joined_digests(rows, ["k"], "at", "t", ",").collect()}
    assert found == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in {1: "a,b", 2: "", None: "é"}.items()}
