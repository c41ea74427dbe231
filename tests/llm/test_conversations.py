"""Conversation repair and the prefix trie against brute-force versions. All conversations are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from roadwatch.llm import conversation_repair, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, chunk string, last string"


def cheapest(turns):
    """The least (cost, audit) of all edit sequences that make a regular conversation, by trying them in order."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    def regular(roles, whole):
        rest = "".join(r[:1] or "-" for r in roles)
        rest = rest[1:] if rest[:1] == "s" else rest
        good = rest == ("ua" * len(roles))[: len(rest)]
        return good and (not whole or (len(rest) % 2 == 0 and (rest or not roles)))

    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heapq.heappop(queue)
        if at == len(turns) and regular([r for r, _ in made], True):
            return cost, audit, faults, "\n".join(f"{r}:{t}" for r, t in made)
        options = [(2, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append((3, "D", at + 1, None))
            if faults[at] not in ("blank", "duplicate"):
                cut = faults[at] == "truncated"
                options += [(cut, "K", at + 1, (role, text))] + [(2 + cut, "R", at + 1, (r, text)) for r in ("user", "assistant")]
        for more, edit, then, turn in options:
            new = (*made, turn) if turn else made
            if regular([r for r, _ in new], False):
                heapq.heappush(queue, (cost + more, audit + edit, then, new))


@pytest.mark.parametrize("chunk_turns", [1, 2, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk_turns):
    monkeypatch.setattr(conversation_repair, "CHUNK_TURNS", chunk_turns)
    rng = random.Random(3)
    rows, want = [], {}
    for conv in range(60):
        texts = ["Yes.", "No!", "Well", " \t", "", "Ünd?\n"]
        turns = [(rng.choice(["user", "assistant", "user", "assistant", "system", " ", ""]), rng.choice(texts)) for _ in range(conv % 6)]
        numbers = [3 * i // 2 for i in range(len(turns))]
        order = sorted(zip(numbers, turns))
        rows += [(conv, n, *t, "x", "y") for n, t in order] or [(conv, None, None, None, "x", "y")]
        turns = [t for _, t in order]
        cost, audit, faults, repaired = cheapest(turns)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        gaps = numbers[-1] + 1 - len(set(numbers)) if numbers else 0
        want[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit)
        want[conv] += (hashlib.sha256(repaired.encode()).hexdigest(),)
    rng.shuffle(rows)
    repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS))
    assert (repaired.count() > len(want)) == (chunk_turns < 5)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(repaired).collect()}
    assert got == want


def test_repair_of_odd_rows(spark):
    rows = [(None, 0, "user", "Hi."), (None, None, "assistant", None), (1, None, None, "x."), (2, 5, "user", "a" * 100_000 + "."), (2, 6, "assistant", "Ok.")]
    repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in conversation_repair.repair_report(repaired).collect()}
    assert {k: (r.blank, r.cost, r.audit) for k, r in found.items()} == {None: (1, 5, "DKI"), 1: (0, 3, "D"), 2: (0, 0, "KK")}
    assert conversation_repair.repair_report(repaired.limit(0)).count() == 0
    assert conversation_repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def trie_of(conversations):
    """What the trie holds, from the set of all beginnings."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)

    def digest(node):
        return hashlib.sha256(",".join(str(c) for c in sorted(nodes[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()

    found = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(nodes[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        found.add((min(members), len(node), parent, len(members), children, len(leaves), saved, digest(node)))
    return found


def test_trie_holds_every_beginning(spark):
    rng = random.Random(4)
    conversations = {conv: [(rng.choice("us"), rng.choice(["Yes.", "Nö.", ""])) for _ in range(rng.randrange(4))] for conv in range(5, 90)}
    long = [("u", f"Line {i}.") for i in range(11)]
    conversations |= {2: long, 3: long, 4: long[:9] + [("u", "Other.")], 100: long[:6], 101: long[:4], 102: [], 103: long[:5] + [("s", "x")] * 3}
    rows = [(conv, None if at == 0 else at, who or None, said or None, "x", "y") for conv, turns in conversations.items() for at, (who, said) in enumerate(turns)]
    rows += [(conv, None, None, None, "x", "y") for conv in conversations]
    rng.shuffle(rows)
    got = conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert len(got) == len({*map(tuple, got)})
    assert {*map(tuple, got)} == trie_of(conversations)
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
