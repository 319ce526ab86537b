"""The prefix trie against plain dictionaries."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cartwheel.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def plain(conversations):
    """All columns of the trie from {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    below = {}
    for node in sorted(members, key=len, reverse=True):
        parts = [below[x] for x in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below[node] = (sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[node]) - 1) * words)
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("cells", [1 << 10, 1 << 20])
def test_equals_plain_trie(spark, monkeypatch, cells):
    # With few cells most prefixes look shared; the result is the same.
    monkeypatch.setattr(prefixes, "MOST_CELLS", cells)
    monkeypatch.setattr(prefixes, "IDS_PER_PIECE", 7)
    draw = random.Random(2)
    talks = {c: [(draw.choice(["user", "bot"]), draw.choice(["yes", "no no", "", "é x y"])) for _ in range(draw.choice([1, 2, 3, 6]))] for c in range(400)}
    talks |= {c: talks[7] for c in range(400, 700)}  # a large group of equal conversations
    talks |= {c: [("user", f"only {c}")] * 4 for c in range(700, 1100)}
    talks |= {-5: [], 1200: []}
    rows = [(c, t if t else None, r, x, "n") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    found = prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6), spark.createDataFrame([(-5,), (1200,)], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == plain(talks)


def test_odd_turns(spark):
    # Made-up turns: nulls count as empty text, a turn without a number comes first.
    rows = [(1, 1, "user", "a b", ""), (1, None, None, None, ""), (2, 5, "", "", ""), (2, 6, "user", "a b", ""), (2, 6, "user", "a b", ""), (None, 1, "user", "x", "")]
    talks = {1: [("", ""), ("user", "a b")], 2: [("", ""), ("user", "a b"), ("user", "a b")]}
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, prefixes.prefix_trie(table).collect()), key=str) == plain(talks)
    assert prefixes.prefix_trie(table.limit(0)).count() == 0
    silent = prefixes.prefix_trie(table.limit(0), spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert sorted(map(tuple, silent.collect()), key=str) == plain({3: [], 4: []})
