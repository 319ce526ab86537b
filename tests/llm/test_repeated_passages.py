"""Removed passages against a plain table of all 50-byte strings."""

import random

import numpy as np
import pytest

from cartwheel.llm.repeated_passages import remove_repeated_passages
from cartwheel.llm.transforms import repeated


def plain(rows):
    order = lambda i: (i is None, i or 0)
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for j in range(len(data) - 49):
            first[data[j : j + 50]] = min(first.get(data[j : j + 50], (True, 1)), order(i))
    for i, text in rows:
        data = (text or "").encode()
        gone = {j + k for j in range(len(data) - 49) if first[data[j : j + 50]] < order(i) for k in range(50)}
        yield i, len(data), len(gone), bytes(b for j, b in enumerate(data) if j not in gone)


@pytest.mark.parametrize("chunk_bytes", [1 << 24, 20_000])
def test_equals_plain_search(documents, chunk_bytes):
    rng = random.Random(9)
    some = lambda n: "".join(rng.choice("ab é\0\n") for _ in range(n))
    shared = [some(n) for n in (49, 50, 51, 70, 120, 400)]
    rows = [(i, some(rng.randrange(60)) + rng.choice(shared)[rng.randrange(3) :] + some(rng.randrange(90)) + rng.choice(shared)) for i in range(150)]
    rows += [(200, None), (201, ""), (202, rows[3][1]), (202, rows[3][1]), (None, rows[5][1]), (None, some(80)), (203, "ab" * 400), (204, "ab" * 300), (1000, some(20_000))]
    got = remove_repeated_passages(documents(rows), chunk_bytes).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, r.n_bytes, sum(r.ends) - sum(r.starts), bytes(r.kept)) for r in got], key=key) == sorted(plain(rows), key=key)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).count() == 0


def test_merged_transforms_find_equal_substrings():
    rng = random.Random(2)
    sets = [sorted({bytes(rng.choice(b"ab") for _ in range(rng.randrange(6, 15))) for _ in range(20)}) for _ in range(4)]
    joined = [(np.frombuffer(b"".join(s), np.uint8), np.array([len(x) for x in s])) for s in sets]
    interval, _ = repeated(joined, 5)
    text = b"".join(x + b"$" for s in sets for x in s)
    places = [i for i in range(len(text)) if b"$" not in text[i : i + 5] and i + 5 < len(text)]
    by_interval, by_text = {}, {}
    for i in places:
        by_interval.setdefault(interval[i], set()).add(i)
        by_text.setdefault(text[i : i + 5], set()).add(i)
    assert sorted(map(sorted, by_interval.values())) == sorted(map(sorted, by_text.values()))
