"""Near-duplicate groups against all pairs of small texts."""

import random

from pyspark.sql import functions as F

from cartwheel.llm.links import components
from cartwheel.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def test_equals_all_pairs(documents):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    rows = []
    for _ in range(12):
        base = some(rng.choice([3, 5, 30, 120]))
        for edits in (0, 0, 1, 2, 3, 6):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = "edit"
            rows.append((1000 - len(rows), " ".join(text).upper() if edits == 1 else "\n".join(text)))
    rows += [(1, None), (2, ""), (3, " \t"), (4, "x"), (5, "X"), (6, " ".join(some(30_000)))]
    got = near_duplicate_groups(documents(rows).withColumn("component", F.lit(1)))
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_repeated_rows_and_empty_table(documents):
    got = near_duplicate_groups(documents([(1, "a b"), (1, "a b"), (None, "a b"), (2, "A  b")]))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 1), (2, 1, 1)}
    assert near_duplicate_groups(documents([])).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components(links).agg(F.min("component"), F.max("component"), F.count("*")).first() == (0, 0, 301)
