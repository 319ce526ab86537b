"""Benchmark passages against a plain search over all windows."""

import random
import re

from pyspark.sql import functions as F

from cartwheel.llm.decontamination import find_passages, hit_words


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text, items):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else ()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(str(item_id))
    return len(own), len(hit), sorted(ids)


def test_equals_plain_search(spark, documents):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["a", "B", "c1", "Ée", "d-e", "f", "g", "h"]) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([40, 13, 14, 12, 6, 30])] + [(9, ""), (10, None), (11, "...")]
    long = [t for _, t in items[:3]]
    rows = [(i, f"{some(rng.randrange(60))} {rng.choice(long)[rng.randrange(20):]} {some(5)}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1]), (103, some(20_000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 50):
        found = find_passages(documents(rows), benchmark, block_bytes=block_bytes).withColumn("n", hit_words("spans"))
        got = sorted((r.doc_id, r.n_words, r.n, r["items"]) for r in found.collect())
        assert got == sorted((i, *plain(t, items)) for i, t in rows)


def test_no_benchmark_and_clashing_names(spark, documents):
    docs = documents([(1, "one two")]).withColumn("spans", F.lit("mine"))
    row = find_passages(docs, spark.createDataFrame([], "item_id long, text string")).first()
    assert (row["spans"], row["spans_"], row["n_words"]) == ("mine", [], 2)
    assert find_passages(docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
