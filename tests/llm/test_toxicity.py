"""The classifier chain on held-out invented documents."""

import random

from cartwheel.llm.toxicity import flag_toxic

CALM = [f"word{i}" for i in range(300)]
RUDE = ["grolk", "snerb", "vleck"]  # stand-ins for insults, made up for the test


def test_held_out_accuracy(spark, documents):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        rude = rng.random() < 0.3
        text = [rng.choice(CALM) for _ in range(rng.randrange(5, 80))]
        if rude:
            text[rng.randrange(len(text))] = rng.choice(RUDE) + rng.choice(["", "s", "!", "ish"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(rng.random() < 0.8), int(rude)))
    rows += [(1000, None), (1001, ""), (1002, "word1 " * 30_000), (1002, "word1")]
    known = spark.createDataFrame(labels[:600] + [(1, None, None), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxic for r in flag_toxic(documents(rows), known).collect()}
    right = sum(got[i] == bool(toxic) for i, _, toxic in labels[600:])
    assert right >= 0.95 * 300
    assert not any(got[i] for i in (1000, 1001, 1002))


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.toxic for r in flag_toxic(documents([(1, "a")]), none).collect()] == [False]
    some = spark.createDataFrame([(1, 1, 0)], none.schema)
    assert [r.toxic for r in flag_toxic(documents([(1, "a")]), some).collect()] == [False]
    assert flag_toxic(documents([]), some).count() == 0
