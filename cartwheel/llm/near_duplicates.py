"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact check.

A document is its set of distinct word shingles.  Documents with equal sets form a class
and only its smallest id goes on.  Signatures are cut into bands; documents that agree in a
band are candidates.  A candidate pair's signatures are compared batch by batch, and the
pair is dropped as soon as the posterior probability that its similarity reaches the
threshold falls below the chosen miss probability.  Survivors are compared on full sets.

A group of copies does not become all its pairs: each bucket first compares its members
with its smallest id.  Where that leaves several components in a bucket, the members outside
the largest are compared with all others in blocks of bounded size, which return only links
that join components.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.links import components
from cartwheel.llm.text import grams, hashed_words, mix, portions
from cartwheel.llm.work import stored

BANDS, ROWS = 32, 5
BATCH = 32
SHINGLE = 5
BLOCK_ROWS, BLOCK_BYTES = 500, 16 << 20
SKETCH = "id long, n_shingles long, set_key binary, signature binary"


@lru_cache
def multipliers() -> np.ndarray:
    return mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(column) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    out = []
    for words in hashed_words(column):
        found = grams(words.hashes, SHINGLE)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= SHINGLE:
                out.append(np.unique(found[a : b - SHINGLE + 1]))
            else:
                out.append(grams(words.hashes[a:b], b - a) + np.uint64(b - a) if b > a else found[:0])
    return out


def sketches(batches):
    """Size, identity and MinHash signature of each document's set."""
    for batch in portions(batches):
        sets = shingle_sets(batch.column(1))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        keys, signatures = [None] * len(sets), [None] * len(sets)
        for part in np.array_split(full, max(1, int(sizes.sum()) >> 17)):
            if not len(part):
                continue
            joined = np.concatenate([sets[i] for i in part])
            first = np.concatenate([[0], np.cumsum(sizes[part])[:-1]])
            sums = [np.add.reduceat(mix(joined + np.uint64(c)), first) for c in (1, 2)]
            lows = np.stack([np.minimum.reduceat(joined * m, first) >> np.uint64(32) for m in multipliers()], 1)
            lows = lows.astype(np.uint32)
            for row, i in enumerate(part):
                keys[i] = sums[0][row].tobytes() + sums[1][row].tobytes()
                signatures[i] = lows[row].tobytes()
        columns = [batch.column(0), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_key", "signature"])


def band_keys(batches):
    """A row for each band of each signature."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for j in range(ROWS):
            keys = mix(keys * np.uint64(31) + rows[:, :, j] + np.uint64(j))
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["band", "id"])


@lru_cache
def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of compared batches, the fewest equal hashes worth going on with.

    With a uniform prior, similarity given m equal hashes of n is Beta(m + 1, n - m + 1); it
    reaches the threshold with the probability that a binomial of n + 1 trials is at most m.
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if total >= miss:
                out.append(m)
                break
    return out


def surviving(similarity: float, miss: float):
    """Compare signatures of pairs batch by batch and keep pairs that may be similar enough."""

    def work(batches):
        for batch in portions(batches):
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for i in (2, 3))
            alive, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, least in enumerate(least_matches(similarity, miss)):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal[alive] += (one[alive, part] == two[alive, part]).sum(1)
                alive = alive[equal[alive] >= least]
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(alive)) for i in (0, 1)], names=["a", "b"])

    return work


def similar(similarity: float):
    """Keep pairs whose full sets are similar enough."""
    share = round(similarity * 10_000)

    def work(batches):
        last = (None, None)
        for batch in portions(batches):
            kept = []
            a_ids, b_sets = batch.column(0).to_pylist(), shingle_sets(batch.column(3))
            for row, (a, theirs) in enumerate(zip(a_ids, b_sets)):
                if last[0] != a:
                    last = a, shingle_sets(batch.column(2).slice(row, 1))[0]
                both = len(np.intersect1d(last[1], theirs, assume_unique=True))
                if both and 10_000 * both >= share * (len(last[1]) + len(theirs) - both):
                    kept.append(row)
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(kept, pa.int64())) for i in (0, 1)], names=["a", "b"])

    return work


def linked(pairs: DataFrame, heads: DataFrame, texts: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) that pass the Bayesian test and then the exact one."""
    side = lambda name, frame, value: frame.select(F.col("id").alias(name), F.col(value).alias(f"{value}_{name}"))
    signed = pairs.join(side("a", heads, "signature"), "a").join(side("b", heads, "signature"), "b")
    left = signed.select("a", "b", "signature_a", "signature_b").mapInArrow(surviving(similarity, miss), "a long, b long")
    left = stored(left, "candidates")
    read = left.join(side("b", texts, "text"), "b").join(side("a", texts, "text"), "a").select("a", "b", "text_a", "text_b")
    return stored(read.mapInArrow(similar(similarity), "a long, b long"), "links")


def unconnected(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, component, area, main): what shares a bucket with another component, for comparison.

    Buckets that overlap form an area.  In each area only the members outside its main
    component have to be compared with the others.
    """
    band, area = Window.partitionBy("band"), Window.partitionBy("area")
    left = buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    left = left.withColumns({"lowest": F.min("component").over(band), "highest": F.max("component").over(band), "a": F.min("id").over(band)})
    left = stored(left.where("lowest < highest").select("id", "component", "a").distinct(), "unconnected")
    areas = components(left.where("a < id").select("a", F.col("id").alias("b"))).withColumnRenamed("component", "area")
    members = left.select("id", "component").distinct().join(areas, "id")
    sizes = members.groupBy("area", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("area").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    return stored(members.join(main, "area").select("id", "component", "area", (F.col("component") == F.col("main")).alias("main")), "areas")


def compare_blocks(members: DataFrame, heads: DataFrame, texts: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Links between components of an area, found block by block without listing pairs."""
    full = members.join(heads, "id").join(texts, "id").withColumn("size", F.octet_length("text").cast("long"))
    block = lambda n, size: F.ceil(F.greatest(n / BLOCK_ROWS, size / BLOCK_BYTES)).cast("long")
    visits = ~F.col("main")
    sizes = full.groupBy("area").agg(
        block(F.count("*"), F.sum("size")).alias("rows"),
        block(F.count_if(visits), F.coalesce(F.sum(F.when(visits, F.col("size"))), F.lit(0))).alias("columns"),
    )
    full = full.join(sizes, "area").withColumn("own", F.xxhash64("id"))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    kept = ["id", "component", "signature", "text", "area"]
    stay = full.select(*kept, F.lit(False).alias("visitor"), F.pmod("own", "rows").alias("row"), spread("columns").alias("column"))
    visit = full.where(visits).select(*kept, F.lit(True).alias("visitor"), F.pmod("own", "columns").alias("column"), spread("rows").alias("row"))
    blocks = stay.unionByName(visit).groupBy("area", "row", "column")
    return stored(blocks.applyInArrow(links_in_block(similarity, miss), "a long, b long"), "links")


def links_in_block(similarity: float, miss: float):
    """Compare the visitors of a block with those that stay; return links that join components."""
    share = round(similarity * 10_000)

    def work(block: pa.Table) -> pa.Table:
        visitor = block["visitor"].to_numpy()
        ids, group = block["id"].to_numpy(), block["component"].to_numpy().copy()
        signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)
        sets = shingle_sets(block["text"])
        stay = np.flatnonzero(~visitor)
        shingles, places = np.unique(np.concatenate([sets[i] for i in stay] or [sets[0][:0]]), return_inverse=True)
        sizes = np.array([len(sets[i]) for i in stay], np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        found = []
        for v in np.flatnonzero(visitor):
            alive = np.flatnonzero(group[stay] != group[v])
            equal = np.zeros(len(alive), np.int64)
            for k, least in enumerate(least_matches(similarity, miss)):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal += (signatures[stay[alive], part] == signatures[v, part]).sum(1)
                alive, equal = alive[equal >= least], equal[equal >= least]
            if not len(alive):
                continue
            present = np.zeros(len(shingles) + 1, np.int64)
            at = np.searchsorted(shingles, sets[v])
            present[at[shingles[np.minimum(at, len(shingles) - 1)] == sets[v]]] = 1
            for r in alive:
                both = int(present[places[first[r] : first[r + 1]]].sum())
                if 10_000 * both >= share * (len(sets[v]) + int(sizes[r]) - both) and group[stay[r]] != group[v]:
                    found.append(sorted((int(ids[v]), int(ids[stay[r]]))))
                    group[group == group[v]] = group[stay[r]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return work


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.75, miss: float = 1e-6) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents with the smallest id that they reach.

    Two documents are linked when the shingle sets' intersection is at least `similarity` of
    their union.  A, B ... Z count as small letters.  Null, empty and blank texts have no
    shingles and are linked with nothing; rows without an id are left out.  A pair at exactly
    the threshold misses all bands with a probability of 0.0002; `miss` is the chance for each
    batch that the Bayesian test drops a pair above it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    sketch = stored(texts.mapInArrow(sketches, SKETCH), "sketches")
    classes = sketch.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("head"))
    signed = sketch.where("n_shingles > 0").join(classes, "set_key")
    copies = signed.where("id > head").select(F.col("head").alias("a"), F.col("id").alias("b"))
    heads = signed.where("id = head").dropDuplicates(["id"]).select("id", "signature")
    heads = stored(heads, "heads")

    bucket = Window.partitionBy("band")
    buckets = heads.mapInArrow(band_keys, "band long, id long").withColumn("low", F.min("id").over(bucket))
    buckets = stored(buckets.withColumn("high", F.max("id").over(bucket)).where("low < high").drop("high"), "buckets")

    pairs = buckets.where("id > low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    links = linked(pairs, heads, texts, similarity, miss)
    rest = unconnected(buckets, components(links))
    links = links.unionByName(compare_blocks(rest, heads, texts, similarity, miss))
    groups = components(links.unionByName(copies.distinct()))
    return (
        sketch.select(F.col("id").alias("doc_id"), "n_shingles")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
