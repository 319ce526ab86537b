"""The trie of conversation prefixes: which conversations begin alike, and what sharing saves.

Every prefix has a digest.  A count-min sketch of all digests never counts too low, so an
estimate of one proves that a prefix belongs to a single conversation.  Nodes below such a
prefix need no other row and are given where they are; only prefixes that may be shared are
grouped.  The sketch has a fixed greatest size.  With more prefixes than it can tell apart,
more of them are grouped, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.work import stored

MOST_CELLS = 1 << 24
SLICE = 1 << 16
IDS_PER_PIECE = 1 << 14
BIGGEST = (1 << 63) - 1
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["node", "depth"]


def prefix_rows(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 1, with two digests of the prefix and of its parent's.

    A digest is the sum over the prefix's turns of a hash of place, role and text.  `read` counts
    the words of the whole prefix, `words` those of its last turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turn.withColumn("depth", F.row_number().over(order).cast("long"))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "depth", "digest").cast("decimal(20,0)")).over(so_far)
    digest = lambda seed: F.pmod(total(seed), F.lit(BIGGEST).cast("decimal(20,0)")).cast("long")
    known = placed.withColumns({"a": digest(1), "b": digest(2), "read": F.sum("words").over(so_far), "last": F.lead("depth").over(order).isNull()})
    before = lambda c: F.coalesce(F.lag(c).over(order), F.lit(0)).alias(f"{c}_before")
    return known.select("conv_id", "depth", "a", "b", before("a"), before("b"), "words", "read", "last")


def count_min(rows: DataFrame, cells: int) -> np.ndarray:
    """For both digests, whether a cell (digest modulo cells) has two prefixes or more; packed bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, cells), np.uint8)
        for b in batches:
            for own, digest in zip(counts, b.columns):
                found, times = np.unique(digest.to_numpy() % cells, return_counts=True)
                own[found] = np.minimum(own[found] + np.minimum(times, 2), 2)
        parts = counts.reshape(-1, min(SLICE, cells))
        for i in np.flatnonzero(parts.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([parts[i].tobytes()])], ["slice", "counts"])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(min(SLICE, cells), np.uint8)
        for b in batches:
            for counts in b["counts"]:
                total = np.minimum(total + np.frombuffer(counts.as_py(), np.uint8), 2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(total == 2).tobytes()])], ["slice", "shared"])

    sketches = rows.select("a", "b").mapInArrow(count, "slice long, counts binary")
    out = np.zeros((2 * cells // min(SLICE, cells), min(SLICE, cells) // 8), np.uint8)
    for row in sketches.groupBy("slice").applyInArrow(merge, "slice long, shared binary").collect():  # as large as the sketch
        out[row["slice"]] = np.frombuffer(row["shared"], np.uint8)
    return out.reshape(2, -1)


def screen(rows: DataFrame) -> DataFrame:
    """Add `single` and `single_before`: the prefix, or its parent's, is proved to be one conversation's."""
    cells = 1 << 10
    while cells < min(8 * rows.count(), MOST_CELLS):
        cells *= 2
    shared = count_min(rows, cells)

    def proved(a: pa.Array, b: pa.Array) -> np.ndarray:
        out = np.zeros(len(a), bool)
        for bits, digest in zip(shared, (a, b)):
            cell = digest.to_numpy() % cells
            out |= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 0
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            single = proved(b["a"], b["b"])
            before = proved(b["a_before"], b["b_before"]) & (b["depth"].to_numpy() > 1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(single), pa.array(before)], [*b.schema.names, "single", "single_before"])

    columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{columns}, single boolean, single_before boolean")


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node that follow each other, as pieces of comma-separated text."""
    for b in batches:
        node, depth, ids = (c.to_numpy() for c in b.columns)
        starts = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (depth[1:] != depth[:-1])]))[: b.num_rows]
        for first, end in zip(starts, [*starts[1:], b.num_rows]):
            for i in range(first, end, IDS_PER_PIECE):
                text = ",".join(map(str, ids[i : min(i + IDS_PER_PIECE, end)]))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (node[i], depth[i], ids[i], text)], [*NODE, "first", "ids"])


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces in a row, one piece in memory at a time."""
    current, sha = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, sha.hexdigest())], [*NODE, "ends_sha256"])
    for b in batches:
        for node, depth, ids in zip(b["node"].to_pylist(), b["depth"].to_pylist(), b["ids"]):
            if current == (node, depth):
                sha.update(b",")
            else:
                if current:
                    yield done()
                current, sha = (node, depth), hashlib.sha256()
            sha.update(ids.as_py().encode())
    if current:
        yield done()


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids in rising order, joined by commas.

    Ids are sorted and joined in as many tasks as there is work for; the hash itself reads a
    node's text from first to last, so a node's pieces pass through one task.
    """
    rows = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = rows.mapInArrow(joined_ids, "node long, depth long, first long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(hashed_ids, "node long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0).

    `turns` has conv_id, turn, role and text; null role or text counts as empty, turns go by
    `turn` (null first), equal ones by role and then by a digest of the text.  Repeated rows are
    turns of their own; rows without conv_id are left out.  `conversations` may name further
    conv_ids, which have no turns.  Without any conversation there are no rows.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (nodes without children in the subtree), saved_tokens (words that need not be read
    again in the subtree, each shared turn being read once) and ends_sha256 (of the ids of the
    members that end here).
    """
    rows = stored(screen(stored(prefix_rows(turns), "prefixes")), "screened")
    conv, empty = F.col("conv_id"), F.sha2(F.lit("").cast("binary"), 256)
    own_end = F.when(F.col("last"), F.sha2(conv.cast("string").cast("binary"), 256)).otherwise(empty)
    alone = [F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), own_end.alias("ends_sha256")]
    below = rows.where("single and single_before").select("conv_id", "depth", conv.alias("parent_conv_id"), *alone)

    # Exact groups of all prefixes that may be shared, and of the first one after them.
    open_rows = rows.where("not (single and single_before)")
    digests = ["depth", "a", "b"]
    nodes = stored(
        open_rows.groupBy(*digests).agg(
            F.min("conv_id").alias("node"), F.count("*").alias("n"), F.first("a_before").alias("a_before"), F.first("b_before").alias("b_before"), F.bool_and("last").alias("last")
        ),
        "nodes",
    )
    shared = nodes.where("n > 1").select(*digests, "node", "n")
    parents = shared.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("a_before"), F.col("b").alias("b_before"), F.col("node").alias("parent"))
    nodes = stored(nodes.join(parents, ["depth", "a_before", "b_before"], "left"), "nodes_with_parents")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))

    # What each conversation adds to the nodes it belongs to: a leaf if its last node is its own and
    # has no children, and the words of all turns that a smaller conversation has as well.
    members = stored(open_rows.join(shared.join(children, NODE, "left"), digests), "members")
    borrowed = F.col("node") != conv
    each = members.groupBy("conv_id").agg(
        F.coalesce(F.max(F.when(borrowed, F.col("read"))), F.lit(0)).alias("borrowed"),
        F.bool_or(F.col("last") & (borrowed | F.col("n_children").isNotNull())).alias("no_leaf"),
    )
    saved = F.greatest(F.col("borrowed") - F.col("read") + F.col("words"), F.lit(0))
    totals = members.join(each, "conv_id").groupBy(*NODE).agg(
        F.first("n").alias("n_convs"), F.coalesce(F.first("n_children"), F.lit(0)).alias("n_children"), F.sum((~F.col("no_leaf")).cast("long")).alias("n_leaves"), F.sum(saved).alias("saved_tokens")
    )

    everyone = turns.select(conv.cast("long").alias("conv_id"))
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select(conv.cast("long").alias("conv_id")))
    everyone = everyone.where(conv.isNotNull()).distinct()
    n, root = everyone.agg(F.count("*"), F.min("conv_id")).first()
    first_nodes = nodes.where("depth = 1").count()
    talking = rows.where("depth = 1").select("conv_id")
    lost, saved_in_all = each.agg(F.coalesce(F.sum(F.col("no_leaf").cast("long")), F.lit(0)), F.coalesce(F.sum("borrowed"), F.lit(0))).first()
    leaves = talking.count() - lost if first_nodes else 1
    top = turns.sparkSession.createDataFrame([(root, 0, None, n, first_nodes, leaves, saved_in_all)] if n else [], "node long, depth long, parent long, n_convs long, n_children long, n_leaves long, saved_tokens long")

    silent = everyone.join(talking, "conv_id", "left_anti").select(F.lit(root).cast("long").alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id")
    ends = ends_digest(members.where("last").select(*NODE, "conv_id").unionByName(silent))
    parent = F.coalesce("parent", F.when(F.col("depth") == 1, F.lit(root)).otherwise(F.col("node")))
    named = nodes.select(*NODE, parent.alias("parent"), "n", "last")
    many = named.where("n > 1").drop("n", "last").join(totals, NODE).unionByName(top).join(ends, NODE, "left")
    many = many.select(F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", empty).alias("ends_sha256"))
    one = named.where("n = 1").select(F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "last").select("conv_id", "depth", "parent_conv_id", *alone)
    return many.unionByName(one).unionByName(below)
