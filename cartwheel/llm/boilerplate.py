"""Remove lines that many sites share, found by HyperLogLog sketches of their sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.work import free_name, stored

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """Identity of a line, without the blanks around it."""
    return F.unhex(F.md5(F.btrim(line, F.lit(BLANKS))))


def sites_needed(line: Column, sites: int, full_bytes: int) -> Column:
    """Sites that make a line boilerplate: more for short lines, which people also write by chance.

    A line of half of `full_bytes` needs four times as many.  Bytes are counted because a
    character of Chinese or Japanese says more than a Latin letter.
    """
    short = F.lit(full_bytes) / F.octet_length(F.btrim(line, F.lit(BLANKS)))
    return F.ceil(sites * F.pow(F.greatest(short, F.lit(1.0)), F.lit(2)))


def shared_lines(docs: DataFrame, sites: int, full_bytes: int, margin: float) -> DataFrame:
    """(line, first): lines on enough distinct sources, and the smallest id that has each."""
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = docs.select("doc_id", F.col("source").cast("string").alias("source"), line).where(F.btrim("line", F.lit(BLANKS)) != "")
    lines = lines.select("doc_id", "source", line_key(F.col("line")).alias("line"), sites_needed(F.col("line"), sites, full_bytes).alias("needed"))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(10))).alias("estimate"), F.min("doc_id").alias("first"), F.min("needed").alias("needed")
    )
    spread = stored(spread.where(F.col("estimate") >= F.col("needed") * (1 - margin)), "line_spread")
    near = spread.where(F.col("estimate") <= F.col("needed") * (1 + margin))
    exact = lines.join(near.select("line"), "line", "left_semi").select("line", "source").distinct()
    exact = exact.groupBy("line").agg(F.count("source").alias("n"))
    sure = spread.where(F.col("estimate") > F.col("needed") * (1 + margin)).select("line", "first")
    return sure.unionByName(near.join(exact, "line").where(F.col("n") >= F.col("needed")).select("line", "first"))


def remove_shared_lines(docs: DataFrame, sites: int = 10, full_bytes: int = 16, margin: float = 0.25) -> DataFrame:
    """Cut cross-site boilerplate: each such line stays only in the document with the smallest id.

    Changes text and adds removed_lines (long).  A line counts as boilerplate when at least
    `sites` distinct sources have it, or more if it is shorter than `full_bytes`; sketches
    decide that, and where an estimate lies within `margin` of the limit, exact counts do.
    Blanks around lines are ignored, null sources count as no site.  Null texts and rows
    without an id stay as they are; a repeated row is cut like the first.  A taken name gets
    an underscore.
    """
    count = free_name(docs, "removed_lines")
    shared = stored(shared_lines(docs, sites, full_bytes, margin), "shared_lines")
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
    cut = lines.join(shared, "line").where("doc_id != first").groupBy("doc_id").agg(F.collect_set("line").alias("__cut"))
    joined = docs.join(cut, "doc_id", "left")
    before = F.split("text", "\n")
    left = F.filter(before, lambda l: ~F.array_contains("__cut", line_key(l)))
    changed = F.col("__cut").isNotNull() & F.col("text").isNotNull()
    return joined.withColumn("__left", F.when(changed, left)).select(
        *[F.when(changed, F.array_join("__left", "\n")).otherwise(F.col(c)).alias(c) if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.when(changed, F.size(before) - F.size("__left")), F.lit(0)).cast("long").alias(count),
    )
