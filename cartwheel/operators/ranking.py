"""Global order statistics without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` sends every row to one task.  The
helpers here keep the work spread out instead:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced boundaries; a unique tie-break key lets it split a hot value),
2. sort inside each partition and stamp ``monotonically_increasing_id``, whose
   upper bits are the partition index and lower bits the row's position in it,
3. write that once to the shared checkpoint folder, so partition indexes and
   positions are fixed even if tasks are retried or AQE re-plans later stages,
4. sum per partition (one row per partition), prefix-sum those few rows and
   broadcast the offsets back.

The broadcast side has one row per partition, a bound set by the partition
count and not by the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_dir

_ROW_BITS = 33
_ROWID = "_cw_rowid"
_PART = "_cw_part"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, so later jobs read fixed rows (nondeterministic columns
    keep their values) and a lost executor does not force a recomputation.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    path = f"{base}/cartwheel-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def _ordered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    stamped = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_ROWID, F.monotonically_increasing_id())
    )
    return materialize(stamped)


def _part_of(rowid: Column) -> Column:
    return F.shiftright(rowid, _ROW_BITS)


def _offsets(sizes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exclusive prefix sums over the per-partition rows (one row per partition)."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    out = sizes
    for c in columns:
        out = out.withColumn(f"{c}_offset", F.coalesce(F.sum(c).over(before), F.lit(0)))
    return out.drop(*columns)


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    ``order`` should be unique per row (append a key); rows equal on it get
    distinct but arbitrary consecutive positions.
    """
    fixed = _ordered(df, order)
    part = _part_of(F.col(_ROWID))
    sizes = fixed.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("size"))
    offsets = _offsets(sizes, ["size"])
    local = F.col(_ROWID) - F.shiftleft(F.col(_PART), _ROW_BITS)
    return (
        fixed.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("size_offset") + local + F.lit(1))
        .drop(_PART, _ROWID, "size_offset")
    )


def with_positions_by(df: DataFrame, group: str, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its non-null ``group``, by ``order``.

    A group may be larger than one task holds: all rows are placed together, and each group's
    first place is taken off.
    """
    placed = with_positions(df, [F.col(group), *order], name)
    starts = placed.groupBy(group).agg(F.min(name).alias("_cw_start"))
    return placed.join(starts, group).withColumn(name, F.col(name) - F.col("_cw_start") + 1).drop("_cw_start")


def with_running_totals(
    df: DataFrame, order: Sequence[Column], weights: dict[str, Column]
) -> DataFrame:
    """Add, for each ``name -> weight``, the inclusive running sum of ``weight`` in ``order``."""
    staged = df.select("*", *[w.alias(f"_cw_w_{n}") for n, w in weights.items()])
    fixed = _ordered(staged, order).withColumn(_PART, _part_of(F.col(_ROWID)))
    wcols = [f"_cw_w_{n}" for n in weights]
    sizes = fixed.groupBy(_PART).agg(*[F.sum(c).alias(c) for c in wcols])
    offsets = _offsets(sizes, wcols)
    inside = Window.partitionBy(_PART).orderBy(_ROWID).rowsBetween(Window.unboundedPreceding, 0)
    out = fixed.join(F.broadcast(offsets), _PART)
    for n in weights:
        c = f"_cw_w_{n}"
        out = out.withColumn(n, F.col(f"{c}_offset") + F.sum(c).over(inside))
    return out.drop(_PART, _ROWID, *wcols, *[f"{c}_offset" for c in wcols])


def rank_score(position: Column, n: Column, bins: int = 5) -> Column:
    """Bin of a 1-based rank among ``n`` rows: ``max(1, ceil(bins*(position-1)/(n-1)))``.

    Equal-width cuts on the rank scale (the edges fall at ``1 + (n-1)k/bins``), not
    equal-count tiling: n = 7 gives bin sizes 2, 1, 1, 1, 2.  Integer arithmetic only.
    """
    steps = F.lit(bins) * (position - F.lit(1)) + n - F.lit(2)
    return F.greatest(F.lit(1), F.call_function("div", steps, n - F.lit(1))).cast("int")


def exact_percentiles_by(df: DataFrame, group: str, column: str, probs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolated percentiles of ``column`` within each value of ``group``.

    Returns one row per (group, p): ``group``, ``p``, ``value`` (double).  Values are
    first counted per (group, distinct value) with map-side combining; the distinct
    values are placed with distributed running counts over (group, value); each group's
    bounds then pick the two neighbouring values of every position.  There may be any
    number of groups, and of values in one.
    """
    v = F.col(column)
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
        .groupBy(F.col(group).alias("_g"), v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    placed = with_running_totals(counts, [F.col("_g").asc(), F.col("_v").asc()], {"_cum": F.col("_c")})
    before = F.col("_cum") - F.col("_c")
    bounds = placed.groupBy("_g").agg(F.min(before).alias("_start"), F.sum("_c").alias("_n"))

    def height(p: float) -> Column:
        return (F.col("_n") - 1).cast("double") * F.lit(float(p))

    def value_at(position: Column, name: str) -> Column:
        holds = (before <= F.col("_start") + position) & (F.col("_start") + position < F.col("_cum"))
        return F.max(F.when(holds, F.col("_v"))).cast("double").alias(name)

    sides = [value_at(side(height(p)), f"_{name}{i}") for i, p in enumerate(probs) for name, side in (("lo", F.floor), ("hi", F.ceil))]
    picked = placed.join(bounds, "_g").groupBy("_g", "_n").agg(*sides)
    values = [
        F.struct(F.lit(float(p)).alias("p"), (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (height(p) - F.floor(height(p)))).alias("value"))
        for i, p in enumerate(probs)
    ]
    return picked.select(F.col("_g").alias(group), F.inline(F.array(*values)))


def exact_percentiles(df: DataFrame, column: str, probs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolated percentiles of ``column`` at any cardinality: one row per p
    with ``p`` and ``value`` (double; null when the column has no non-null value)."""
    spark = df.sparkSession
    grouped = exact_percentiles_by(df.withColumn("_all", F.lit(0)), "_all", column, probs)
    probabilities = spark.createDataFrame([(float(p),) for p in probs], "p double")
    return probabilities.join(grouped.drop("_all"), "p", "left").select("p", "value")
