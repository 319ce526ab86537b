"""Quality rules and robust outliers of text statistics, by DataFrame functions only.

Documents that pass fixed rules are judged against their own language and source: a
minimum-covariance-determinant estimate fits the dense core of each group, and documents
whose transformed statistics lie too far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.work import stored

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 5
TYPICAL_WORDS = 50  # words of the corpus's mean length added to each text, so that few words tell little
# Transformed statistics, and how finely each can be told: a difference of that size means nothing,
# also where a statistic never varies.
FEATURES = {
    "length": ("ln(1 + n_words)", 0.2),
    "word_length": (f"ln((word_chars + {TYPICAL_WORDS} * typical) / (n_words + {TYPICAL_WORDS}))", 0.01),
    "symbols": ("ln(1 + 100 * n_symbols / greatest(word_chars, 1))", 0.5),
    "dup_lines": ("ln(1 + n_dup_lines)", 0.35),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.05),
}
POOLED = 50  # documents that the covariance of all groups counts for in each


def let(value: Column, body) -> Column:
    """body(value), with the value computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more."""
    at = lambda a, i: F.get(a, i)
    windows = let(words, lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *[at(w, i + j) for j in range(1, WINDOW)])))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda p, x, k: x["h"].eqNullSafe(at(p, k)["h"])
        twice = let(placed, lambda p: F.filter(p, lambda x, k: same(p, x, k - 1) | same(p, x, k + 1)))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end"))
        return F.aggregate(places, start, step, lambda s: s["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of each text."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "lang", "source", F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"), words.alias("words"), lines.alias("lines"))
    return split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def chi_square(p: float, freedom: int) -> float:
    """Quantile of the chi-square distribution by the Wilson-Hilferty formula."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(p) * part**0.5) ** 3


def whitening(groups: DataFrame, names: list[str]) -> DataFrame:
    """Add w_i_j, the inverse of the Cholesky factor of each group's covariances c_i_j."""
    total = lambda terms: sum(terms, F.lit(0.0))
    c = lambda kind, i, j: F.col(f"{kind}_{i}_{j}")
    n = len(names)
    for j in range(n):
        groups = groups.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(c("c", j, j) - total(c("l", j, k) * c("l", j, k) for k in range(j)), F.lit(1e-9))))
        for i in range(j + 1, n):
            groups = groups.withColumn(f"l_{i}_{j}", (c("c", i, j) - total(c("l", i, k) * c("l", j, k) for k in range(j))) / c("l", j, j))
    for i in range(n):
        own = {f"w_{i}_{j}": -total(c("l", i, k) * c("w", k, j) for k in range(j, i)) / c("l", i, i) for j in range(i)}
        groups = groups.withColumns(own | {f"w_{i}_{i}": 1 / c("l", i, i)})
    return groups.select("lang_", "source_", *[f"m_{i}" for i in range(n)], *[f"w_{i}_{j}" for i in range(n) for j in range(i + 1)])


def with_distance(rows: DataFrame, fits: DataFrame, names: list[str]) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's core."""
    off = [F.col(x) - F.col(f"m_{i}") for i, x in enumerate(names)]
    parts = [sum((F.col(f"w_{i}_{j}") * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(names))]
    joined = rows.drop("distance").join(fits, ["lang_", "source_"])
    return joined.withColumn("distance", sum((p * p for p in parts), F.lit(0.0))).select(*rows.drop("distance").columns, "distance")


def shrunk(fits: DataFrame, cells: list[str]) -> DataFrame:
    """Draw each group's covariances towards those within all groups, small groups most."""
    pooled = fits.agg(*[(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(f"all_{c}") for c in cells])
    return fits.crossJoin(F.broadcast(pooled)).withColumns({c: (F.col("n") * F.col(c) + POOLED * F.col(f"all_{c}")) / (F.col("n") + POOLED) for c in cells})  # pooled is one row


def core_distances(rows: DataFrame, core: float, steps: int) -> DataFrame:
    """Squared distances from each group's minimum-covariance-determinant estimate.

    Starts from medians and quartile ranges, then again and again fits mean and covariance to
    the `core` share of rows that are nearest.
    """
    names, group = list(FEATURES), ["lang_", "source_"]
    fine = [FEATURES[x][1] ** 2 for x in names]
    cells = {f"c_{i}_{j}": (i, j) for i in range(len(names)) for j in range(i + 1)}
    ends = rows.groupBy(*group).agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in names])
    spread = lambda x: (F.col(x)[2] - F.col(x)[0]) / 1.349
    start = ends.select(
        *group,
        *[F.col(x)[1].alias(f"m_{i}") for i, x in enumerate(names)],
        *[(1 / F.sqrt(spread(names[i]) ** 2 + fine[i]) if i == j else F.lit(0.0)).alias(f"w_{i}_{j}") for i, j in cells.values()],
    )
    rows = stored(with_distance(rows, start, names), "distances")
    for _ in range(steps):
        limits = rows.groupBy(*group).agg(F.percentile_approx("distance", core, 1000).alias("limit"))
        near = rows.join(limits, group).where("distance <= limit")
        means = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)]
        fits = stored(near.groupBy(*group).agg(F.count("*").alias("n"), *means, *[F.covar_pop(names[i], names[j]).alias(c) for c, (i, j) in cells.items()]), "fits")
        fits = shrunk(fits, list(cells)).withColumns({f"c_{i}_{i}": F.col(f"c_{i}_{i}") + fine[i] for i in range(len(names))})
        rows = stored(with_distance(rows, whitening(stored(fits, "shrunk_fits"), names), names), "distances")
    return rows


def judge_quality(docs: DataFrame, core: float = 0.85, steps: int = 4, confidence: float = 0.999) -> DataFrame:
    """Statistics of each document and whether it is kept.

    base_failed: fewer than 10 words, or over a fifth of them in repeated windows.  Others are
    kept unless their distance from the core of their language and source is beyond the
    `confidence` quantile of clean documents; distances are scaled so that each group's median
    is at most what a normal distribution has.  Null text has no words; null language
    and source are groups of their own; a lone document is its own core and kept.
    """
    stats = text_statistics(docs)
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    stats = stats.withColumn("base_failed", failed).withColumns({"lang_": F.coalesce("lang", F.lit("")), "source_": F.coalesce("source", F.lit(""))})
    stats = stored(stats, "statistics")
    typical = stats.agg(F.try_divide(F.sum("word_chars"), F.sum("n_words"))).first()[0] or 1.0
    passed = stats.where("not base_failed").withColumn("typical", F.lit(typical))
    rows = core_distances(passed.withColumns({n: F.expr(e).cast("double") for n, (e, _) in FEATURES.items()}), core, steps)
    middle = rows.groupBy("lang_", "source_").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    scale = F.greatest(F.col("middle") / chi_square(0.5, len(FEATURES)), F.lit(1.0))
    judged = rows.join(middle, ["lang_", "source_"]).withColumn("distance", F.col("distance") / scale)
    judged = judged.unionByName(stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")), allowMissingColumns=True)
    kept = ~F.col("base_failed") & (F.col("distance") <= chi_square(confidence, len(FEATURES)))
    return judged.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), "distance"
    )
