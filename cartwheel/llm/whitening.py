"""Whiten embeddings: uncorrelated leading components of variance one.

Each task follows the eigenpairs of its own vectors, one rank-one update for each vector;
spectra are then merged in a tree.  A last pass over all vectors projects the exact covariance
on the merged basis (Rayleigh-Ritz), which brings the components to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, StructField, StructType

from cartwheel.llm.spectra import EPS, Spectrum
from cartwheel.llm.vectors import matrix
from cartwheel.llm.work import stored

VECTORS_PER_TASK = 8192
MERGED_AT_ONCE = 8
EXACT = DecimalType(38, 0)
SPECTRA = "n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def padded(column: pa.Array, width: int) -> np.ndarray:
    x = matrix(column, np.float64)
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def spectrum_row(s: Spectrum) -> pa.RecordBatch:
    parts = [s.n, s.mean.tolist(), s.values.tolist(), s.vectors.ravel().tolist()]
    return pa.RecordBatch.from_arrays([pa.array([p]) for p in parts], ["n", "mean", "eigenvalues", "eigenvectors"])


def to_spectrum(row) -> Spectrum:
    width = len(row["mean"])
    return Spectrum(row["n"], *(np.array(row[c]) for c in ("mean", "eigenvalues")), np.array(row["eigenvectors"]).reshape(width, width))


def spectra_of(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for b in batches:
            for x in padded(b[0], width):
                spectrum.add(x)
        yield spectrum_row(spectrum)

    return run


def merge_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = None
    for b in batches:
        for row in b.to_pylist():
            if merged is None:
                merged = to_spectrum(row)
            else:
                merged.merge(to_spectrum(row))
    if merged is not None:
        yield spectrum_row(merged)


def covariance(fit: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the centred vectors seen from the basis, summed over all tasks."""
    width, size = basis.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            seen = (padded(b[0], width) - mean) @ basis
            total += seen.T @ seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = fit.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for row in cells.collect():  # as many rows as the covariance has entries
        out[row["cell"]] = row["value"] / n
    return out.reshape(size, size)


def leading_components(fit: DataFrame, mean: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit eigenvectors of the covariance by falling variance (in columns), their variances and shares of all.

    Variances below the precision of doubles are 0.
    """
    width, parts = len(mean), -(-n // VECTORS_PER_TASK)
    spectra = stored(fit.repartition(parts).mapInArrow(spectra_of(width), SPECTRA), "spectra")
    while parts > 1:
        parts = -(-parts // MERGED_AT_ONCE)
        spectra = stored(spectra.coalesce(parts).mapInArrow(merge_spectra, SPECTRA), "spectra")
    basis = np.linalg.qr(to_spectrum(spectra.first()).vectors)[0]
    variances, turned = np.linalg.eigh(covariance(fit, mean, basis, n))
    variances = np.where(variances > 8 * EPS * width * variances[-1], variances, 0)
    order = np.argsort(-variances, kind="stable")[:components]
    return basis @ turned[:, order], variances[order], variances[order] / (variances.sum() or 1)


def project(mean: np.ndarray, scaled: np.ndarray, varies: np.ndarray):
    """Read id, deviation and vector; give a row for each component."""
    count = len(varies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = ((padded(b[2], len(mean)) - mean) @ scaled).ravel()
            row = np.repeat(np.arange(b.num_rows), count)
            component = np.tile(np.arange(1, count + 1, dtype=np.int32), b.num_rows)
            whitened = pa.array(seen, mask=~np.tile(varies, b.num_rows))
            yield pa.RecordBatch.from_arrays([b[0].take(pa.array(row)), b[1].take(pa.array(row)), pa.array(component), whitened], [*b.schema.names[:2], "component", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = 4, id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The leading whitened components of each vector, fitted on all distinct vectors.

    `column` holds whole numbers; rows without a vector are left out, shorter vectors count as
    ending in zeros.  Returns one row for each input row and component (from 1, by falling
    variance): id, component, n (distinct vectors), deviation (exact squared distance from the
    mean, times n squared), whitened, explained (the component's share of the variance) and
    identity_error (greatest departure of the whitened vectors' covariance from the identity).
    Components without variance, as with a single distinct vector, are null and have the share 0.
    Repeated rows stay.  An empty table gives no rows.
    """
    x = F.col(column)
    rows = vectors.where(x.isNotNull())
    fit = stored(rows.select(x.alias("x")).distinct(), "distinct_vectors")
    n = fit.count()
    sums = {r["pos"]: r["total"] for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).collect()}
    sums = [sums[i] for i in range(len(sums))]
    square = lambda s, v: (F.coalesce(v, F.lit(0)) * F.lit(n).cast("long") - s).cast("decimal(19,0)")
    squares = F.transform(F.zip_with(F.array(*[F.lit(s).cast("long") for s in sums]), x, square), lambda v: (v * v).cast(EXACT))
    deviation = F.aggregate(squares, F.lit(0).cast(EXACT), lambda a, b: (a + b).cast(EXACT))
    schema = StructType([vectors.schema[id], StructField("deviation", EXACT), StructField("component", IntegerType()), StructField("whitened", DoubleType())])
    if sums:
        mean = np.array([s / n for s in sums])
        basis, variances, shares = leading_components(fit, mean, n, components)
        varies = variances > 0
        scaled = basis / np.sqrt(np.where(varies, variances, np.inf))
        error = float(np.abs(covariance(fit, mean, scaled, n) - np.diag(varies)).max())
        found = rows.select(id, deviation.alias("deviation"), x).mapInArrow(project(mean, scaled, varies), schema)
    else:
        shares, error = np.zeros(1), 0.0
        found = vectors.sparkSession.createDataFrame([], schema)
    explained = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("component"))
    return found.select(id, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
