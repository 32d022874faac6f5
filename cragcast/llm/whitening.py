"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Tasks grow an eigendecomposition vector by vector, their spectra are merged in rounds,
and one more pass over the vectors refines the directions found (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragcast.llm.common import save
from cragcast.llm.spectrum import Spectrum

SPECTRUM = "part long, count long, mean array<double>, values array<double>, vectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """A fit over ``count`` vectors: their sums, the variance of all directions, and the components kept."""
    count: int
    total: list
    variance: float
    values: np.ndarray
    directions: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Distances from the mean; sums of whole numbers lose nothing to rounding."""
        near = [round(total / self.count) for total in self.total]
        rest = [(total - self.count * base) / self.count for total, base in zip(self.total, near)]
        return (rows - np.array(near, rows.dtype)) - np.array(rest)


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has no null, NaN or infinite entry, and the length that most vectors have."""
    whole = vectors.where(F.size(column) > 0).where(
        ~F.exists(column, lambda c: c.isNull() | ~(F.abs(c.cast("double")) < float("inf"))))
    length = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (length["length"] if length else 0))


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _as_batch(part: int, found: Spectrum) -> pa.RecordBatch:
    doubles = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array([part]), pa.array([found.count]), *(pa.array([x.ravel()], doubles)
                                                      for x in (found.mean, found.values, found.vectors))],
        ["part", "count", "mean", "values", "vectors"])


def _spectrum(vectors: DataFrame, size: int, tasks: int, merged_at_once: int = 8) -> Spectrum:
    """Spectrum of a table whose only column holds vectors of ``size`` entries, grown in ``tasks`` parts."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found = Spectrum(size)
        for batch in batches:
            for row in _rows(batch, size).astype(float):
                found.add(row)
        yield _as_batch(TaskContext.get().partitionId(), found)

    def merge(parts: pa.Table) -> pa.Table:
        found = Spectrum(size)
        for row in parts.sort_by("part").to_pylist():
            other = Spectrum(size)
            other.count, other.mean, other.values = row["count"], np.array(row["mean"]), np.array(row["values"])
            other.vectors = np.array(row["vectors"]).reshape(size, -1)
            found.merge(other)
        return pa.Table.from_batches([_as_batch(parts["part"][0].as_py() // merged_at_once, found)])

    spectra = save(vectors.repartition(tasks).mapInArrow(grow, SPECTRUM))
    while True:
        spectra = save(spectra.groupBy(F.expr(f"part div {merged_at_once}")).applyInArrow(merge, SPECTRUM))
        tasks = -(-tasks // merged_at_once)
        if tasks <= 1:
            row, found = spectra.first(), Spectrum(size)
            found.count, found.mean, found.values = row["count"], np.array(row["mean"]), np.array(row["values"])
            found.vectors = np.array(row["vectors"]).reshape(size, -1)
            return found


def _second_moments(vectors: DataFrame, size: int, project) -> np.ndarray:
    """Sum of ``outer(y, y)`` over the rows ``y`` of ``project(vectors)``, summed up by Spark."""
    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(y.T @ y for y in (project(_rows(batch, size)) for batch in batches if batch.num_rows))
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel()], pa.list_(pa.float64()))], ["sums"])

    sums = vectors.mapInArrow(outer, "sums array<double>").select(F.posexplode("sums").alias("at", "part"))
    cells = sums.groupBy("at").agg(F.sum("part").alias("sum")).orderBy("at").collect()
    side = int(np.sqrt(len(cells)))
    return np.array([cell["sum"] for cell in cells]).reshape(side, side)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8,
                  rows_per_task: int = 4096) -> Whitening:
    """Find the strongest components of usable vectors (see ``usable_vectors``).

    Directions without variance are left out, so equal vectors, or a single one,
    have no component.  A repeated row counts each time.
    """
    vectors = vectors.select(column)
    sums = vectors.select(F.posexplode(column).alias("at", "entry")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum("entry").alias("total")).orderBy("at").collect()
    if not sums:
        return Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    size, count = len(sums), sums[0]["n"]
    basis = np.linalg.qr(_spectrum(vectors, size, -(-count // rows_per_task)).vectors)[0]
    plain = Whitening(count, [row["total"] for row in sums], 0.0, np.zeros(0), basis)
    if not basis.size:
        return plain
    inner = _second_moments(vectors, size, lambda rows: plain.centred(rows) @ basis) / count
    values, turn = np.linalg.eigh(inner)
    values, turn = values[::-1], turn[:, ::-1]
    kept = np.flatnonzero(values > values.sum() * 1e-14)[:components]
    return Whitening(count, plain.total, float(values.sum()), values[kept], basis @ turn[:, kept])


def whitened(column: str, fit: Whitening) -> Column:
    """The components of a vector column, each with mean zero and variance one."""
    scaled = fit.directions / np.sqrt(fit.values)

    @F.pandas_udf("array<double>")
    def project(rows):
        import pandas as pd

        return pd.Series(list(fit.centred(np.stack(rows.to_list())) @ scaled) if len(rows) else [], dtype=object)

    return project(column)


def identity_error(vectors: DataFrame, column: str, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    if not len(fit.values):
        return 0.0
    scaled = fit.directions / np.sqrt(fit.values)
    found = _second_moments(vectors.select(column), len(fit.total), lambda rows: fit.centred(rows) @ scaled)
    return float(np.abs(found / fit.count - np.eye(len(fit.values))).max())


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector and component, for vectors of whole numbers in ``embedding``.

    ``deviation`` is the squared distance from the mean times the squared number of
    vectors, exactly; null beyond 64 bits.  ``explained`` is the component's share of
    all variance, and ``identity_error`` tells how well the whole table is whitened.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding"))
    fit = fit_whitening(usable, components=components)
    if not len(fit.values):
        usable = usable.where("false")
    total = F.array(*(F.lit(t).cast("decimal(38,0)") for t in fit.total)).cast("array<decimal(38,0)>")
    away = F.zip_with("embedding", total, lambda x, s: (x.cast("decimal(19,0)") * F.lit(fit.count) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    explained = F.array(*(F.lit(float(value / fit.variance)) for value in fit.values))
    return (usable.select("vec_id", deviation.try_cast("long").alias("deviation"),
                          F.posexplode(whitened("embedding", fit)).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained.cast("array<double>"), F.col("at")).alias("explained"),
                    F.lit(identity_error(usable, "embedding", fit)).alias("identity_error")))
