"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred vectors are a tall matrix X whose rows lie all over the cluster. Every pass sums
their Gram matrix, which is only as large as a vector is long, and factorises it on the
driver; the next pass runs over the rows made orthogonal by the factors so far. A small shift
keeps the first factorisations possible when X is close to singular, and the later ones undo
its effect. The factors multiply to an R with X = QR, and the singular value decomposition of
that small R gives the principal components without ever forming the covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.frames import packed
from tillwave.sources.tables import read_table

COMPONENTS = 8
# Entries become whole numbers, floor(STEPS * c) + ORIGIN, so that sums over them are exact.
STEPS, ORIGIN = 1024, 100_000
# Vectors with a larger entry are left out like those with an infinite one.
MAX_ENTRY = 2.0 ** 20
# Shift of each pass, as a share of the Gram matrix's trace.
SHIFTS = (1e-12, 1e-15, 1e-15)
# Components with a smaller share of the first one's variance are rounding errors.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``rows`` vectors with ``sums`` per dimension, ``components`` as
    columns with their ``variances``, and how far the whitened covariance is from unity."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.rows

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the only column of ``vectors``, an array of numbers; None if nothing is usable.

    Null vectors and those with null, non-finite or over-large entries are left out, as are
    vectors whose length is not the most frequent one (the larger of two). Components
    without variance are left out too, so equal vectors have none.
    """
    size, rows, sums = _sums(vectors)
    if not rows:
        return None
    found = Whitening(rows, sums, np.eye(size), np.ones(size), 0.0)
    factors: list[np.ndarray] = []
    for shift in SHIFTS:
        gram = _gram(vectors, size, lambda x, done=tuple(factors): _orthogonalised(found.centred(x), done))
        if not gram.trace():
            break
        factors.append(np.linalg.cholesky(gram + shift * gram.trace() * np.eye(size)).T)
    r = np.linalg.multi_dot([np.eye(size), *reversed(factors), np.eye(size)]) if factors else np.zeros((size, size))
    _, singular, axes = np.linalg.svd(r)
    variances = singular ** 2 / rows
    kept = min(components, int((variances > MIN_VARIANCE * variances[0]).sum()))
    found = Whitening(rows, sums, axes[:kept].T, variances[:kept], float(variances.sum()))
    covariance = _gram(vectors, size, found.whitened, kept) / rows
    return Whitening(rows, sums, found.components, found.variances, found.total_variance,
                     float(np.abs(covariance - np.eye(kept)).max(initial=0.0)))


def whiten(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Every usable row as ``row``, with ``deviation`` and ``whitened`` (one entry per component).

    ``deviation`` is the exact sum over dimensions of (n x - S)², n being the fitted rows and
    S their sum; null if it doesn't fit a long.
    """
    packed_rows = rows.select(packed(rows), F.col(f"`{column}`").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _usable(batch.column(1), len(model.sums)):
                new = model.whitened(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places)), pa.array(_deviations(x, model), pa.int64()),
                     pa.array(list(new), pa.list_(pa.float64()))], names=["row", "deviation", "whitened"])

    row = packed_rows.schema["row"].dataType.simpleString()
    return packed_rows.mapInArrow(run, f"row {row}, deviation long, whitened array<double>")


def _usable(vectors: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and whole-number entries of the usable vectors, length by length."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
        places = np.flatnonzero(lengths == length)
        entries = vectors.take(pa.array(places)).flatten().cast(pa.float64())
        entries = entries.to_numpy(zero_copy_only=False).reshape(len(places), length)
        fine = (np.abs(entries) < MAX_ENTRY).all(axis=1)
        if fine.any():
            yield places[fine], np.floor(STEPS * entries[fine]).astype(np.int64) + ORIGIN


def _sums(vectors: DataFrame) -> tuple[int, int, np.ndarray]:
    """The most frequent length, and the number and sums of the vectors that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _usable(batch.column(0)):
                length = x.shape[1]
                yield pa.record_batch({"length": pa.array([length] * length, pa.int32()),
                                       "place": pa.array(np.arange(length, dtype=np.int32)),
                                       "rows": pa.array([len(x)] * length, pa.int64()), "total": x.sum(axis=0)})

    totals = (vectors.mapInArrow(run, "length int, place int, rows long, total long")
              .groupBy("length", "place").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")))
    most = totals.agg(F.max(F.struct("rows", "length")).alias("most"))
    found = (totals.join(F.broadcast(most), F.struct("rows", "length") == F.col("most"))
             .orderBy("place").collect())
    return (len(found), found[0]["rows"], np.array([r["total"] for r in found])) if found else (0, 0, np.zeros(0))


def _gram(vectors: DataFrame, size: int, transform: Callable[[np.ndarray], np.ndarray],
          width: int | None = None) -> np.ndarray:
    """Sum over all usable vectors of the outer products of their transformed rows."""
    width = size if width is None else width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            for _, x in _usable(batch.column(0), size):
                y = transform(x)
                gram += y.T @ y
        yield pa.record_batch({"place": np.arange(width * width, dtype=np.int64), "total": gram.ravel()})

    sums = vectors.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    gram = np.zeros(width * width)
    for r in sums.collect():
        gram[r["place"]] = r["total"]
    return gram.reshape(width, width)


def _orthogonalised(x: np.ndarray, factors: tuple[np.ndarray, ...]) -> np.ndarray:
    """Rows of X R⁻¹ for each upper triangular factor R in turn, by forward substitution."""
    for r in factors:
        for j in range(len(r)):
            x[:, j] = (x[:, j] - x[:, :j] @ r[:j, j]) / r[j, j]
    return x


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    exact = model.rows * (int(np.abs(x).max()) + 1) < 2 ** 62
    gaps = (x if exact else x.astype(object)) * model.rows - model.sums
    if exact and len(model.sums) * int(np.abs(gaps).max()) ** 2 < 2 ** 63:
        return (gaps ** 2).sum(axis=1).tolist()
    return [d if d < 2 ** 63 else None for d in (gaps.astype(object) ** 2).sum(axis=1)]


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's leading components: ``vec_id``, ``component``, ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit(rows.select("embedding"))
    if model is None or not len(model.variances):
        model = Whitening(1, np.zeros(1), np.zeros((1, 0)), np.zeros(0), 0.0)
    shares = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances])
    return (whiten(rows, "embedding", model)
            .select(F.col("row.vec_id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("i")).cast("double").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
