"""Whitened embeddings: uncorrelated components of unit variance.

Copies of a vector are common in embeddings of web text, so equal vectors are grouped first
and everything after works on distinct ones. A distinct vector weighs as much as it has
copies, or one where copies should not count. Tasks multiply their centred vectors into
partial covariances, which are summed; only these square tables, whose size depends on the
number of dimensions alone, reach the driver. Whitened vectors are joined back to the rows.

Vectors are whole numbers (``quantised`` makes them), so sums over any number of rows are
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lambdacart.llm.tables import packed, stored

# A vector with more than this share of all rows is joined by broadcast; there are at most 1 / FREQUENT of them.
FREQUENT = 1e-4


def quantised(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """The vector in steps of 1 / ``scale``; null if it is null or an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    good = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(good, F.transform(entries, lambda c: F.floor(c * scale).cast("long") + shift))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, kind: str, parts) -> np.ndarray:
    """The sum over all tasks of ``parts(x, weight)``, an array of fixed size, for ``vectors``
    (x, weight)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = parts(_matrix(batch.column("x")), batch.column("weight").to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])
    cells = vectors.select("x", "weight").mapInArrow(run, f"cell long, value {kind}")
    return np.array([r["value"] for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()])


def weighted_covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The weights' sum, the weighted sum of each dimension and the covariance (divisor: the
    weights' sum) of ``vectors`` (x array, weight long), which are centred before they are multiplied."""
    whole = vectors.schema["x"].dataType.elementType.typeName() == "long"
    n = int(vectors.agg(F.sum("weight")).first()[0])
    sums = _summed(vectors, "long" if whole else "double", lambda x, w: w @ x)
    mean = sums / n

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * w[:, None]).T @ centred
    return n, sums, _summed(vectors, "double", products).reshape(len(mean), len(mean)) / n


def _components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns, their largest entry positive;
    directions without variance are left out."""
    values, vectors = np.linalg.eigh(covariance)
    keep = np.argsort(-values, kind="stable")[:most]
    keep = keep[values[keep] > values.max(initial=0) * len(values) * np.finfo(float).eps]
    vectors = vectors[:, keep]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(keep))])
    return values[keep], vectors * signs


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distances from the mean times n^2, exactly; None where they exceed 64 bits."""
    away = x * n - sums
    if np.square(away.astype(float)).sum(axis=1).max(initial=0) < 2.0 ** 62:
        return np.square(away).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in away.tolist()]
    return [v if v < 2 ** 63 else None for v in exact]


def whiten(rows: DataFrame, vector: Column, components: int = 8, count_copies: bool = True) -> DataFrame:
    """The rows of ``rows`` that have a vector, with all their columns in ``row``, and ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vector`` gives an array of longs or null. ``whitened`` holds the row's value for up to
    ``components`` components of greatest variance, ``explained`` the share of all variance
    that each has; components without variance are left out. ``identity_error`` is how far the
    covariance of the whitened vectors is from the identity at most. ``n`` counts the vectors
    that the mean and covariance were taken over, and ``deviation`` is the squared distance
    from their mean times n^2 (null if it exceeds a long). With ``count_copies`` equal vectors
    count as often as they occur, else once. Rows whose vector has another length than the
    most common one (the longest of equals), or is empty, are dropped like those without.
    """
    table = stored(packed(rows, x=vector).where("size(x) > 0"), "vectors")
    usual = table.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("rows")).agg(
        F.max(F.struct("rows", "size"))).first()[0]
    keyed = table.where(F.size("x") == (usual["size"] if usual else 0)).withColumn(
        "key", F.md5(F.array_join(F.col("x").cast("array<string>"), ",")))
    distinct = stored(keyed.groupBy("key").agg(F.first("x").alias("x"), F.count(F.lit(1)).alias("copies")).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "distinct-vectors")
    if usual:
        n, sums, covariance = weighted_covariance(distinct)
    else:
        n, sums, covariance = 0, np.zeros(1, np.int64), np.zeros((1, 1))
    values, vectors = _components(covariance, components)
    scaled = vectors / np.sqrt(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            found = (x - sums / max(n, 1)) @ scaled
            ends = np.arange(len(x) + 1) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("copies"), batch.column("weight"), pa.array(_deviations(x, n, sums), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))],
                ["key", "copies", "weight", "deviation", "x"])
    white = stored(distinct.mapInArrow(run, "key string, copies long, weight long, deviation long, x array<double>"), "whitened")
    error = float(np.abs(weighted_covariance(white)[2] - np.eye(len(values))).max(initial=0)) if len(values) else 0.0

    # Rows of frequent vectors would all meet in one task, so those vectors go to the rows instead.
    often = F.col("copies") > FREQUENT * (usual["rows"] if usual else 0)
    found = white.select("key", "copies", "deviation", F.col("x").alias("whitened"))
    frequent = keyed.select("row", "key").join(F.broadcast(found.where(often)), "key", "left")
    done = frequent.where("copies is not null")
    rest = frequent.where("copies is null").select("row", "key").join(found.where(~often), "key")
    return done.unionByName(rest).select(
        "row", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*(F.lit(float(v)) for v in values / max(np.trace(covariance), 1e-300))).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))
