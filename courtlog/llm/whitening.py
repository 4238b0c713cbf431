"""Whitening of embeddings: uncorrelated components of equal variance.

Sums and products of the vectors are added up on Spark as whole numbers, so
they are exact, and a repeated run gives the same components whatever order
its tasks end in. Only one number per pair of dimensions reaches the driver,
which finds the components there (``polar_split``); they go back to the tasks
as a broadcast matrix of the same size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from courtlog.llm.polar_split import eigen_by_polar

LIMIT = 1 << 48
STEP_ROWS = 4096
LEAST_SHARE = 1e-10
WHOLE = pa.decimal128(38, 0)


def fixed_point(vector: Column, scale: int = 64, offset: int = 0) -> Column:
    """A vector of floats as whole steps of 1 / ``scale``, rounded down, plus ``offset``.

    NULL for a vector that is NULL or empty or has an entry that is NULL, not
    finite or beyond 2^48 steps.
    """
    steps = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(steps, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LIMIT - abs(offset)), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(steps, lambda c: F.floor(c) + F.lit(offset).cast("long")))


def _matrices(column: pa.Array, size: int | None = None) -> Iterator[np.ndarray]:
    """The rows of a column of equally long vectors, some thousand at a time."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(len(column), size or -1)
    for at in range(0, len(matrix), STEP_ROWS):
        yield matrix[at:at + STEP_ROWS]


def _entry_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length of vectors: their number (at dimension -1) and the sum of every dimension."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        column = batch.column(0)
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(lengths).tolist():
            for part in _matrices(column.filter(pa.array(lengths == size)), size):
                sums = np.append(part.sum(axis=0), len(part)).astype(object)
                totals[size] = totals.get(size, 0) + sums
    for size, sums in totals.items():
        yield pa.RecordBatch.from_arrays([
            pa.array([size] * len(sums), pa.int32()), pa.array([*range(size), -1], pa.int32()), pa.array(sums.tolist(), WHOLE),
        ], names=["size", "dim", "total"])


def _products(matrix: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of columns of whole numbers, exact."""
    largest = int(np.abs(matrix).max(initial=0))
    if len(matrix) * largest**2 < 1 << 53:
        real = matrix.astype(float)
        return (real.T @ real).astype(np.int64).astype(object)
    return matrix.astype(object).T @ matrix.astype(object)


def _pair_sums(values: Callable[[pa.Array], Iterator[np.ndarray]], products: Callable[[np.ndarray], np.ndarray], kind: pa.DataType):
    """Per pair of columns of ``values``: the sum of their products over a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in values(batch.column(0)):
                total = products(part) if total is None else total + products(part)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), kind)], names=["i", "j", "total"])
    return run


def _symmetric(rows: list, size: int, kind: type) -> np.ndarray:
    matrix = np.zeros((size, size), kind)
    for row in rows:
        matrix[row["i"], row["j"]] = matrix[row["j"], row["i"]] = int(row["total"]) if kind is object else row["total"]
    return matrix


class _Centre:
    """Exact differences from the mean of n vectors: the nearest whole number first, then the rest."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n = n
        self.near = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
        self.rest = np.array([s - n * c for s, c in zip(sums, self.near.tolist(), strict=True)], object)

    def times_n(self, matrix: np.ndarray) -> np.ndarray:
        """n times the differences, as whole numbers whose squares can be summed."""
        centred = matrix - self.near
        largest = (int(np.abs(centred).max(initial=0)) + 1) * self.n
        kind = np.int64 if largest**2 * matrix.shape[1] < 1 << 63 else object
        return self.n * centred.astype(kind) - self.rest.astype(kind)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = 32) -> DataFrame:
    """Project vectors on the main components of their covariance, scaled to variance 1.

    ``vector`` is an array of whole numbers (see ``fixed_point``). Returns per
    row and component, numbered from 1 by falling variance: ``key``,
    ``component``, ``n`` (vectors used), ``deviation`` (squared distance of the
    vector from the mean, times n squared; exact), ``whitened``, ``explained``
    (the component's share of the whole variance) and ``identity_error``: how
    far the covariance of all whitened values is from the identity at most.

    Left out: rows whose vector is NULL, empty or has a NULL entry, vectors of
    another length than most (the longer, if two lengths are as common), and
    components along which the vectors do not vary. Fewer components than asked
    for are given if there are no more. An empty table, or one in which all
    vectors are equal, gives no rows. Repeated rows count and are returned as
    often as they occur; other columns are ignored.
    """
    spark = rows.sparkSession
    usable = F.forall("v", lambda c: c.isNotNull()) & (F.size("v") > 0)
    vectors = rows.select(F.col(f"`{key}`").alias("k"), F.col(f"`{vector}`").cast("array<bigint>").alias("v")).where(usable)
    result = StructType().add(key, vectors.schema["k"].dataType)
    shape = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    result = StructType(result.fields + StructType.fromDDL(shape).fields)

    sums: dict[int, dict[int, int]] = {}
    for row in vectors.select("v").mapInArrow(_entry_sums, "size int, dim int, total decimal(38,0)") \
            .groupBy("size", "dim").agg(F.sum("total").alias("total")).collect():  # a row per dimension
        sums.setdefault(row["size"], {})[row["dim"]] = int(row["total"])
    if not sums:
        return spark.createDataFrame([], result)
    size = max(sums, key=lambda s: (sums[s][-1], s))
    n = sums[size][-1]
    centre = _Centre(n, [sums[size][d] for d in range(size)])
    vectors = vectors.where(F.size("v") == size)

    def pair_sums(values, products, kind: pa.DataType, name: str) -> list:
        found = vectors.select("v").mapInArrow(_pair_sums(values, products, kind), f"i int, j int, total {name}")
        return found.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()  # a row per pair of dimensions

    def centred(column: pa.Array) -> Iterator[np.ndarray]:
        return (part - centre.near for part in _matrices(column))

    products = _symmetric(pair_sums(centred, _products, WHOLE, "decimal(38,0)"), size, object)
    covariance = ((n * products - np.outer(centre.rest, centre.rest)) / (n * n)).astype(float)
    variances, directions = eigen_by_polar(covariance)
    count = min(components, int((variances > LEAST_SHARE * max(variances[0], 0)).sum()))
    if not count:
        return spark.createDataFrame([], result)
    weights = spark.sparkContext.broadcast(directions[:, :count] / np.sqrt(variances[:count]))

    def whitened(column: pa.Array) -> Iterator[np.ndarray]:
        return (centre.times_n(part).astype(float) / n @ weights.value for part in _matrices(column))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            squares = np.concatenate([(centre.times_n(part) ** 2).sum(axis=1).astype(object) for part in _matrices(batch.column(1))])
            values = np.concatenate(list(whitened(batch.column(1))))
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(squares.tolist(), WHOLE), pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
            ], names=["k", "deviation", "values"])

    # The values are centred already, so their products give the covariance.
    spread = _symmetric(pair_sums(whitened, lambda part: part.T @ part, pa.float64(), "double"), count, float) / n
    error = float(np.abs(spread - np.eye(count)).max())
    shares = F.array(*[F.lit(float(v)) for v in variances[:count] / np.trace(covariance)])
    kinds = StructType([vectors.schema["k"]]).add("deviation", DecimalType(38, 0)).add("values", ArrayType(DoubleType()))
    return vectors.mapInArrow(project, kinds).select("k", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        F.col("k").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
