"""Whiten embedding vectors: uncorrelated components of unit variance.

Vectors lie on an integer grid, so equal ones are equal exactly.  Each distinct vector is
kept once with its number of copies, which serves as its weight in the covariance, and is
whitened once; the results are then joined back to the rows.

Tasks add up centred matrix products of whole Arrow batches.  What reaches the driver is
one sum per dimension and the covariance matrix, so its size depends on the number of
dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import write_table

# A vector with more than this share of all rows counts as common; there are at most 1,000 such vectors.
COMMON_SHARE = 0.001
_EXACT = 1 << 62


def grid_vector(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """Entries as whole numbers, ``floor(scale * entry) + offset``.

    Null for a vector that is null or empty or has an entry that is null, not finite or too
    large for a 64-bit integer.
    """
    limit = float(2**62 // scale)
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < limit, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0),
                  F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact: 64-bit integers where they suffice, else Python's."""
    if max(abs(int(x.min())), abs(int(x.max())), max(abs(s) for s in sums) // n + 1) * n < _EXACT // 2:
        return x * n - np.array(sums, dtype=np.int64)
    return x.astype(object) * n - np.array(sums, dtype=object)


def _square_sums(deviations: np.ndarray) -> pa.Array:
    """Sum of squares of each row; null where it doesn't fit a 64-bit integer."""
    largest = max(abs(int(deviations.min())), abs(int(deviations.max())))
    if largest * largest * deviations.shape[1] < 2 * _EXACT:
        deviations = deviations.astype(np.int64)
        return pa.array((deviations * deviations).sum(axis=1))
    totals = (deviations.astype(object) ** 2).sum(axis=1)
    return pa.array([int(t) if t < 2 * _EXACT else None for t in totals], pa.int64())


def _sums(vectors: DataFrame) -> list[int]:
    """Exact weighted sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x, weight = _matrix(batch.column("x")), batch.column("weight").to_numpy()
                if max(abs(int(x.min())), abs(int(x.max()))) * int(weight.sum()) >= _EXACT:
                    x, weight = x.astype(object), weight.astype(object)
                part = [int(s) for s in (x * weight[:, None]).sum(axis=0)]
                total = part if total is None else [a + b for a, b in zip(total, part)]
        if total is not None:
            # Decimal text, since a sum may exceed 64 bits.
            yield pa.record_batch({"dim": pa.array(range(len(total)), pa.int32()), "total": pa.array(map(str, total))})

    parts = vectors.select("x", "weight").mapInArrow(add, "dim int, total string")
    rows = parts.groupBy("dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("dim").collect()
    return [int(row["total"]) for row in rows]


def _covariance(vectors: DataFrame, n: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Weighted covariance with divisor ``n`` of the rows that ``centred`` makes of a batch."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                z = centred(batch)
                total = total + (z * batch.column("weight").to_numpy()[:, None]).T @ z
        if not isinstance(total, int):
            yield _rows(range(len(total)), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for dim, values in zip(batch.column("dim").to_pylist(), _matrix(batch.column("products")) if len(batch) else ()):
                totals[dim] = totals[dim] + values if dim in totals else values
        if totals:
            yield _rows(totals, np.stack(list(totals.values())))

    def _rows(dims, values: np.ndarray) -> pa.RecordBatch:
        bounds = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
        return pa.record_batch({"dim": pa.array(dims, pa.int32()),
                                "products": pa.ListArray.from_arrays(bounds, pa.array(values.reshape(-1)))})

    schema = "dim int, products array<double>"
    rows = vectors.mapInArrow(multiply, schema).repartition("dim").mapInArrow(add, schema).collect()
    return np.array([row["products"] for row in sorted(rows, key=lambda row: row["dim"])]) / n


def whiten_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "x", *, components: int = 8, weigh_copies: bool = True
) -> DataFrame:
    """Leading whitened components of every row's vector, one row each.

    ``vector_col`` holds arrays of 64-bit integers, as ``grid_vector`` gives.  The covariance
    is taken over all rows, or with ``weigh_copies`` off over the distinct vectors, with n
    (their number) as divisor.  Components are its unit eigenvectors by falling eigenvalue.

    Returns ``id_col``, component (from 1), n, deviation (squared distance of n times the
    vector from the vectors' sum, exact, null beyond 64 bits), whitened, explained
    (the component's share of all variance) and identity_error: the largest difference
    between the covariance of the whitened vectors, measured on them, and the identity.

    Rows with a null vector are left out, and so are vectors whose length is not the commonest
    (of equally common ones, the greatest).  Repeated and null ids give a result per row.  A component
    without variance has null in ``whitened`` and doesn't count for ``identity_error``; there
    are never more components than dimensions.  Other columns are ignored.
    """
    own = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).filter("x is not null")
    key = [F.xxhash64("x").alias("k1"), F.xxhash64(F.lit(1), "x").alias("k2")]
    distinct = write_table(own.groupBy("x").agg(F.count("*").alias("copies")).select(*key, "x", "copies"), "distinct-vectors")
    fitted = distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    size = (fitted.groupBy(F.size("x").alias("dims")).agg(F.sum("copies").alias("n_rows"), F.sum("weight").alias("n"))
            .orderBy(F.desc("n_rows"), F.desc("dims")).first())
    if size is None or size["dims"] == 0:
        types = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
                 "identity_error": "double"}
        return own.filter("false").select(F.col("id").alias(id_col), *[F.lit(None).cast(t).alias(c) for c, t in types.items()])
    n = size["n"]
    fitted = fitted.filter(F.size("x") == size["dims"])

    sums = _sums(fitted)
    covariance = _covariance(fitted, n, lambda batch: (_deviations(_matrix(batch.column("x")), n, sums) / n).astype(float))
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varies = values > trace * len(covariance) * np.finfo(float).eps
    axes = vectors[:, varies] / np.sqrt(values[varies])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                deviations = _deviations(_matrix(batch.column("x")), n, sums)
                found = (deviations / n).astype(float) @ axes
                bounds = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
                yield pa.record_batch({
                    **{c: batch.column(c) for c in ("k1", "k2", "copies", "weight")}, "deviation": _square_sums(deviations),
                    "whitened": pa.ListArray.from_arrays(bounds, pa.array(found.reshape(-1)))})

    whitened = write_table(fitted.mapInArrow(
        whiten, "k1 long, k2 long, copies long, weight long, deviation long, whitened array<double>"), "whitened-vectors")
    error = None
    if varies.any():
        means = np.array(whitened.agg(*[F.sum(F.col("whitened")[i] * F.col("weight")) / n
                                        for i in range(int(varies.sum()))]).first())
        check = _covariance(whitened, n, lambda batch: _matrix(batch.column("whitened")) - means)
        error = float(np.abs(check - np.eye(len(check))).max())

    # The few common vectors are sent to the rows; a join by key would put each one's rows in one task.
    ids = own.select("id", *key)
    common = F.col("copies") > size["n_rows"] * COMMON_SHARE
    few = F.broadcast(whitened.filter(common))
    found = ids.join(few, ["k1", "k2"]).unionByName(
        ids.join(few, ["k1", "k2"], "left_anti").join(whitened.filter(~common), ["k1", "k2"]))
    place = F.col("component") - 1
    explained = F.array(*[F.lit(float(v) / trace if trace else None).cast("double") for v in values])
    return (found.select("id", "deviation", "whitened", F.explode(F.sequence(F.lit(1), F.lit(len(values)))).alias("component"))
            .select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("whitened", place).alias("whitened"), F.get(explained, place).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
