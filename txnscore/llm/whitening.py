"""Whiten embeddings: principal components scaled to unit variance, from exact sums.

Entries are turned into whole numbers, so that sums do not depend on the order in
which tasks add them. Each task shifts its rows to start at zero, packs every binary
digit of every dimension into words of 64 rows, and counts the common ones of each
pair of digits: weighted by the digits' values, the counts add up to the exact
products of all pairs of dimensions. The driver gets one number per pair, centres
them as whole numbers, and only then leaves exact arithmetic for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.scratch import new_folder

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
BLOCK_ROWS = 1 << 15
# Larger entries would leave the exact sums too little room.
LARGEST = 2.0**38
# Components with a smaller part of the total variance are rounding errors.
NO_VARIANCE = 1e-12
EXACT = pa.decimal128(38, 0)


def usable(embedding: Column) -> Column:
    """Whether a vector is there and holds only finite numbers small enough to be made whole."""
    return F.coalesce(F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))), F.lit(False))


def whole_numbers(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length as a matrix of whole numbers, with their places in the batch."""
    sizes = embeddings.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        flat = embeddings.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype("float64")
        yield rows, np.floor(SCALE * flat).astype("int64").reshape(len(rows), size) + SHIFT


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of x of the products of each two columns; x is not negative.

    Returned as Python's whole numbers, which do not overflow.
    """
    n, width = x.shape
    digits = max(int(x.max(initial=0)).bit_length(), 1)
    planes = np.zeros((digits, width, -(-n // 64) * 8), "uint8")
    for d in range(digits):
        planes[d, :, : -(-n // 8)] = np.packbits(((x >> d) & 1).astype("uint8").T, axis=1)
    words = planes.view("uint64")
    products = np.zeros((width, width), object)
    for a in range(digits):
        for b in range(digits):
            common = np.array([np.bitwise_count(words[b] & plane).sum(axis=1, dtype="int64") for plane in words[a]])
            products += common.astype(object) << (a + b)
    return products


def scatter(vectors: DataFrame) -> DataFrame:
    """size, i, j, total: for each vector length, sums of products x_i * x_j; with i = -1, x_i counts as 1."""
    names = ["size", "i", "j", "total"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        waiting: dict[int, list[np.ndarray]] = {}

        def add(size: int) -> None:
            x = np.concatenate(waiting.pop(size))
            least = x.min(axis=0)
            ones = np.ones((len(x), 1), "int64")
            y = cross_products(np.hstack([ones, x - least]))
            # Undo the shift: the first row holds the number of rows and the sums of the columns.
            shift = np.array([0, *least.tolist()], object)
            y = y + np.outer(shift, y[0]) + np.outer(y[0], shift) + y[0, 0] * np.outer(shift, shift)
            totals[size] = totals.get(size, 0) + y

        for batch in batches:
            for _, x in whole_numbers(batch.column(0)):
                size = x.shape[1]
                waiting.setdefault(size, []).append(x)
                if sum(map(len, waiting[size])) >= BLOCK_ROWS:
                    add(size)
        for size in list(waiting):
            add(size)
        for size, sums in totals.items():
            i, j = np.triu_indices(size + 1)
            values = pa.array([Decimal(int(v)) for v in sums[i, j]], EXACT)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size)), pa.array(i - 1), pa.array(j - 1), values], names=names)

    return vectors.select("embedding").mapInArrow(add_up, "size long, i long, j long, total decimal(38,0)")


@dataclass
class Whitening:
    """Centre, directions and variances of the fitted vectors."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column per component, divided by its standard deviation
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all vectors of the most frequent length, or None without vectors.

    Collects one row per vector length and pair of dimensions, whatever the number of vectors.
    """
    sums = scatter(vectors).groupBy("size", "i", "j").agg(F.sum("total").alias("total"))
    found: dict[int, dict] = {}
    for row in sums.collect():
        found.setdefault(row["size"], {})[row["i"], row["j"]] = int(row["total"])
    if not found:
        return None
    size = max(found, key=lambda s: (found[s][-1, -1], s))
    total = found[size]
    n, s = total[-1, -1], [total[-1, j] for j in range(size)]
    centred = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            centred[i, j] = centred[j, i] = (n * total[i, j] - s[i] * s[j]) / n**2  # one rounding, of a quotient of whole numbers
    variances, directions = np.linalg.eigh(centred) if size else (np.zeros(0), centred)
    trace = float(np.trace(centred))
    kept = [k for k in range(size - 1, -1, -1) if variances[k] > NO_VARIANCE * trace][:components]
    return Whitening(n, s, directions[:, kept] / np.sqrt(variances[kept]), variances[kept] / trace)


def project(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, deviation and the array ``whitened`` of every vector of the fitted length."""
    names, size, n = ["vec_id", "deviation", "whitened"], len(fitted.sums), fitted.n
    centre = np.array([s / n for s in fitted.sums])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fitted.sums, object)
        for batch in batches:
            for rows, x in whole_numbers(batch.column("embedding")):
                if x.shape[1] != size:
                    continue
                furthest = max((abs(n * int(edge) - s) for edges in (x.min(axis=0), x.max(axis=0)) for edge, s in zip(edges, fitted.sums)), default=0)
                exact = "int64" if furthest**2 * size < 2**63 else object
                off = n * x.astype(exact) - sums.astype(exact)
                deviation = [Decimal(int(v)) if v < 10**38 else None for v in (off * off).sum(axis=1)]
                whitened = (x - centre) @ fitted.directions
                columns = [batch.column("vec_id").take(pa.array(rows)), pa.array(deviation, EXACT), pa.array(list(whitened), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(apply, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on the leading principal components, each scaled to unit variance.

    ``embeddings`` has vec_id and embedding; other columns are ignored. A vector that is
    null, or holds a null, a number that is not finite or one beyond 2^38, is left out.
    Where lengths differ, so is every vector that does not have the most frequent one (the
    longer of two). Repeated rows count as often as they occur. Directions without
    variance give no component, so equal vectors, like an empty table, give no rows.

    Returns one row per vector and component: vec_id, component (from 1, by falling
    variance), n (vectors fitted), deviation (exact sum of the squares of n * x - sum; null from 10^38 on),
    whitened, explained (the component's share of the variance) and identity_error, the
    largest difference between the covariance of the results, as measured, and the
    identity matrix.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding")
    fitted = fit_whitening(vectors, components)
    if fitted is None or not len(fitted.explained):
        schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    folder = new_folder(spark, "whitened")
    project(vectors, fitted).write.parquet(folder)
    rows = spark.read.parquet(folder)

    k = len(fitted.explained)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    measured = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(measured[f"c{i}_{j}"] - (i == j)) for i, j in pairs)
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
