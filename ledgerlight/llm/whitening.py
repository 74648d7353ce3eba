"""Whitened embeddings: centred, uncorrelated and of equal variance, from exact integer statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

SCALE = 256
SCATTER_ROWS = 4096
DIGIT = 42
MOST_DIGITS = 10**38


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sum of the products of every two columns of a long matrix, as Python integers.

    Columns are shifted to start at zero and cut into bit planes, packed across
    rows into words.  Two columns' product is the number of bits that their planes
    share, weighted by the planes' values; what the shift took is added back.
    """
    low = rows.min(axis=0)
    shifted = rows.astype(np.uint64) - low.astype(np.uint64)
    widths = np.array([max(1, int(x).bit_length()) for x in shifted.max(axis=0)])
    begins = np.cumsum(widths) - widths
    column = np.repeat(np.arange(len(widths)), widths)
    bit = np.arange(len(column)) - begins[column]
    planes = np.packbits(((shifted.T[column] >> bit[:, None].astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=1)
    words = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)
    shared = np.array([np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) for plane in words])

    small = 2 * int(widths.max()) + len(rows).bit_length() < 63
    weight = np.array([1 << int(x) for x in bit], np.int64 if small else object)
    products = np.add.reduceat(np.add.reduceat(shared * weight[:, None] * weight, begins, axis=0), begins, axis=1)
    sums = np.add.reduceat(shared.diagonal() * weight, begins).astype(object)
    low = low.astype(object)
    return products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted vectors, unit directions by falling variance, and these variances.

    ``rank`` directions have a variance above rounding error.
    """

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    rank: int
    identity_error: float

    @property
    def explained(self) -> list[float | None]:
        """Share of each direction in the whole variance; none if there is no variance."""
        total = float(self.variances.sum())
        return [float(x) / total if total else None for x in self.variances]


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with a complete vector, given as longs floor(256 * entry): vec_id and x.

    A null or empty vector, or one with a null or non-finite entry, leaves its row
    out, and so does another length than the commonest (the longer one in a tie),
    as vectors of several models can't be compared.
    """
    rows = embeddings.select("vec_id", F.col(vector).cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda e: e.isNotNull() & (F.abs(e) < float("inf"))))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("v") == (length["length"] if length else 0)).select(
        "vec_id", F.transform("v", lambda e: F.floor(e * SCALE)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(vectors: DataFrame) -> Whitening:
    """Directions of the distinct vectors ``x`` of all rows.

    Tasks add up cross-products; the driver sees their totals only, one number for
    each two dimensions.  A constant 1 beside each vector brings sums and count.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for begin in range(0, batch.num_rows, SCATTER_ROWS):
                rows = _matrix(batch.column(0).slice(begin, SCATTER_ROWS))
                products = cross_products(np.column_stack([rows, np.ones(len(rows), np.int64)]))
                total = products if total is None else total + products
        if total is not None:
            i, j = np.triu_indices(len(total))
            digits = [[int(v) >> shift & (1 << DIGIT) - 1 for v in total[i, j]] for shift in (0, DIGIT)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(x, pa.int64()) for x in digits),
                 pa.array([int(v) >> 2 * DIGIT for v in total[i, j]], pa.int64())], ["i", "j", "low", "middle", "high"])

    parts = vectors.select("x").distinct().mapInArrow(add, "i int, j int, low long, middle long, high long")
    totals = parts.groupBy("i", "j").agg(F.sum("low"), F.sum("middle"), F.sum("high")).collect()
    size = max((row["i"] for row in totals), default=0)
    products = np.zeros((size + 1, size + 1), object)
    for i, j, low, middle, high in totals:
        products[i, j] = products[j, i] = low + (middle << DIGIT) + (high << 2 * DIGIT)
    return solved(products)


def solved(products: np.ndarray) -> Whitening:
    """Centre cross-products as integers, then find their directions; the last row and column belong to the constant 1."""
    rows, sums = int(products[-1, -1]), products[-1, :-1]
    centred = rows * products[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / max(rows * rows, 1)).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = np.maximum(variances[::-1], 0.0), directions[:, ::-1]
    rank = int((variances > variances.max(initial=0.0) * len(sums) * np.finfo(float).eps).sum())
    axes = directions[:, :rank] / np.sqrt(variances[:rank])
    error = np.abs(axes.T @ covariance @ axes - np.eye(rank)).max(initial=0.0)
    return Whitening(rows, [int(x) for x in sums], directions, variances, rank, float(error))


def _deviations(rows: np.ndarray, model: Whitening) -> list[int]:
    """Exact squared distances of the vectors from the mean, times the squared number of fitted vectors."""
    largest = model.rows * int(np.abs(rows).max(initial=0)) + max(map(abs, model.sums), default=0)
    kind = np.int64 if rows.shape[1] * largest**2 < 1 << 63 else object
    return ((model.rows * rows.astype(kind) - np.array(model.sums, kind))**2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, model: Whitening, components: int | None = None) -> DataFrame:
    """Coordinates of every row's vector along the first ``components`` directions, each of variance 1.

    Returns vec_id, coordinates, and deviation: the squared distance from the mean
    times the squared number of fitted vectors, exact, or null beyond 38 digits.
    A direction without variance has null coordinates.
    """
    wanted = min(components or len(model.sums), len(model.sums))
    used = min(wanted, model.rank)
    axes = model.directions[:, :used] / np.sqrt(model.variances[:used])
    mean = np.array([x / max(model.rows, 1) for x in model.sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            places = np.full((len(rows), wanted), np.nan)
            places[:, :used] = (rows - mean) @ axes
            flat = pa.array(places.ravel(), pa.float64(), from_pandas=True)
            exact = [Decimal(x) if x < MOST_DIGITS else None for x in _deviations(rows, model)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * wanted, pa.int32()), flat),
                 pa.array(exact, pa.decimal128(38, 0))], ["vec_id", "coordinates", "deviation"])

    schema = T.StructType([vectors.schema["vec_id"], T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.DecimalType(38, 0))])
    return vectors.select("vec_id", "x").mapInArrow(project, schema)
