"""Whitening vectors of integers, with a covariance matrix and eigenvalues that are exact.

Sums over all vectors are whole numbers, and so is the scatter matrix: the covariance times the square of
their number. Its characteristic polynomial is computed modulo many primes, from a Hessenberg form, and put
together by the Chinese remainder theorem. All its roots are real, so the signs of its coefficients, once
shifted to a place, count the roots beyond that place; halving intervals isolates each root as sharply as
wanted. Inverse iteration then finds the vector that the matrix less its root sends to null.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from math import comb, isqrt, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.vectors import usable

#: Bits to which a root is isolated, relative to itself, and bits that inverse iteration works with.
ROOT_BITS, WORK_BITS = 90, 320
_DIGIT = 1 << 40


class Components(NamedTuple):
    """What whitening needs: the number of vectors and their sums, and unit vectors with their variances, by falling variance."""

    count: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sum of the outer products of rows of integers with themselves, as Python's unbounded integers."""
    total = np.zeros((rows.shape[1],) * 2, object)
    top = max(int(rows.max()), -int(rows.min()), 1)
    # Doubles add whole numbers exactly up to 2 ** 53.
    step = (1 << 53) // top**2
    if not step:
        return rows.astype(object).T @ rows.astype(object)
    for at in range(0, len(rows), step):
        part = rows[at : at + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def sum_products(vectors: DataFrame, size: int) -> np.ndarray:
    """Sums over all vectors of the products of each two of their entries, with a 1 put before the first entry."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2, object)
        for batch in batches:
            if batch.num_rows:
                total += exact_products(np.insert(_matrix(batch.column(0)), 0, 1, axis=1))
        places, digits, values = [], [], []
        for place, value in enumerate(total.ravel().tolist()):
            digit = 0
            while value:
                # The last digit carries the sign.
                value, low = divmod(value, _DIGIT) if abs(value) >= _DIGIT else (0, value)
                places.append(place)
                digits.append(digit)
                values.append(low)
                digit += 1
        yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int32()), "digit": pa.array(digits, pa.int32()), "value": pa.array(values, pa.int64())})

    total = np.zeros((size + 1) ** 2, object)
    digits = vectors.mapInArrow(add_up, "place int, digit int, value long").groupBy("place", "digit").agg(F.sum("value"))
    for place, digit, value in digits.collect():
        total[place] += value * _DIGIT**digit
    return total.reshape(size + 1, size + 1)


def _primes(above: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product is greater."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for n in range(2, 1 << 8):
        if sieve[n]:
            sieve[n * n :: n] = False
    small, found, product, n = np.flatnonzero(sieve), [], 1, (1 << 31) - 1
    while product <= above:
        if (n % small).all():
            found.append(n)
            product *= n
        n -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The coefficients of the characteristic polynomial modulo a prime, the constant one first."""
    size = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for k in range(1, size - 1):
        there = np.flatnonzero(h[k:, k - 1])
        if not len(there):
            continue
        pivot = k + int(there[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % prime).sum(axis=1)) % prime
    # The polynomial of each leading block follows from those of the smaller ones.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(1, size + 1):
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        blocks[k] = (np.roll(blocks[k - 1], 1) - (weights[:, None] * blocks[:k] % prime).sum(axis=0)) % prime
    return blocks[size]


def characteristic(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The coefficients of the characteristic polynomial of a scatter matrix, the constant one first; one task for some primes each."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No root is negative, so the coefficients are largest if all roots are alike, and their signs take turns.
    bound = max(comb(size, k) * (-(-trace // size)) ** k for k in range(size + 1))
    primes = _primes(bound)

    def reduce_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = [primes[i] for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"prime": pa.array(some, pa.int64()), "rests": pa.array([characteristic_modulo(matrix, p) for p in some], pa.list_(pa.int64()))})

    rests = spark.range(0, len(primes), 1, max(1, len(primes) // 16)).mapInArrow(reduce_, "prime long, rests array<long>").collect()
    product = prod(primes)
    total = [0] * (size + 1)
    for prime, rest in rests:
        part = product // prime
        part *= pow(part, -1, prime)
        for k, value in enumerate(rest):
            total[k] += value * part
    return [x % product if (size - k) % 2 == 0 else -(-x % product) for k, x in enumerate(total)]


def _beyond(polynomial: list[int], place: int, bits: int) -> int:
    """How many roots of a polynomial with real roots only are greater than place / 2 ** bits."""
    size = len(polynomial) - 1
    shifted = [x << bits * (size - k) for k, x in enumerate(polynomial)]
    for low in range(size):
        carry = shifted[size]
        for k in range(size - 1, low - 1, -1):
            shifted[k] = carry = shifted[k] + place * carry
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def largest_roots(polynomial: list[int], most: int) -> list[Fraction]:
    """The greatest positive roots by falling size, repeated ones repeated; the polynomial has no roots but real ones."""
    top = 1 << max(0, abs(polynomial[-2])).bit_length()
    found: list[Fraction] = []
    for k in range(min(most, _beyond(polynomial, 0, 0))):
        low, high, bits = 0, top, 0
        while high - low > 1 or low >> ROOT_BITS == 0:
            if high - low == 1:
                low, high, bits = low << 16, high << 16, bits + 16
            middle = (low + high) // 2
            low, high = (middle, high) if _beyond(polynomial, middle, bits) > k else (low, middle)
        found.append(Fraction(low + high, 2 << bits))
    return found


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The vector at right angles to the others, with a length of 2 ** WORK_BITS."""
    for other in others:
        vector = vector - (other * (int(vector @ other) >> WORK_BITS) >> WORK_BITS)
    return vector * (1 << WORK_BITS) // max(1, isqrt(int(vector @ vector)))


def null_vector(matrix: np.ndarray, root: Fraction, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector that a symmetric matrix stretches by a root, at right angles to the others; entries times 2 ** WORK_BITS."""
    size, trace = len(matrix), int(np.trace(matrix))
    less = matrix * (1 << WORK_BITS) // trace
    less[np.diag_indices(size)] -= (root.numerator << WORK_BITS) // (root.denominator * trace)
    # Another start for each vector: those of a repeated root would else all be the same.
    vector = _unit(np.random.default_rng(len(others)).integers(1, 1 << 62, size).astype(object) << WORK_BITS - 62, others)
    for _ in range(2):
        rows = np.column_stack([less, vector])
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or 1
            rows[k + 1 :] -= (rows[k + 1 :, k] * (1 << WORK_BITS) // rows[k, k])[:, None] * rows[k] >> WORK_BITS
        solved = np.zeros(size, object)
        for k in range(size - 1, -1, -1):
            solved[k] = ((int(rows[k, size]) << WORK_BITS) - int(rows[k, k + 1 : size] @ solved[k + 1 :])) // rows[k, k]
        vector = _unit(solved, others)
    return vector


def fit_components(vectors: DataFrame, size: int, most: int = 8) -> Components:
    """The directions in which vectors (one column, arrays of size integers) vary most; those without variance are left out."""
    sums = sum_products(vectors, size)
    count, first = int(sums[0, 0]), sums[0, 1:]
    scatter = count * sums[1:, 1:] - np.outer(first, first)
    trace = int(np.trace(scatter)) if size else 0
    roots = largest_roots(characteristic(vectors.sparkSession, scatter), most) if trace else []
    found: list[np.ndarray] = []
    for root in roots:
        found.append(null_vector(scatter, root, found))
    units = np.array([[float(Fraction(int(x), 1 << WORK_BITS)) for x in v] for v in found]).reshape(len(found), size)
    return Components(count, first, units, np.array([float(r / count**2) for r in roots]), np.array([float(r / trace) for r in roots]))


def _centred(rows: np.ndarray, fit: Components) -> np.ndarray:
    """Count times each vector less the sums, exactly."""
    top = max(int(rows.max()), -int(rows.min())) * fit.count + max(map(abs, fit.sums.tolist()))
    kind = np.int64 if top**2 * rows.shape[1] < 1 << 63 else object
    return rows.astype(kind) * fit.count - fit.sums.astype(kind)


def whiten(vectors: DataFrame, key: str, vector: str, most: int = 8) -> DataFrame:
    """Every vector along the components of all of them, each scaled to a variance of one.

    Returns key, component (from 1, by falling variance), n (vectors fitted), deviation (the exact sum of the
    squares of n times each entry less its sum over all vectors), whitened, explained (the component's share
    of all variance) and identity_error (the largest difference between the covariance of whitened and the
    identity). vector: an array of longs. Vectors that are null, empty or hold a null take no part, nor do
    those of another length than most have (ties: the longer). Repeated rows count each. Without any
    variance, and for an empty table, nothing is returned. Only sums over all vectors reach the driver, as
    many as the square of their length.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector")).where(usable(F.col("vector").cast("array<double>")))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = rows.where(F.size("vector") == size)
    fit = fit_components(rows.select("vector"), size, most)
    found = len(fit.variances)

    def project(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        centred = _centred(_matrix(batch.column(batch.num_columns - 1)), fit)
        return centred, (centred / fit.count).astype(np.float64) @ fit.vectors.T / np.sqrt(fit.variances)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((found + 1, found + 1))
        for batch in batches:
            if batch.num_rows:
                white = np.insert(project(batch)[1], 0, 1, axis=1)
                total += white.T @ white
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    error = 0.0
    if found:
        sums = rows.select("vector").mapInArrow(moments, "place int, value double").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
        total = np.array([x for _, x in sums]).reshape(found + 1, found + 1) / fit.count
        error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(found)).max())

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            centred, white = project(batch)
            squares = (centred**2).sum(axis=1)
            exact = pa.array(squares).cast(pa.decimal128(38, 0)) if squares.dtype == np.int64 else pa.array(map(Decimal, squares.tolist()), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(white)), found))
            component = np.tile(np.arange(found), len(white))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array((component + 1).astype(np.int32)), exact.take(each), pa.array(white.ravel()), pa.array(fit.explained[component])],
                names=["key", "component", "deviation", "whitened", "explained"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    result = rows.mapInArrow(spread, f"key {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return result.select(
        F.col("key").alias(key), "component", F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, their entries as whole 1024ths, along their eight main components."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    white = whiten(rows.select("vec_id", whole.alias("vector")), "vec_id", "vector")
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
