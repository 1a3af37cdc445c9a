"""Whitening embeddings with components from an exact characteristic polynomial.

Vectors are rounded to a grid of integers, so their scatter matrix is an integer
matrix and nothing is lost in summing it, in whatever order tasks finish. Its
characteristic polynomial is computed modulo many primes, one small task each,
by reduction to Hessenberg form, and put together by the Chinese remainder
theorem. All roots of that polynomial are real, so the number of roots above any
point is the number of sign changes of the polynomial shifted to it; halving
intervals by that count isolates each root to any precision. The component of a
root is then the null vector of the matrix less the root, found by inverse
iteration whose residuals are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb, isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.frames import stored
from vigia.sources.tables import table_path

GRID = 64
#: Added to every grid value; it moves the mean and leaves the scatter as it is.
SHIFT = 1_000_000
#: Binary digits of a root, and of the entries of a null vector, after the point.
ROOT_BITS = 64
VECTOR_BITS = 120


def on_grid(vector: Column) -> Column:
    """Entries as whole numbers of 1/64, moved up by a million; null if any entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + SHIFT))


def _wide_enough(values: np.ndarray, bound: float) -> np.ndarray:
    """The same integers, as Python's own if results of up to ``bound`` could overflow 64 bits."""
    return values.astype(object) if bound >= 2**62 else values


def moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows of the column ``x``, their sums, and n times their centred scatter, all exact.

    Each task adds up its own rows; what is collected depends on the length of
    the vectors only. The two arrays hold Python integers.
    """

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            for at in range(0, len(frame), 4096):
                x = np.stack(frame["x"].iloc[at : at + 4096]) - SHIFT
                x = np.column_stack([np.ones(len(x), np.int64), x])
                x = _wide_enough(x, float(np.abs(x).max()) ** 2 * len(x))
                total = total + (x.T @ x).astype(object)
        if isinstance(total, np.ndarray):
            row, column = np.triu_indices(len(total))
            yield pd.DataFrame({"row": row, "column": column, "value": [str(v) for v in total[row, column]]})

    parts = vectors.select("x").mapInPandas(add_up, "row int, column int, value string")
    sums = parts.groupBy("row", "column").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    if not sums:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    size = 1 + max(r["row"] for r in sums)
    products = np.zeros((size, size), object)
    for r in sums:
        products[r["row"], r["column"]] = products[r["column"], r["row"]] = int(r["value"])
    n, first = products[0, 0], products[0, 1:]
    return n, first + n * SHIFT, n * products[1:, 1:] - np.outer(first, first)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p`` below 2^31, that of x^0 first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for j in range(size - 2):
        filled = np.flatnonzero(h[j + 1 :, j])
        if not len(filled):
            continue
        swap = [j + 1, j + 1 + filled[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[j + 2 :, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2 :] = (h[j + 2 :] - factors[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2 :] * factors % p).sum(axis=1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (blocks[: k + 1] * weights[:, None] % p).sum(axis=0)) % p
    return blocks[size]


def _primes(least_product: int) -> list[int]:
    """Primes from 2^31 downwards until their product exceeds ``least_product``."""
    divisors, found, product, candidate = np.arange(3, isqrt(2**31) + 1, 2), [], 1, 2**31 - 1
    while product <= least_product:
        if np.all(candidate % divisors):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), that of x^0 first, for a positive semidefinite integer matrix."""
    size = len(matrix)
    mean = int(np.trace(matrix)) // size + 1
    # Symmetric functions of roots that are not negative are largest when all roots are equal.
    primes = _primes(2 * max(comb(size, k) * mean**k for k in range(size + 1)))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"p": frame["p"], "residues": [polynomial_modulo(matrix, p).tolist() for p in frame["p"].tolist()]})

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks).mapInPandas(reduce, "p bigint, residues array<bigint>").collect()
    modulus = prod(primes)
    total = np.zeros(size + 1, object)
    for p, residues in rows:
        others = modulus // p
        total = (total + np.array(residues, object) * (others * pow(others, -1, p))) % modulus
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in total]


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The ``count`` largest positive roots, equal ones repeated, as multiples of 2^-bits, rounded up.

    The polynomial must have real roots only, none of them negative.
    """
    degree = len(coefficients) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(coefficients)]

    @lru_cache(maxsize=None)
    def above(point: int) -> int:
        shifted = scaled[:]
        for done in range(degree):
            for k in range(degree - 1, done - 1, -1):
                shifted[k] += point * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value_sign(point: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return (value > 0) - (value < 0)

    roots, top = [], -scaled[-2]
    for wanted in range(1, min(count, above(0)) + 1):
        low, high = 0, top
        # At least ``wanted`` roots lie above ``low``, fewer above ``high``.
        while high - low > 1 and above(low) - above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= wanted else (low, middle)
        sign = value_sign(low) or -value_sign(high)
        while high - low > 1:
            middle = (low + high) // 2
            at = value_sign(middle)
            low, high = (middle, high) if at == sign else (low, middle)
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """One unit vector per root of :func:`largest_roots`, in columns; equal roots get orthogonal ones."""
    size, found = len(matrix), []
    start = np.random.default_rng(0).standard_normal((size, len(roots)))
    for at, root in enumerate(roots):
        less = matrix * (1 << bits) - np.diag([root] * size)
        scale = 1 << max(int(root).bit_length() - 1, 0)
        # A little beside the root the matrix can be inverted; its null direction still grows most.
        near = (less / scale).astype(float) - np.eye(size) * 2.0**-46
        inverse = np.linalg.inv(near)
        equal = np.array([v for v, other in zip(found, roots) if abs(other - root) <= 2]).reshape(-1, size)
        v = start[:, at]
        for _ in range(4):
            v = inverse @ (v - equal.T @ (equal @ v))
            v -= equal.T @ (equal @ v)
            v /= np.linalg.norm(v)
        exact = np.array([int(c * 2.0**60) << VECTOR_BITS - 60 for c in v], object)
        for _ in range(4):
            residual = ((less @ exact) // scale / 2.0**VECTOR_BITS).astype(float)
            step = inverse @ residual
            step -= v * (v @ step)
            exact = exact - np.array([int(c * 2.0**VECTOR_BITS) for c in step], object)
        v = (exact / 2.0**VECTOR_BITS).astype(float)
        v -= equal.T @ (equal @ v)
        found.append(v / np.linalg.norm(v))
    return np.array(found).reshape(len(roots), size).T


def whitened_vectors(table: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """Project vectors on their strongest components, each scaled to variance 1.

    Entries are first rounded down to multiples of 1/64 (:func:`on_grid`). Mean
    and components are those of the distinct vectors, so copies weigh nothing.
    Suits vectors of up to a few hundred entries below 2^50, all equally long.

    Adds to the columns of ``table``, for every row and component: ``component``
    (1 is the strongest), ``n`` (distinct vectors), ``deviation`` (the exact sum
    of (n*x-S)^2 over the entries x with sums S), ``whitened``, ``explained``
    (the component's share of the total variance) and ``identity_error`` (the
    largest entry of the whitened vectors' covariance less the identity). Rows
    whose vector is null, empty or holds null or non-finite entries are left
    out. Directions without variance give no component, so a table with fewer
    than two distinct vectors gives no rows. Columns of ``table`` that have one
    of these names are replaced.
    """
    spark = table.sparkSession
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    placed = table.select(on_grid(F.col(vector)).alias("x"), F.struct(*[c for c in table.columns if c not in names]).alias("row")).where(F.size("x") > 0)
    fitted = stored(placed.select("x").distinct(), "distinct-vectors")
    n, sums, scatter = moments(fitted)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if n > 1 else []
    directions = null_vectors(scatter, roots)
    variances = np.array([root / (n * n << ROOT_BITS) for root in roots])
    shares = [root / (int(np.trace(scatter)) << ROOT_BITS) for root in roots]

    def projected(x: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        x, first = np.stack(x) - SHIFT, sums - n * SHIFT
        largest = n * float(np.abs(x).max()) + float(np.abs(first).max())
        x = _wide_enough(x, largest**2 * len(first))
        exact = n * x - first.astype(x.dtype)
        return exact, (exact / n).astype(float) @ directions / np.sqrt(variances)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(roots) + 1, len(roots) + 1))
        for frame in frames:
            for at in range(0, len(frame), 4096):
                w = projected(frame["x"].iloc[at : at + 4096])[1]
                w = np.column_stack([np.ones(len(w)), w])
                total += w.T @ w
        yield pd.DataFrame({"total": [total.ravel().tolist()]})

    error = 0.0
    if roots:
        cells = fitted.mapInPandas(products, "total array<double>").select(F.posexplode("total").alias("cell", "value"))
        total = np.array([r["value"] for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()])
        total = total.reshape(len(roots) + 1, -1) / n
        error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(roots))).max())

    @F.pandas_udf("deviation string, whitened array<double>")
    def whiten(x: pd.Series) -> pd.DataFrame:
        exact, white = projected(x)
        return pd.DataFrame({"deviation": [str(d) for d in (exact * exact).sum(axis=1)], "whitened": list(white)})

    white = placed.withColumn("white", whiten("x")) if roots else placed.limit(0).withColumn("white", F.struct(F.lit("0").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")))
    share = F.array(*[F.lit(s) for s in shares or [0.0]])
    return white.select("row.*", F.col("white.deviation").cast("bigint").alias("deviation"), F.posexplode("white.whitened").alias("at", "whitened")).select(
        *[c for c in table.columns if c not in names],
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(share, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the sixteen strongest components."""
    table = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    return whitened_vectors(table).drop("embedding")
