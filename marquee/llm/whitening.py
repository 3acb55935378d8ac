"""Whiten vectors: project them on their principal components, each with variance 1.

The covariance matrix is never formed, as squaring would cost half the digits.
Instead the centred vectors are the rows of a tall matrix, and blocks of rows are
reduced to small triangular factors, which are stacked and reduced again until
one is left (Demmel, Grigori, Hoemmen and Langou, "Communication-optimal
parallel and sequential QR and LU factorizations", 2012). Reflections make it
bidiagonal. The differential qd algorithm finds its singular values to full
relative accuracy (Fernando and Parlett, "Accurate singular values and
differential qd algorithms", 1994), and twisted factorisations its singular
vectors (Dhillon and Parlett, "Multiple representations to compute orthogonal
eigenvectors of symmetric tridiagonal matrices", 2004).

Entries are counted in whole steps of 1 / :data:`STEPS`, so sums and means are exact.

Defined cases: vectors that are NULL or hold NULL, NaN or infinite entries are
dropped. Vectors of another length are whitened among themselves. Equal vectors
each count. Directions in which the vectors don't differ have no variance to
scale; they are no components. So a single vector has none. Entries beyond
:data:`MOST` count as that. Vector ids are unique and not NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.stored import stored

COMPONENTS = 8
STEPS = 1024
OFFSET = 100_000
MOST = float(1 << 20)
FACTORS_TOGETHER = 32
_EPSILON = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def bidiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, the entries beside it, and the right factor V of a square ``matrix`` = U B V'."""
    work, size = matrix.astype(float), len(matrix)
    right = np.eye(size)

    def reflection(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection leaves of ``x`` only the first entry."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflection(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 2 < size:
            v = reflection(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, descending, by the shifted qd algorithm."""
    q, e = diagonal**2, beside**2
    largest = max(q.max(initial=0), e.max(initial=0))
    if not largest:
        return np.zeros(len(q))
    q = np.maximum(q, largest * _EPSILON**3).tolist()  # keeps quotients finite
    e = e.tolist()
    found, shifted = [], 0.0
    while q:
        n = len(q)
        if n == 1 or e[n - 2] <= _EPSILON**2 * (shifted + q[n - 1]):
            found.append(shifted + q.pop())
            if e:
                e.pop()
            continue
        # The inverse's diagonal entries are 1 / d; their sum bounds the smallest value from below.
        d = q[0]
        inverse = 1 / d
        for k in range(n - 1):
            d *= q[k + 1] / (d + e[k])
            inverse += 1 / max(d, _TINY)
        shift = (1 - 8 * n * _EPSILON) / inverse
        while True:
            d, new_q, new_e = q[0] - shift, [], []
            for k in range(n - 1):
                if d < 0:
                    break
                new_q.append(max(d + e[k], _TINY))
                quotient = q[k + 1] / new_q[k]
                new_e.append(e[k] * quotient)
                d = d * quotient - shift
            if d >= 0:
                break
            shift = 0.0 if shift < _EPSILON * shifted else shift / 4  # rounding took it past the smallest value
        q, e, shifted = [*new_q, d], new_e, shifted + shift
    return np.array(sorted(found, reverse=True))


def _twisted_vector(diagonal: np.ndarray, beside: np.ndarray, value: float) -> np.ndarray:
    """The unit solution of (B'B - value) z = 0 in all rows but one, the row where that fits best."""
    n = len(diagonal)
    largest = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    pivots = np.maximum(diagonal**2, (largest * _EPSILON) ** 2)
    lower = beside / np.sqrt(pivots[:-1]) * np.where(diagonal[:-1] < 0, -1, 1)
    least = largest**2 * _EPSILON**2

    def kept_off_zero(x: float) -> float:
        return x if abs(x) > least else least

    down, up = np.zeros(n - 1), np.zeros(n - 1)  # multipliers from the top, and from the bottom
    s, p = np.full(n, -value), np.full(n, pivots[-1] - value)
    for k in range(n - 1):
        pivot = kept_off_zero(s[k] + pivots[k])
        down[k] = lower[k] * pivots[k] / pivot
        s[k + 1] = down[k] * lower[k] * s[k] - value
    for k in reversed(range(n - 1)):
        pivot = kept_off_zero(pivots[k] * lower[k] ** 2 + p[k + 1])
        up[k] = lower[k] * pivots[k] / pivot
        p[k] = p[k + 1] * pivots[k] / pivot - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for k in reversed(range(twist)):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def _free_part(z: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """``z`` less its parts along the orthonormal rows ``taken``; twice, so that rounding leaves none."""
    for _ in range(2):
        z = z - (taken @ z) @ taken
    return z


def principal_directions(factor: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square ``factor``, all descending, and its first right singular vectors as columns.

    There are at most ``most`` vectors, and none for values that are zero up to rounding.
    """
    diagonal, beside, right = bidiagonal_form(factor)
    values = squared_singular_values(diagonal, beside)
    rank = int((values > values.max(initial=0) * (len(values) * _EPSILON) ** 2).sum())
    found = np.zeros((0, len(values)))
    for value in values[: min(most, rank)]:
        z = _free_part(_twisted_vector(diagonal, beside, value), found)
        if np.linalg.norm(z) < 0.5:
            # Nearly equal values share a plane; inverse iteration finds a direction in it that is still free.
            form = np.diag(diagonal) + np.diag(beside, 1)
            shifted = form.T @ form - value * (1 + 8 * _EPSILON) * np.eye(len(values))
            z = _free_part(np.random.default_rng(len(found)).normal(size=len(values)), found)
            for _ in range(4):
                z = _free_part(np.linalg.solve(shifted, z / np.linalg.norm(z)), found)
        found = np.vstack([found, z / np.linalg.norm(z)])
    return values, right @ found.T


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of ``rows``, filled up with zeros if they are few."""
    size = rows.shape[1]
    return np.linalg.qr(np.vstack([rows, np.zeros((max(size - len(rows), 0), size))]), mode="r")


def _reduced(centred: DataFrame) -> DataFrame:
    """One triangular ``factor`` for each ``size`` of vectors, from the rows ``size``, ``count``, ``sums`` and ``steps``."""

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch.groupby("size"):
                block = _exact_deviations(rows) / rows["count"].to_numpy()[:, None]
                factors[size] = _triangle(np.vstack([factors.get(size, np.zeros((0, size))), block]))
        part = TaskContext.get().partitionId()
        yield pd.DataFrame({"size": list(factors), "part": part, "factor": [f.ravel() for f in factors.values()]}).astype({"size": int, "part": int})

    def stack(rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        factor = _triangle(np.vstack([f.reshape(size, size) for f in rows["factor"]]))
        return pd.DataFrame({"size": [size], "part": [rows["part"].iloc[0] // FACTORS_TOGETHER], "factor": [factor.ravel()]})

    schema = "size int, part long, factor array<double>"
    factors = stored(centred.mapInPandas(reduce_rows, schema), "factors")
    while True:
        last = factors.agg(F.max("part")).first()[0] or 0
        group = F.floor(F.col("part") / FACTORS_TOGETHER)
        factors = stored(factors.groupBy("size", group.alias("group")).applyInPandas(stack, schema), "factors")
        if last < FACTORS_TOGETHER:
            return factors


def _exact_deviations(rows: pd.DataFrame) -> np.ndarray:
    """count * x - sum in every dimension, as whole numbers."""
    return np.array(rows["steps"].tolist(), np.int64) * rows["count"].to_numpy(np.int64)[:, None] - np.array(rows["sums"].tolist(), np.int64)


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector whitened: ``key``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``n`` is the number of vectors of this length. ``deviation`` is the sum of
    the squares of n times the entries less their sum over all vectors, in
    steps, or NULL where a long can't hold it. ``whitened`` and ``explained``
    have one entry per component, by falling variance; the latter is its share
    of all variance. ``identity_error`` is the largest entry of the whitened
    vectors' covariance less the identity.
    """
    entries = F.col("vector").cast("array<double>")
    infinite = float("inf")
    steps = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x, F.lit(MOST)), F.lit(-MOST)) * STEPS) + OFFSET)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & (F.size("vector") > 0)
    rows = (
        vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
        .select("key", entries.alias("vector"))
        .where(usable)
        .select("key", F.size("vector").alias("size"), steps.alias("steps"))
    )
    by_place = rows.select("size", F.posexplode("steps").alias("place", "x")).groupBy("size", "place").agg(F.sum("x").alias("sum"), F.count("*").alias("count"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "sum"))), lambda p: p["sum"])
    sums = stored(by_place.groupBy("size").agg(F.max("count").alias("count"), in_order.alias("sums")), "sums")

    def solve(factors: pd.DataFrame) -> pd.DataFrame:
        size = int(factors["size"].iloc[0])
        values, directions = principal_directions(factors["factor"].iloc[0].reshape(size, size), components)
        found = directions.shape[1]
        # Projections of the centred vectors, over these lengths, have variance 1.
        scaled = directions / np.sqrt(np.maximum(values[:found], _TINY))
        return pd.DataFrame({"size": [size], "directions": [scaled.T.ravel()], "explained": [values[:found] / max(values.sum(), _TINY)]})

    solved = stored(
        _reduced(rows.join(sums, "size")).groupBy("size").applyInPandas(solve, "size int, directions array<double>, explained array<double>"), "directions"
    )

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby("size"):
                n = int(group["count"].iloc[0])
                apart = _exact_deviations(group)
                # Squares summed in two halves of the digits, so that none is lost.
                high, low = apart >> 24, apart & 0xFFFFFF
                halves = zip((high * high).sum(axis=1).tolist(), (high * low).sum(axis=1).tolist(), (low * low).sum(axis=1).tolist(), strict=True)
                squares = [(a << 48) + (b << 25) + c for a, b, c in halves]
                turn = group["directions"].iloc[0].reshape(-1, size).T * np.sqrt(n)
                yield pd.DataFrame(
                    {
                        "key": group["key"],
                        "size": size,
                        "n": n,
                        "deviation": pd.array([s if s < 1 << 63 else None for s in squares], "Int64"),
                        "whitened": list(apart / n @ turn),
                        "explained": group["explained"],
                    }
                )

    # Stored, its size is known to be small, so the vectors are not shuffled to it.
    model = stored(sums.join(solved, "size"), "model")
    key_type = dict(rows.dtypes)["key"]
    whitened = stored(
        rows.join(model, "size").mapInPandas(
            project, f"key {key_type}, size int, n long, deviation long, whitened array<double>, explained array<double>"
        ),
        "whitened",
    )
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    entry = [F.get("whitened", F.lit(k)) for k in range(components)]
    covariance = [F.abs(F.avg(entry[a] * entry[b]) - F.avg(entry[a]) * F.avg(entry[b]) - int(a == b)) for a, b in pairs]
    errors = stored(whitened.groupBy("size").agg(F.array_max(F.array(*covariance)).alias("identity_error")), "errors")
    return whitened.join(errors, "size").select(F.col("key").alias(key), "n", "deviation", "whitened", "explained", "identity_error")
