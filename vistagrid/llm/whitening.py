"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the leading eigenvectors of the covariance matrix, found by
the Jacobi-Davidson method. The matrix is never formed: the method only asks
for its products with a few vectors, and each product is one pass of the
executors over centred rows, of which a handful of sums return.

A round finds the best approximations within a small search space
(Rayleigh-Ritz). Every approximation whose residual is not yet at rounding
level gets a correction: the equation for it, projected to leave the current
approximations out, is solved roughly by a few steps of MINRES. Corrections of
all components are solved together, so that they share their passes, and widen
the search space. Components that have settled are locked: they stay in the
search space but get no further corrections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vistagrid.session import cut_lineage

#: Numbers stored together in one block of rows.
BLOCK_VALUES = 1 << 19
#: Products spent on one correction, largest search space per component, and rounds before giving up.
INNER_STEPS = 4
SEARCH_SPACE = 12
MOST_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: ``components`` holds one unit eigenvector per column."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def _usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)


def _pack(width: int):
    """Arrow function: rows packed into blocks of doubles."""
    def run(batches):
        step = max(1, BLOCK_VALUES // width)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_rows(batch.column(0).slice(start, step), width).tobytes()], pa.binary())], ["block"])
    return run


def _summed(blocks: DataFrame, width: int, of_rows) -> np.ndarray:
    """Sum over all blocks of the matrix that ``of_rows`` makes of each block's rows."""
    columns = of_rows(np.zeros((0, width))).shape[1]

    def run(batches):
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + of_rows(np.frombuffer(block.as_buffer()).reshape(-1, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              *map(pa.array, total.T.copy())],
                                             ["i", *(f"c{c}" for c in range(columns))])
    names = [f"c{c}" for c in range(columns)]
    parts = blocks.mapInArrow(run, "i int, " + ", ".join(f"{c} double" for c in names))
    rows = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).orderBy("i").collect()
    return np.array([[row[c] for c in names] for row in rows])


def _lengths(columns: np.ndarray) -> np.ndarray:
    return np.sqrt((columns * columns).sum(axis=0))


def minres(product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one per column, for a symmetric product.

    All columns take their Lanczos step in the same product.
    """
    tiny = np.finfo(float).tiny
    solution, new, older, old = (np.zeros_like(right) for _ in range(4))
    length = _lengths(right)
    last, current, last_length = np.zeros_like(right), right / np.maximum(length, tiny), np.zeros_like(length)
    rest, cosine, sine = length.copy(), np.ones_like(length), np.zeros_like(length)
    old_cosine, old_sine = np.ones_like(length), np.zeros_like(length)
    for _ in range(steps):
        following = product(current) - last_length * last
        diagonal = (current * following).sum(axis=0)
        following = following - diagonal * current
        next_length = _lengths(following)
        # The last two plane rotations act on the new column of the tridiagonal matrix, a third ends it.
        far = old_sine * last_length
        near = cosine * old_cosine * last_length + sine * diagonal
        main = -sine * old_cosine * last_length + cosine * diagonal
        pivot = np.maximum(np.hypot(main, next_length), tiny)
        old_cosine, old_sine, cosine, sine = cosine, sine, main / pivot, next_length / pivot
        new = (current - near * old - far * older) / pivot
        solution = solution + cosine * rest * new
        rest = -sine * rest
        older, old = old, new
        last, current, last_length = current, following / np.maximum(next_length, tiny), next_length
    return solution


def leading_eigenvectors(product, width: int, count: int, precision: float, seed: int = 5
                         ) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and unit eigenvectors of a symmetric matrix given by its products.

    Ends when every residual is at most ``precision``. A search space that has
    grown to the whole space has found all there is to find.
    """
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, count)))[0]
    image = product(space)
    for _ in range(MOST_ROUNDS):
        small = space.T @ image
        values, mixing = np.linalg.eigh((small + small.T) / 2)
        values, mixing = values[::-1], mixing[:, ::-1]
        found, guess = values[:count], space @ mixing[:, :count]
        residual = image @ mixing[:, :count] - guess * found
        active = _lengths(residual) > precision
        if not active.any() or space.shape[1] == width:
            return found, guess

        def without_guess(x):
            return x - guess @ (guess.T @ x)

        change = minres(lambda x: without_guess(product(without_guess(x)) - x * found[active]),
                        -without_guess(residual[:, active]), INNER_STEPS)
        if space.shape[1] + active.sum() > max(SEARCH_SPACE * count, 3 * count) and space.shape[1] > 3 * count:
            space, image = space @ mixing[:, :3 * count], image @ mixing[:, :3 * count]
        change /= np.maximum(_lengths(change), np.finfo(float).tiny)
        for _ in range(2):
            change = change - space @ (space.T @ change)
            left, weight, _ = np.linalg.svd(change, full_matrices=False)
            change = left[:, weight > 1e-10]
        change = change[:, :width - space.shape[1]]
        if not change.shape[1]:
            return found, guess
        space, image = np.hstack([space, change]), np.hstack([image, product(change)])
    raise RuntimeError(f"eigenvectors did not settle within {MOST_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening:
    """Learn up to ``components`` leading components from all usable vectors.

    Vectors that are null or empty, or that hold null or non-finite entries,
    are left out; so are those of another length than the most frequent one
    (the longer one of equally frequent ones). Sums of whole numbers are exact
    up to 2**53. Components without variance are left out, so equal vectors,
    a single one or none give no component.
    """
    rows = vectors.select(F.col(vector_col).cast("array<double>").alias("vector")).filter(_usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    width, n = common["width"], common["count"]
    blocks = cut_lineage(rows.filter(F.size("vector") == width).mapInArrow(_pack(width), "block binary"))
    sums = _summed(blocks, width, lambda x: x.sum(axis=0)[:, None])[:, 0]
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x):
            centred = x - mean
            return centred.T @ (centred @ columns)
        return _summed(blocks, width, part) / n

    total = float(_summed(blocks, width, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum() / n)
    rounding = np.finfo(float).eps * max(total, float(mean @ mean) * np.finfo(float).eps)
    found, vectors_found = leading_eigenvectors(product, width, min(components, width), 4 * rounding)
    real = found > width * rounding
    found, vectors_found = found[real], vectors_found[:, real]
    if not len(found):
        return Whitening(n, sums, vectors_found, found, total, 0.0)
    vectors_found = vectors_found * np.sign(vectors_found[np.abs(vectors_found).argmax(axis=0), range(len(found))])
    scaled = vectors_found / np.sqrt(found)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(found))).max()
    return Whitening(n, sums, vectors_found, found, total, float(error))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each usable vector's place along the components, in units of their standard deviation.

    Returns ``id_col``, ``vector_col`` and ``whitened`` (an array with one
    double per component) for every row that :func:`fit_whitening` would use
    and whose vector has the learned length. Ids may be null or repeated.
    """
    width, mean, scaled = len(model.sums), model.mean, model.components / np.sqrt(model.variances)

    def run(batches):
        for batch in batches:
            places = (_rows(batch.column("_doubles"), width) - mean) @ scaled
            lists = pa.FixedSizeListArray.from_arrays(pa.array(places.ravel()), places.shape[1])
            yield batch.drop_columns(["_doubles"]).append_column("whitened", lists.cast(pa.list_(pa.float64())))

    rows = vectors.select(F.col(id_col), F.col(vector_col), F.col(vector_col).cast("array<double>").alias("_doubles"))
    rows = rows.filter(_usable(F.col("_doubles")) & (F.size("_doubles") == width))
    if not len(model.variances):
        return rows.select(id_col, vector_col, F.array().cast("array<double>").alias("whitened"))
    schema = rows.drop("_doubles").schema.add("whitened", ArrayType(DoubleType()))
    return rows.mapInArrow(run, schema)
