"""Whitening of embeddings by a matrix-free Jacobi-Davidson method.

The covariance matrix is never built. Every product of it with a block of
directions is one Spark job over the centred vectors, which returns a sum of
one number for each entry of the result. A search space is expanded with the
solutions of projected correction equations, found by a few steps of MINRES
for all wanted components at once. Rayleigh-Ritz in the space then gives
better components. Those whose residual is at the precision of a double are
locked, in falling order, until all are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import saved, ship_package

COMPONENTS = 8
# Entries count as whole numbers of this fraction.
SCALE = 1024
# Larger scaled entries don't fit a long; their vectors are left out.
MOST = 2.0**62
# A residual of this share of the largest eigenvalue is rounding error.
PRECISION = 1e-13
# Eigenvalues below this share of the largest one are zero.
LEAST_VARIANCE = 1e-12
INNER_STEPS = 3
# The search space restarts from its best directions beyond so many blocks.
MOST_BLOCKS, KEPT_BLOCKS = 12, 3
MOST_ROUNDS = 300
VECTORS_PER_BLOCK = 4096

Product = Callable[[np.ndarray], np.ndarray]


def _minres(product: Product, shifts: np.ndarray, outside: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """For each column: the x of least residual of P(A - shift)P x = right
    over the Krylov space of so many products, where P takes out ``outside``.
    The columns share each product."""
    project = lambda v: v - outside @ (outside.T @ v)
    right = project(right)
    lengths = np.linalg.norm(right, axis=0)
    space = [right / np.maximum(lengths, np.finfo(float).tiny)]
    small = np.zeros((right.shape[1], steps + 1, steps))
    for k in range(steps):
        new = project(product(space[k])) - shifts * space[k]
        size = np.linalg.norm(new, axis=0)
        for _ in range(2):
            for j, old in enumerate(space):
                share = (old * new).sum(axis=0)
                small[:, j, k] += share
                new = new - share * old
        rest = np.linalg.norm(new, axis=0)
        # What is left of an exhausted space is rounding error.
        rest[rest <= 1e-12 * size] = 0
        small[:, k + 1, k] = rest
        space.append(np.where(rest > 0, new / np.where(rest > 0, rest, 1), 0))
    goal = np.zeros(steps + 1)
    goal[0] = 1
    shares = np.stack([np.linalg.lstsq(m, goal * length, rcond=None)[0] for m, length in zip(small, lengths, strict=True)])
    return sum(share * vectors for share, vectors in zip(shares.T, space, strict=False))


def _added(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``new`` outside ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def largest_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix
    in falling order, and their unit eigenvectors as columns. ``product``
    multiplies the matrix with a block of columns."""
    wanted = min(wanted, size)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    start = np.random.default_rng(1).standard_normal((size, wanted))
    basis = _added(vectors, start)
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ images
        ritz, turns = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        basis, images = basis @ turns, images @ turns
        largest = max(ritz[0], values.max(initial=0.0))
        left = wanted - len(values)
        rest = images[:, :left] - ritz[:left] * basis[:, :left]
        rest -= vectors @ (vectors.T @ rest)
        done = np.linalg.norm(rest, axis=0) <= PRECISION * largest
        locked = left if done.all() else int(np.argmin(done))
        values = np.append(values, ritz[:locked])
        vectors = np.hstack([vectors, basis[:, :locked]])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return np.maximum(values[order], 0), vectors[:, order]
        ritz, rest = ritz[locked:left], rest[:, locked:]
        basis, images = basis[:, locked:], images[:, locked:]
        if basis.shape[1] > MOST_BLOCKS * wanted:
            basis, images = basis[:, : KEPT_BLOCKS * wanted], images[:, : KEPT_BLOCKS * wanted]
        outside = np.hstack([vectors, basis[:, : len(ritz)]])
        found = _minres(product, ritz, outside, -rest, INNER_STEPS)
        new = _added(np.hstack([vectors, basis]), found)
        if not new.shape[1]:
            new = _added(np.hstack([vectors, basis]), start)
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"{wanted - len(values)} components didn't converge")


def _blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, VECTORS_PER_BLOCK):
                part = whole.slice(at, VECTORS_PER_BLOCK)
                entries = part["vector"].flatten()
                values = entries.to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                with np.errstate(over="ignore", invalid="ignore"):
                    values = np.floor(values * SCALE)
                # Comparisons with NaN are false, so those rows go as well.
                fit = (np.abs(values) < MOST).all(axis=1)
                ids = part["vec_id"].filter(pa.array(fit))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([values[fit].tobytes()], pa.binary())],
                    ["ids", "entries"])

    return pack


def _exact_sums(values: np.ndarray) -> list[int]:
    """Sum of each column of whole numbers, without overflow."""
    whole = values.astype(np.int64)
    high, low = (whole >> 32).sum(axis=0), (whole & 0xFFFFFFFF).sum(axis=0)
    return [(int(h) << 32) + int(low) for h, low in zip(high, low, strict=True)]


class _Vectors:
    """Embeddings packed into blocks of whole numbers, with their exact sums."""

    def __init__(self, vectors: DataFrame, size: int):
        self.size = size
        self.blocks = saved(vectors.mapInArrow(_blocks(size), "ids array<long>, entries binary"), "vectors")

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = [0] * (size + 1)
            for batch in batches:
                for block in batch["entries"]:
                    values = np.frombuffer(block.as_buffer(), float).reshape(-1, size)
                    total = [a + b for a, b in zip(total, [len(values), *_exact_sums(values)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size + 1), pa.int32()), pa.array([str(t) for t in total])], ["place", "part"])

        found = (self.blocks.select("entries").mapInArrow(sums, "place int, part string").groupBy("place")
                 .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
        totals = [0] * (size + 1)
        for row in found:
            totals[row["place"]] = int(row["total"])
        self.n, self.sums = totals[0], totals[1:]
        # Division of whole numbers rounds once.
        self.means = np.array([s / max(1, self.n) for s in self.sums])

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times a block of columns. Each task adds up
        its own vectors; entries of the result are then summed by place."""
        size, means = self.size, self.means

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(directions.shape)
            for batch in batches:
                for block in batch["entries"]:
                    centred = np.frombuffer(block.as_buffer(), float).reshape(-1, size) - means
                    total += centred.T @ (centred @ directions)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(total.size), pa.int32()), pa.array(total.reshape(-1))], ["place", "part"])

        # As many numbers come back as the block has, whatever the number of vectors.
        found = (self.blocks.select("entries").mapInArrow(parts, "place int, part double")
                 .groupBy("place").agg(F.sum("part").alias("total")).collect())
        out = np.zeros(directions.size)
        for row in found:
            out[row["place"]] = row["total"]
        return out.reshape(directions.shape) / self.n


def _deviations(values: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum over dimensions of (n x - S)^2 for each row; None where it
    is beyond a long."""
    near = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, near, strict=True)]
    moved = values.astype(np.int64).astype(object) - np.array(near, object)
    widest = max(map(abs, [*moved.min(axis=0), *moved.max(axis=0), *rest]))
    kind = np.int64 if len(sums) * widest**2 < 2**63 else object
    moved, rest = moved.astype(kind), np.array(rest, kind)
    squares, mixed = (moved * moved).sum(axis=1).astype(object), (moved * rest).sum(axis=1).astype(object)
    found = n * n * squares - 2 * n * mixed + int((rest * rest).sum())
    return [d if d < 2**63 else None for d in found]


OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whiten(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, a row for each component.

    An entry c counts as the whole number x = floor(1024 c). A constant added
    to all of them would change nothing below. Columns: ``vec_id``;
    ``component``, from 1 by falling variance; ``n``, the number of vectors;
    ``deviation``, the exact sum over dimensions of (n x - S)^2, S being the
    sums of all vectors, or NULL beyond the range of a long;
    ``whitened``, the centred vector along the component over its standard
    deviation; ``explained``, the component's share of all variance; and
    ``identity_error``, the largest difference of the whitened covariance
    from the identity.

    Vectors that are NULL, empty, hold NULL or non-finite entries or entries
    beyond 2^52, or differ in length from most others are left out. Repeated
    vectors and ids stay. Components without variance have NULL in
    ``whitened``; ``explained`` is NULL if no vector differs.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    usable = embeddings.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        "size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], OUTPUT)
    vectors = _Vectors(usable.where(F.size("vector") == common["size"]), common["size"])
    if not vectors.n:
        return spark.createDataFrame([], OUTPUT)

    values, axes = largest_eigenpairs(vectors.covariance_times, vectors.size, components)
    real = values > LEAST_VARIANCE * values.max()
    scaled = axes[:, real] / np.sqrt(values[real])
    error = None
    if real.any():
        error = float(np.abs(scaled.T @ vectors.covariance_times(scaled) - np.eye(scaled.shape[1])).max())
    n, size, sums, means, wanted = vectors.n, vectors.size, vectors.sums, vectors.means, len(values)
    total = _total_variance(vectors)
    shares = [float(v / total) if total else None for v in values]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch["ids"], batch["entries"], strict=True):
                entries = np.frombuffer(block.as_buffer(), float).reshape(-1, size)
                if not len(entries):
                    continue
                white = np.full((len(entries), wanted), np.nan)
                white[:, real] = (entries - means) @ scaled
                each = np.repeat(np.arange(len(entries)), wanted)
                flat = white.reshape(-1)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, wanted + 1, dtype=np.int32), len(entries))),
                    pa.array(np.full(len(each), n)),
                    pa.array(_deviations(entries, n, sums), pa.int64()).take(pa.array(each)),
                    pa.array(flat, mask=np.isnan(flat)),
                    pa.array(shares * len(entries), pa.float64()),
                    pa.array([error] * len(each), pa.float64()),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.blocks.mapInArrow(rows, OUTPUT)


def _total_variance(vectors: _Vectors) -> float:
    """Trace of the covariance matrix: the mean squared distance to the mean."""
    size, means = vectors.size, vectors.means

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch["entries"]:
                centred = np.frombuffer(block.as_buffer(), float).reshape(-1, size) - means
                total += float((centred * centred).sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    return vectors.blocks.select("entries").mapInArrow(parts, "part double").agg(F.sum("part")).first()[0] / vectors.n
