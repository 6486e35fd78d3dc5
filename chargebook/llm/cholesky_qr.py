"""Compute the R factor of a tall-and-skinny matrix whose rows are distributed across a cluster.

Implements shifted CholeskyQR from Fukaya et al., "Shifted Cholesky QR for Computing the QR
Factorization of Ill-Conditioned Matrices" (2020). Forming the Gram matrix squares the condition
number, so a single Cholesky factor cannot resolve the smallest singular values. A triangular solve
against that factor makes the matrix nearly orthogonal, and the next pass refines the result. A
small diagonal shift prevents numerical breakdown. Rows are never shuffled: each task emits one
square matrix per pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargebook.llm.workers import prepare_workers

ROUNDING = np.finfo(np.float64).eps

# Each shifted pass divides the condition number by about 1e6, so this reaches machine precision.
_MAX_PASSES = 4
# Each task, or the driver, sums up to _FAN_IN partial matrices. The fan-in is reduced to fit
# _GATHERED_BYTES, but never below two.
_FAN_IN, _GATHERED_BYTES = 32, 2**27
_SOLVE_BLOCK = 16

Transform = Callable[[np.ndarray], np.ndarray]


def compute_r_factor(rows: DataFrame, width: int, prepare: Transform) -> np.ndarray:
    """Compute R in A = QR, where A is `prepare` applied to a column of arrays of length `width`.

    Takes two passes over the rows if A is well conditioned, and at most four. If A is rank
    deficient, R has singular values on the order of rounding error instead of exact zeros.
    """
    factors: list[np.ndarray] = []
    for _ in range(_MAX_PASSES):
        gram = gram_matrix(
            rows, width, partial(_apply_inverse_factors, prepare, factors)
        )
        if not gram.any():
            return gram
        if factors and np.linalg.norm(gram - np.eye(width), 2) < 0.5:
            factors.append(np.linalg.cholesky(gram, upper=True))
            break
        factors.append(_shifted_cholesky(gram))
    return reduce(lambda acc, factor: factor @ acc, factors)


def gram_matrix(rows: DataFrame, width: int, transform: Transform) -> np.ndarray:
    """Compute `B.T @ B`, where B is `transform` applied to an array column and has `width` columns."""
    prepare_workers(rows.sparkSession)
    broadcast_transform = rows.sparkSession.sparkContext.broadcast(transform)

    def sum_matrices(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"gram": [sum(matrices, np.zeros((width, width))).tobytes()]}
        )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (broadcast_transform.value(to_matrix(batch[0])) for batch in batches)
        return sum_matrices(block.T @ block for block in blocks)

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffers = (value.as_py() for batch in batches for value in batch[0])
        return (np.frombuffer(buffer).reshape(width, width) for buffer in buffers)

    partials_df = rows.mapInArrow(compute_partial_gram, "gram binary")
    num_partitions = rows.rdd.getNumPartitions()
    fan_in = max(2, min(_FAN_IN, _GATHERED_BYTES // (8 * max(width, 1) ** 2)))
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            lambda b: sum_matrices(deserialize(b)), partials_df.schema
        )
    gram = sum(
        deserialize(partials_df.toArrow().to_batches()), np.zeros((width, width))
    )
    broadcast_transform.unpersist()
    if not np.isfinite(gram).all():
        raise OverflowError("The squares of the entries do not fit double precision")
    return gram


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve `X @ upper = rows` by substitution, which is more numerically stable than inverting."""
    columns = np.array(rows.T, np.float64, order="C")
    for start in range(0, len(upper), _SOLVE_BLOCK):
        end = min(start + _SOLVE_BLOCK, len(upper))
        columns[start:end] -= upper[:start, start:end].T @ columns[:start]
        for column in range(start, end):
            columns[column] -= upper[start:column, column] @ columns[start:column]
            columns[column] /= upper[column, column]
    return columns.T


def _apply_inverse_factors(
    prepare: Transform, factors: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    return reduce(solve_triangular, factors, prepare(rows))


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor of `gram` after shifting its diagonal.

    The shift exceeds the rounding error in both the Gram matrix and its factorization.
    """
    eigenvalue_deficit = max(0.0, -np.linalg.eigvalsh(gram)[0])
    shift = 2 * eigenvalue_deficit + (len(gram) + 1) * ROUNDING * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)
