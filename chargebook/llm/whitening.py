"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The components are the right singular vectors of the centred vectors' R factor, which `cholesky_qr`
computes without forming the covariance matrix. Vectors are deduplicated before fitting so that a
heavily duplicated one does not become a component. This is the only shuffle of the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrow_udf,
    col,
    collect_list,
    desc,
    floor,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from chargebook.llm.cholesky_qr import (
    ROUNDING,
    to_matrix,
    gram_matrix,
    compute_r_factor,
)
from chargebook.llm.corpus import read_table
from chargebook.llm.workers import prepare_workers
from chargebook.sources.scratch import materialize_parquet

# A singular value is treated as zero unless it exceeds the rounding error by this factor.
_NOISE_MARGIN = 1e4


@dataclass(frozen=True)
class Centroid:
    """The mean of `count` vectors, stored as an approximate `origin` plus `remainders / count`.

    Both parts are exact for integers, so centring large-magnitude vectors loses no precision.
    """

    count: int
    origin: np.ndarray
    remainders: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) - self.remainders / self.count


@dataclass(frozen=True)
class WhiteningModel(Centroid):
    """A fitted whitening transform, with unit `components` as rows in descending variance order.

    `total_variance` covers all dimensions. `identity_error` is the maximum absolute difference
    between the training vectors' whitened covariance and the identity, measured in a separate pass.
    """

    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.variances)


def fit_whitening(
    embeddings: DataFrame, components: int = 16, column: str = "embedding"
) -> WhiteningModel:
    """Fit at most `components` principal components to the distinct vectors in an array column.

    Vectors are excluded if they are null or empty, contain a null, NaN or infinity, or differ from
    the most common length (ties go to the longer). Zero-variance directions are dropped, so fewer
    than two distinct vectors yield no components. Each component's largest-magnitude entry is
    positive; components with equal variance form an arbitrary basis of their subspace.
    """
    vectors = embeddings.select(col(column).alias("vector"))
    distinct_vectors = materialize_parquet(
        vectors.where(_is_finite("vector")).distinct()
    )
    centroid = _compute_centroid(distinct_vectors)
    dim = len(centroid.origin)
    if centroid.count < 2:
        return WhiteningModel(
            *vars(centroid).values(), np.empty((0, dim)), np.empty(0), 0.0
        )

    train_df = distinct_vectors.where(size("vector") == dim)
    _, singular_values, vt = np.linalg.svd(
        compute_r_factor(train_df, dim, centroid.centred)
    )
    rank = np.count_nonzero(
        singular_values > _NOISE_MARGIN * ROUNDING * dim * singular_values[0]
    )
    k = min(components, rank, centroid.count - 1)
    largest_entries = vt[np.arange(dim), np.abs(vt).argmax(axis=1)]
    basis = vt * np.sign(largest_entries)[:, None]
    variances = singular_values**2 / centroid.count
    params = *vars(centroid).values(), basis[:k], variances[:k], float(variances.sum())

    # The whitened vectors are already centred, so their Gram matrix gives their covariance.
    covariance = (
        gram_matrix(train_df, k, WhiteningModel(*params).whitened) / centroid.count
    )
    return WhiteningModel(*params, float(np.abs(covariance - np.eye(k)).max(initial=0)))


def whiten(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a `whitened` array column to rows with a finite vector of the model's dimension.

    Other rows are dropped. Duplicate rows and all other columns are preserved.
    """
    prepare_workers(embeddings.sparkSession)
    broadcast_model = embeddings.sparkSession.sparkContext.broadcast(model)

    def project(vectors: pa.Array) -> pa.Array:
        values = broadcast_model.value.whitened(to_matrix(vectors))
        offsets = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    valid_df = embeddings.where(
        _is_finite(column) & (size(column) == len(model.origin))
    )
    return valid_df.withColumn("whitened", arrow_udf(project, "array<double>")(column))


def quantize(vector: Column | str, steps: int, offset: int) -> Column:
    """Quantize each element x to floor(steps * x) + offset; null unless |steps * x| < 2**62."""

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * steps
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + offset)

    return transform(vector, quantize_element)


def whitened_embeddings(
    spark: SparkSession,
    corpus_dir: str,
    components: int = 16,
    grid_steps: int = 64,
    grid_offset: int = 1_000_000,
) -> DataFrame:
    """Whiten a corpus's `embeddings` table, returning one row per `vec_id` and `component`.

    Vectors go through `quantize` first, so those that differ only by noise count once in the fit.
    `n` is the number of training vectors and `explained` is the explained variance ratio.
    `deviation` is the exact squared distance from their mean times n**2, or null on int64 overflow.
    """
    quantized = quantize("embedding", grid_steps, grid_offset).alias("embedding")
    # Materialize to avoid recomputing the quantization in every filter on the vector.
    vectors = materialize_parquet(
        read_table(spark, corpus_dir, "embeddings").select("vec_id", quantized)
    )
    model = fit_whitening(vectors, components)
    variance_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    whitened = whiten(vectors, model).withColumn(
        "deviation", _scaled_deviation("embedding", model)
    )
    # Exploding a bare column makes Spark infer a filter that would rerun the whitening UDF.
    exploded = posexplode(F.slice("whitened", 1, components))
    return whitened.select("vec_id", "deviation", exploded).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        variance_ratios[col("pos")].alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def _is_finite(column: str) -> Column:
    """Check that every array element is non-null and finite.

    `array_contains` returns null for no match in an array with nulls, and NaN sorts above infinity.
    """
    elements = col(column).cast("array<double>")
    infinity = float("inf")
    return ~array_contains(elements, -infinity) & (array_max(elements) < infinity)


def _compute_centroid(vectors: DataFrame) -> Centroid:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    elements = vectors.select(size("vector").alias("width"), posexplode("vector"))
    element = col("col").cast("long" if is_integral else "double")
    # Summing 21-bit limbs avoids overflow and is much cheaper than summing wide decimals.
    limbs = {0: element}
    if is_integral:
        limbs = {
            shift: shiftright(element, shift).bitwiseAND(2**21 - 1) for shift in (0, 21)
        }
        limbs[42] = shiftright(element, 42)
    sums = elements.groupBy("width", "pos").agg(
        F.count("*").alias("vectors"), array(*map(F.sum, limbs.values())).alias("limbs")
    )
    ordered_limbs = sort_array(collect_list(struct("pos", "limbs")))["limbs"]
    by_dim = sums.groupBy("vectors", "width").agg(ordered_limbs)
    count, _, limb_sums = by_dim.orderBy(desc("vectors"), desc("width")).first() or (
        0,
        0,
        [],
    )
    totals = [
        sum(Fraction(limb) * 2**shift for shift, limb in zip(limbs, row))
        for row in limb_sums
    ]
    origin = [
        total // count if is_integral else float(total / count) for total in totals
    ]
    remainders = [
        total - count * Fraction(approx) for total, approx in zip(totals, origin)
    ]
    dtype = np.int64 if is_integral else np.float64
    return Centroid(count, np.array(origin, dtype), np.array(remainders, dtype))


def _scaled_deviation(column: str, centroid: Centroid) -> Column:
    count = centroid.count
    origin = centroid.origin
    remainders = centroid.remainders

    def compute_deviations(vectors: pa.Array) -> pa.Array:
        shifted = to_matrix(vectors) - origin
        # Integers overflow silently, so repeat the calculation in floating point to detect it.
        exact, approx = (
            ((shifted * n - remainders) ** 2).sum(axis=1) for n in (count, float(count))
        )
        return pa.array(exact, mask=(exact < 0) | (approx > 1.5 * 2**63))

    return arrow_udf(compute_deviations, "long")(column)
