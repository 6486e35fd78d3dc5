from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chargebook.llm import cholesky_qr
from chargebook.llm.whitening import fit_whitening, whiten, whitened_embeddings
from tests.compare import get_physical_plan, collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "whitened", "pos", "col", "n", "deviation"], lit("extra")
    )
    return spark.createDataFrame(table).coalesce(3).withColumns(conflicting_columns)


def write_vectors(spark, vectors, corpus_dir):
    embeddings(spark, vectors).write.parquet(str(corpus_dir / "embeddings.parquet"))
    return corpus_dir


def test_whitening_matches_covariance_eigendecomposition(spark, corpus):
    source = pd.read_parquet(f"{corpus}/embeddings.parquet").sort_values("vec_id")
    quantized = (
        np.floor(64 * np.stack(source.embedding).astype(float)).astype(int) + 10**6
    )
    distinct = np.unique(quantized, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov((distinct - 10**6).T, bias=True))
    top = np.argsort(-variances)[:16]
    expected = (
        (count * quantized - sums)
        / count
        @ eigenvectors[:, top]
        / np.sqrt(variances[top])
    )

    actual = (
        whitened_embeddings(spark, corpus)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    matrices = {
        name: column.to_numpy().reshape(len(source), 16)
        for name, column in actual.items()
    }
    signs = np.sign((matrices["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(matrices["whitened"], expected * signs, atol=1e-10)
    np.testing.assert_allclose(
        matrices["explained"][0], variances[top] / variances.sum(), rtol=1e-12
    )
    assert (
        matrices["deviation"].T == ((count * quantized - sums) ** 2).sum(axis=1)
    ).all()
    assert (matrices["component"] == range(1, 17)).all() and set(actual.n) == {count}
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


def test_recovers_low_variance_components_of_ill_conditioned_input(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(600, 20))
    basis, rotation = (
        np.linalg.qr(m)[0] for m in (noise - noise.mean(axis=0), noise[:20])
    )
    singular_values = np.logspace(0, -9, 20)
    vectors = basis * singular_values @ rotation
    assert (
        abs(np.linalg.eigvalsh(vectors.T @ vectors)[0] / singular_values[-1] ** 2 - 1)
        > 0.1
    )

    model = fit_whitening(embeddings(spark, vectors), components=20)
    np.testing.assert_allclose(model.variances, singular_values**2 / 600, rtol=1e-6)
    np.testing.assert_allclose(
        np.abs(model.components @ rotation.T), np.eye(20), atol=1e-6
    )
    assert model.identity_error < 1e-6


def test_well_conditioned_qr_takes_two_passes_with_tree_aggregation(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 37))
    df = embeddings(spark, vectors).select("embedding").repartition(9)
    with mock.patch.object(cholesky_qr, "_FAN_IN", 2):
        with mock.patch.object(
            cholesky_qr, "gram_matrix", wraps=cholesky_qr.gram_matrix
        ) as gram_spy:
            r_factor = cholesky_qr.compute_r_factor(df, 37, np.asarray)
    assert gram_spy.call_count == 2
    np.testing.assert_allclose(
        np.abs(r_factor), np.abs(np.linalg.qr(vectors)[1]), atol=1e-12
    )


def test_wide_gram_matrices_are_reduced_on_executors_to_fit_collect_limit(spark):
    vectors = np.random.default_rng(2).normal(size=(90, 30))
    df = embeddings(spark, vectors).select("embedding").repartition(9)
    to_arrow = type(df).toArrow
    with mock.patch.object(cholesky_qr, "_GATHERED_BYTES", 3 * 8 * 30**2):
        with mock.patch.object(
            type(df), "toArrow", autospec=True, side_effect=to_arrow
        ) as to_arrow_spy:
            gram = cholesky_qr.gram_matrix(df, 30, np.asarray)
    assert to_arrow_spy.call_args.args[0].count() == 3
    np.testing.assert_allclose(gram, vectors.T @ vectors, atol=1e-11)


def test_counts_duplicates_once_and_drops_invalid_vectors(spark):
    valid = [[0, 0, 5], [-0.0, 0, 5], [4, 0, 5], [0, 2, 5], [4, 2, 5]]
    invalid = [
        None,
        [],
        [1, None, 1],
        [NAN, 1, 1],
        [1, INFINITY, 1],
        [1, -INFINITY, 1],
        [9, 9],
    ]
    df = embeddings(spark, [*valid, *invalid, *[valid[-1]] * 50])
    model = fit_whitening(df)
    assert (model.count, list(model.variances)) == (4, pytest.approx([4, 1]))
    whitened = whiten(df, model)
    assert whitened.columns == df.columns and "Exchange" not in get_physical_plan(
        whitened
    )
    actual = [
        vector for _, vector in collect_sorted_rows(whitened, "vec_id", "whitened")
    ]
    np.testing.assert_allclose(
        actual, [[-1, -1], [-1, -1], [1, -1], [-1, 1], *[[1, 1]] * 51]
    )


def test_equal_variances_and_fewer_vectors_than_dimensions(spark):
    model = fit_whitening(embeddings(spark, np.eye(40)[:6]))
    assert (
        list(model.variances) == pytest.approx([1 / 6] * 5)
        and model.identity_error < 1e-9
    )


def test_deviation_is_null_on_overflow_and_out_of_range_vectors_are_dropped(
    spark, tmp_path
):
    actual = whitened_embeddings(
        spark, write_vectors(spark, [[-1e12], [0.0], [1e12], [1e30]], tmp_path)
    )
    assert collect_sorted_rows(actual, "vec_id", "n", "deviation") == [
        (0, 3, None),
        (1, 3, 0),
        (2, 3, None),
    ]


@pytest.mark.parametrize("vectors", [[], [None, [NAN]], [[0.5, 1], [0.501, 1]]])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert (
        whitened_embeddings(spark, write_vectors(spark, vectors, tmp_path)).collect()
        == []
    )
