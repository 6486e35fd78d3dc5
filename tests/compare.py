"""Helpers for comparing Spark results with DuckDB results as multisets of rows."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.conditions import configured


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each Parquet file in the directory."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` matches the query: floats within 1e-9, all other columns exactly."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql).to_arrow_table()
        assert actual.column_names == expected.column_names
        conn.register("actual", actual)
        conn.register("expected", expected)

        float_cols = [
            f'"{field.name}"'
            for field in actual.schema
            if pa.types.is_floating(field.type)
        ]
        exact_cols = ", ".join(
            f'"{name}"' for name in actual.column_names if f'"{name}"' not in float_cols
        )
        unexpected, missing = (
            conn.sql(
                f"SELECT {exact_cols} FROM {a} EXCEPT ALL SELECT {exact_cols} FROM {b} ORDER BY ALL"
            )
            .limit(3)
            .fetchall()
            for a, b in [("actual", "expected"), ("expected", "actual")]
        )
        assert (
            not unexpected and not missing
        ), f"surplus rows: {unexpected}\nmissing rows: {missing}"
        for column in float_cols:
            actual_values, expected_values = (
                conn.sql(
                    f"SELECT {column} FROM {name} ORDER BY {exact_cols}"
                ).to_arrow_table()[0]
                for name in ("actual", "expected")
            )
            assert actual_values.is_null() == expected_values.is_null(), column
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=column
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute `df` and sum a metric over the plan nodes whose name starts with `node_prefix`."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric).value()
    return total
