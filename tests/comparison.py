"""Helpers for running DuckDB SQL over a data directory, comparing result sets, and inspecting query plans."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measured(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the plan operators whose name starts with ``operator_prefix``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.startswith(operator_prefix):
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Only doubles get a tolerance, for summation error."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        row_indices = np.arange(len(actual_col))
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(
                expected_col.value_lengths()
            ), f"list lengths differ in {name}"
            row_indices = pc.list_parent_indices(actual_col).to_numpy()
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        mismatches = row_indices[~_is_close(actual_col, expected_col)]
        assert not len(mismatches), (
            f"{len(mismatches)} values differ in {name}, first:\n"
            f"{actual.slice(mismatches[0], 1).to_pylist()}\n{expected.slice(mismatches[0], 1).to_pylist()}"
        )


def _is_close(actual: pa.Array, expected: pa.Array) -> np.ndarray:
    if actual.type == pa.float64():
        close = pc.less_equal(
            pc.abs(pc.subtract(actual, expected)),
            pc.add(pc.multiply(pc.abs(expected), 1e-9), 1e-10),
        )
    else:
        close = pc.equal(actual, expected.cast(actual.type))
    return pc.or_(
        close.fill_null(False), pc.and_(actual.is_null(), expected.is_null())
    ).to_numpy(zero_copy_only=False)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
