"""Helpers for comparing results against DuckDB, ignoring row order and within floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables or DataFrames contain the same rows, ignoring order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: "double" in str(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in fields_doubles_last)
    with duckdb.connect() as connection:
        actual, expected = (
            connection.from_arrow(table).order(order_by).to_arrow_table()
            for table in (actual, expected)
        )
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _assert_same_values(name, actual, expected, tolerance):
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in different rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} differs in length"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, actual_values, expected_values in zip(
            actual.type.names, actual.flatten(), expected.flatten()
        ):
            _assert_same_values(
                f"{name}.{field}", actual_values, expected_values, tolerance
            )
    elif pa.types.is_timestamp(actual.type):
        _assert_same_values(
            name, actual.cast(pa.int64()), expected.cast(pa.int64()), tolerance
        )
    else:
        assert actual.type == expected.type, name
        actual_values, expected_values = (
            array.drop_null().to_numpy(zero_copy_only=False)
            for array in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-11, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
