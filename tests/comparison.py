"""Helpers for comparing results regardless of row order and running reference queries in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbcast.queries.inputs_sql import DEMAND_SERIES
from curbcast.sources.datasets import DATASET_SCHEMAS, dataset_path

TOLERANCE = 1e-9


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement with the folder's datasets registered as views."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(dataset_path(folder, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def read_zone_series(folder: str) -> dict[int, np.ndarray]:
    """Return each zone's gap-filled time series from the folder's hourly export, ordered by zone ID."""
    series_pdf = run_sql(
        f"WITH {DEMAND_SERIES} FROM series ORDER BY pickup_datetime", folder
    ).to_pandas()
    return {
        zone: counts.to_numpy()
        for zone, counts in series_pdf.groupby("zone_id").trip_count
    }


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``TOLERANCE``."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    columns = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns are {columns[0]}, not {columns[1]}"
    assert len(actual) == len(
        expected
    ), f"there are {len(actual)} rows, not {len(expected)}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                TOLERANCE,
                TOLERANCE,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{field.name} differs in {len(mismatches)} rows, first {mismatches[0]}"
