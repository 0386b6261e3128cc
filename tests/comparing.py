"""Helpers for querying Parquet tables with DuckDB and comparing results, ignoring row order."""

import math

import duckdb
import pyarrow as pa

from porchlight import schemas


def run_duckdb(sql: str, data_dir: str, *extra_tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*schemas.TABLES, *extra_tables):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[str]:
    return [_normalize_type(column_type) for column_type in table.schema.types]


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sortable = (field for field in table.schema if not pa.types.is_list(field.type))
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
