"""Compare Spark and DuckDB results by column names, types and rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    rows = zip(*[column.to_pylist() for column in _normalize_table(result).columns])
    return sorted(
        rows, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sort_key(value):
    return repr(value) if isinstance(value, dict | list) else value


def _values_match(got, wanted) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else got == wanted
    )
