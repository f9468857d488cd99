"""Helpers for comparing a job's output with the result of its reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from stridelake.queries.statements import build_statement
from stridelake.sources.schemas import RAW_COLUMNS


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in RAW_COLUMNS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(build_statement(job_name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if got != wanted:
            differences = {
                name: (got[name], wanted[name])
                for name in got
                if not _close(got[name], wanted[name])
            }
            assert not differences, f"{differences} in {wanted}"


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list<{_type_name(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return f"struct<{', '.join(f'{field.name} {_type_name(field.type)}' for field in kind)}>"
    return str(kind)


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, dict) and isinstance(wanted, dict):
        return all(_close(got[name], wanted[name]) for name in wanted)
    return got == wanted
